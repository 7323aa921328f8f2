"""Quality filtering: count-based heuristics reject texts, and an n-gram logistic regression grades the rest."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from reelrank.kernels.arrays import concat_ranges
from reelrank.llm.corpus import with_struct_fields
from reelrank.llm.kernels.learning import (
    Adagrad,
    Calibration,
    SparseRows,
    minibatches,
    sigmoid,
)
from reelrank.llm.kernels.ragged import Ragged, is_repeated
from reelrank.llm.kernels.text import (
    WHITE_SPACE,
    Spans,
    Texts,
    map_slices,
    iter_slices,
    hash_ngrams,
)
from reelrank.llm.labelled import SampleLimits, draw_sample, probability

SAMPLE = SampleLimits(max_rows=3_000, max_bytes=8 * 2**20)

WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 4)
HASH_BITS = 17

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_WORD_CHAR_LEAD_BYTES = bytes(
    byte for byte in range(256) if byte not in WHITE_SPACE and byte >> 6 != 0b10
)
_COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Thresholds:
    """Filtering and grading thresholds. Probabilities are calibrated, so the same values suit any trained model."""

    min_words: int = 20
    max_repeat_percent: int = 30
    keep: float = 0.5
    high: float = 0.9


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression on hashed word n-grams and byte-level (UTF-8) character n-grams."""

    weights: np.ndarray
    bias: float
    calibration: Calibration

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.bias
            + sum(matrix.dot(self.weights) for matrix in _build_ngram_features(texts))
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SAMPLE,
    epochs: int = 3,
    seed: int = 0,
) -> NgramModel:
    """Train on `labels.quality` using a sample bounded by `sample_limits`, holding out 20% for calibration.

    Null labels and labels with no matching document are ignored. If there are no labels, every probability is 0.5.
    """
    sample = draw_sample(docs, labels, "quality", sample_limits, seed)
    feature_matrix = SparseRows.stacked(
        [
            SparseRows.joined(_build_ngram_features(sample.texts[rows]))
            for rows in iter_slices(sample.texts)
        ]
    )
    train_rows, holdout_rows = sample.split()

    weights = np.zeros(
        len(WORD_NGRAM_SIZES + CHAR_NGRAM_SIZES) << HASH_BITS, np.float32
    )
    bias = np.zeros(1, np.float32)
    weight_optimizer = Adagrad(weights, rate=0.3)
    bias_optimizer = Adagrad(bias, rate=0.3)
    for batch in minibatches(train_rows, epochs, seed):
        inputs = feature_matrix.take(batch)
        errors = sigmoid(inputs.dot(weights) + bias) - sample.labels[batch]
        weight_optimizer.sparse_step(
            inputs.slots.values, inputs.values * errors[inputs.slots.owners]
        )
        bias_optimizer.step(errors.sum())

    calibration = Calibration.fitted(
        feature_matrix.take(holdout_rows).dot(weights) + bias,
        sample.labels[holdout_rows],
        sample.prior_shift,
    )
    return NgramModel(weights, float(bias[0]), calibration)


def assess(
    docs: DataFrame, model: NgramModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the `text_counts` fields, `base_failed`, `probability`, `grade` and `kept`. Requires no shuffle.

    A text fails the base rules if it is too short (including null and empty texts) or too repetitive. The remaining
    texts are graded 'low', 'fair' or 'high' by their probability of good quality, and kept unless graded 'low'.
    A probability equal to a threshold gets the higher grade.
    """
    scored_df = docs.withColumn(
        "probability", probability(docs.sparkSession, model, "text")
    )
    is_repetitive = 100 * col("n_repeat_words") > thresholds.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | is_repetitive
    grade = (
        when(base_failed, "failed")
        .when(col("probability") < thresholds.keep, "low")
        .when(col("probability") < thresholds.high, "fair")
        .otherwise("high")
    )
    counts_df = with_struct_fields(scored_df, text_counts("text"))
    return counts_df.withColumns(
        {"base_failed": base_failed, "grade": grade, "kept": grade.isin("fair", "high")}
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct column of five text statistics. Words are delimited by ASCII whitespace.

    The fields are `n_words`; `word_chars`, the code points in words; `n_symbols`; `n_dup_lines`, the non-blank lines
    that duplicate an earlier line; and `n_repeat_words`, the words covered by any 8-gram that occurs more than once.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in _COUNT_FIELDS))
    def count_text(texts: pa.Array) -> pa.Array:
        return map_slices(_compute_slice_counts, texts)

    return count_text(text)


def _compute_slice_counts(column: pa.Array) -> pa.Array:
    texts = Texts(column)
    words = texts.words()
    counts = (
        words.starts.sizes,
        texts.count(_WORD_CHAR_LEAD_BYTES),
        texts.count(SYMBOLS),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts.hashes(words)),
    )
    return pa.StructArray.from_arrays(counts, _COUNT_FIELDS)


def _count_duplicate_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.lines()
    word_bounds = np.searchsorted(
        words.starts.values, [lines.starts.values, lines.starts.values + lines.lengths]
    )
    non_blank_lines = texts.hashes(lines).where(word_bounds[1] > word_bounds[0])
    return non_blank_lines.sizes - non_blank_lines.distinct().sizes


def _count_repeated_words(words: Ragged) -> np.ndarray:
    ngrams = hash_ngrams(words, REPEAT_WINDOW)
    ngram_starts = Ragged(concat_ranges(words.starts, ngrams.sizes), ngrams.sizes)
    repeat_starts = ngram_starts.where(
        is_repeated(ngrams.values + ngrams.owners.astype(np.uint64))
    )
    return repeat_starts.sums(
        np.minimum(
            np.diff(repeat_starts.values, append=len(words.values)), REPEAT_WINDOW
        )
    )


def _build_ngram_features(column: pa.Array) -> list[SparseRows]:
    """Build one sparse matrix per n-gram type, with disjoint feature index ranges."""
    texts = Texts(column)
    words = texts.hashes(texts.words())
    ngrams = [hash_ngrams(words, n) for n in WORD_NGRAM_SIZES] + [
        texts.byte_grams(n) for n in CHAR_NGRAM_SIZES
    ]
    return [
        SparseRows.counted(hashes, HASH_BITS, i << HASH_BITS)
        for i, hashes in enumerate(ngrams)
    ]
