"""A factorisation machine (Rendle, 2010) that scores document quality from word, structure and metadata features.

Each feature has a linear weight and a latent vector, and pairwise interactions are the dot products of those vectors.
This lets the model learn that a high symbol ratio is normal for one document type but signals low quality in another.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from reelrank.llm.kernels.learning import (
    Adagrad,
    Calibration,
    SparseRows,
    minibatches,
    sigmoid,
)
from reelrank.llm.kernels.ragged import Ragged
from reelrank.llm.kernels.text import WHITE_SPACE, Texts, iter_slices, hash_ngrams
from reelrank.llm.labelled import SampleLimits, draw_sample, probability

SAMPLE = SampleLimits(max_rows=6_000, max_bytes=20 * 2**20)

WORD_BITS = 17
METADATA_BITS = 12
N_LEVELS = 12

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_PUNCTUATION.encode(),
    bytes(
        ord(char) for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
    WHITE_SPACE,
    b"\n",
    bytes(range(0x80, 0x100)),
)
# One ratio per byte class, plus the duplicate word, trigram and line ratios, and the text length.
_N_STATISTICS = len(_BYTE_CLASSES) + 4
_METADATA_FEATURE_OFFSET = 1 << WORD_BITS
_STRUCTURE_FEATURE_OFFSET = _METADATA_FEATURE_OFFSET + (1 << METADATA_BITS)


@dataclass(frozen=True)
class FactorisationMachine:
    """A trained factorisation machine. `metadata` lists the feature columns used in addition to the text."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()
    calibration: Calibration = Calibration(1.0, 0.0)

    def logits(self, inputs: SparseRows) -> np.ndarray:
        """Return logits, computing pairwise interactions in linear time as (square of sum - sum of squares) / 2."""
        scaled = self.factors.take(inputs.slots.values, axis=0) * inputs.values[:, None]
        square_of_sum = np.square(inputs.slots.sums(scaled)).sum(axis=1)
        sum_of_squares = inputs.slots.sums(np.einsum("ij,ij->i", scaled, scaled))
        return (
            self.bias + inputs.dot(self.weights) + (square_of_sum - sum_of_squares) / 2
        )

    def probabilities(self, texts: pa.Array, metadata: pa.Array) -> np.ndarray:
        return self.calibration(self.logits(features(texts, metadata)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample_limits: SampleLimits = SAMPLE,
    rank: int = 8,
    epochs: int = 3,
    seed: int = 0,
) -> FactorisationMachine:
    """Train on `labels.quality` using a sample bounded by `sample_limits`, holding out 20% for calibration.

    `metadata` lists categorical columns of `docs`; null is treated as its own category. Null labels and labels with
    no matching document are ignored. If there are no labels, every document scores 0.5.
    """
    sample = draw_sample(
        docs, labels, "quality", sample_limits, seed, [_hash_categories(metadata)]
    )
    feature_matrix = SparseRows.stacked(
        [
            features(sample.texts[rows], sample.details[0][rows])
            for rows in iter_slices(sample.texts)
        ]
    )
    train_rows, holdout_rows = sample.split()

    n_features = _STRUCTURE_FEATURE_OFFSET + (N_LEVELS + 1) * _N_STATISTICS
    factors = np.zeros((n_features, rank), np.float32)
    active_features = np.unique(feature_matrix.slots.values)
    factors[active_features] = np.random.default_rng(seed).normal(
        0, 0.02, (len(active_features), rank)
    )
    model = FactorisationMachine(
        np.zeros(1, np.float32),
        np.zeros(n_features, np.float32),
        factors,
        tuple(metadata),
    )

    bias_optimizer = Adagrad(model.bias, rate=0.1)
    weight_optimizer = Adagrad(model.weights, rate=0.1)
    factor_optimizer = Adagrad(factors, rate=0.05)
    for batch in minibatches(train_rows, epochs, seed):
        inputs = feature_matrix.take(batch)
        feature_indices = inputs.slots.values
        row_indices = inputs.slots.owners
        errors = sigmoid(model.logits(inputs)) - sample.labels[batch]
        weight_gradients = errors[row_indices] * inputs.values
        other_factor_sums = (
            inputs.dot(factors)[row_indices]
            - factors[feature_indices] * inputs.values[:, None]
        )
        bias_optimizer.step(errors.sum())
        weight_optimizer.sparse_step(feature_indices, weight_gradients)
        factor_optimizer.sparse_step(
            feature_indices, weight_gradients[:, None] * other_factor_sums
        )

    calibration = Calibration.fitted(
        model.logits(feature_matrix.take(holdout_rows)),
        sample.labels[holdout_rows],
        sample.prior_shift,
    )
    return replace(model, calibration=calibration)


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add `score`, the probability of good quality. Null and empty texts are also scored. Requires no shuffle."""
    return docs.withColumn(
        "score",
        probability(docs.sparkSession, model, "text", _hash_categories(model.metadata)),
    )


def features(column: pa.Array, metadata: pa.Array) -> SparseRows:
    """Concatenate hashed words, hashed metadata and structure statistics into a sparse feature matrix."""
    texts = Texts(column)
    words = texts.hashes(texts.words())
    categories = Ragged.from_lists(metadata)
    categories = Ragged(categories.values.astype(np.uint64), categories.sizes)
    return SparseRows.joined(
        [
            SparseRows.counted(words, WORD_BITS),
            SparseRows.counted(categories, METADATA_BITS, _METADATA_FEATURE_OFFSET),
            _soft_bin(_compute_structure_features(texts, words)),
        ]
    )


def _compute_structure_features(texts: Texts, words: Ragged) -> np.ndarray:
    """Return one row of statistics in [0, 1] per text. Square roots spread out the ratios, which are mostly small."""
    n_bytes = np.maximum(texts.bytes.sizes - 1, 1)
    unit_hashes = (words, hash_ngrams(words, 3), texts.hashes(texts.lines()))
    ratios = [texts.count(byte_class) / n_bytes for byte_class in _BYTE_CLASSES]
    ratios += [
        (hashes.sizes - hashes.distinct().sizes) / np.maximum(hashes.sizes, 1)
        for hashes in unit_hashes
    ]
    return np.column_stack(
        [*np.sqrt(ratios), np.minimum(np.log2(words.sizes + 1) / 16, 1)]
    )


def _soft_bin(statistics: np.ndarray) -> SparseRows:
    """Linearly interpolate each statistic between its two nearest fixed bins to allow non-linear effects."""
    n_texts, n_statistics = statistics.shape
    lower_bin = np.minimum(statistics * N_LEVELS, N_LEVELS - 1).astype(np.int32)
    upper_weight = statistics * N_LEVELS - lower_bin
    indices = (
        _STRUCTURE_FEATURE_OFFSET + (N_LEVELS + 1) * np.arange(n_statistics) + lower_bin
    )
    sizes = np.full(n_texts, 2 * n_statistics)
    return SparseRows(
        Ragged(np.hstack([indices, indices + 1]).ravel(), sizes),
        np.hstack([1 - upper_weight, upper_weight]).ravel(),
    )


def _hash_categories(metadata: Sequence[str]) -> Column:
    hashes = (xxhash64(lit(name), col(name).cast("string")) for name in metadata)
    return array(*hashes).cast("array<bigint>")
