"""Bounded sampling of classifier training data, and batch inference over a full corpus."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, md5, octet_length, struct

from reelrank.llm.corpus import bounded_sample, uniform, text_or_empty
from reelrank.llm.kernels.text import map_slices
from reelrank.runtime import materialize

CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the labelled rows and text bytes used for training, regardless of corpus size.

    Texts are never truncated. Any text larger than 1/16 of `max_bytes` is excluded.
    """

    max_rows: int
    max_bytes: int


@dataclass(frozen=True)
class TrainingSample:
    """Deduplicated labelled texts in random order. `prior_shift` corrects sample log-odds to those of all labels."""

    doc_ids: pa.Array
    texts: pa.Array
    labels: np.ndarray
    details: tuple[pa.Array, ...]
    prior_shift: float

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the training set and the calibration holdout, stratified by label."""
        rank_in_class = np.where(
            self.labels, np.cumsum(self.labels), np.cumsum(1 - self.labels)
        )
        is_holdout = rank_in_class % CALIBRATION_STRIDE == 0
        return np.flatnonzero(~is_holdout), np.flatnonzero(is_holdout)


class Classifier(Protocol):
    """A trained model whose size does not depend on the corpus."""

    def probabilities(self, texts: pa.Array, *extra_cols: pa.Array) -> np.ndarray: ...


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `doc_id, label` row per document. Labels other than 0 and 1 are dropped; conflicts resolve to 1."""
    valid_df = labels.select("doc_id", col(label_col).cast("int").alias("label")).where(
        col("label").isin(0, 1)
    )
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    seed: int,
    extra_cols: Sequence[Column] = (),
) -> TrainingSample:
    """Draw a stratified sample of full texts and their `extra_cols`, with up to half the row limit per class.

    Sampling uses only ids and lengths, so only the selected texts are shuffled and collected.
    """
    lengths = docs.groupBy("doc_id").agg(
        F.max(octet_length(text_or_empty())).alias("n_bytes")
    )
    pool = materialize(get_valid_labels(labels, label_col).join(lengths, "doc_id"))
    counts = {0: 0, 1: 0} | dict(pool.groupBy("label").count().collect())

    sample_key = uniform(seed, "doc_id")
    class_limit = limits.max_rows // 2
    strata = [
        bounded_sample(pool.where(pool.label == label), n, class_limit, sample_key)
        for label, n in counts.items()
    ]
    sampled = (
        reduce(DataFrame.union, strata)
        .withColumn("turn", uniform(seed + 1, "doc_id"))
        .toArrow()
        .sort_by("turn")
    )
    sampled = sampled.filter(
        _fits_byte_budget(sampled["n_bytes"].to_pylist(), limits.max_bytes)
    )

    extra_names = [f"detail_{i}" for i in range(len(extra_cols))]
    df = docs.select("doc_id", text_or_empty(), *extra_cols).toDF(
        "doc_id", "text", *extra_names
    )
    df = df.join(broadcast(docs.sparkSession.createDataFrame(sampled)), "doc_id")
    df = df.groupBy("doc_id").agg(
        F.min(struct("turn", "doc_id", "text", "label", *extra_names)).alias("row")
    )
    table = (
        df.groupBy(md5("row.text"))
        .agg(F.min("row").alias("row"))
        .select("row.*")
        .toArrow()
        .sort_by("turn")
    )

    targets = table["label"].to_numpy()
    prior_shift = _log_odds(counts[1], counts[0]) - _log_odds(
        targets.sum(), len(targets) - targets.sum()
    )
    doc_ids, texts, *extra_arrays = (
        table[name].combine_chunks() for name in ("doc_id", "text", *extra_names)
    )
    return TrainingSample(doc_ids, texts, targets, tuple(extra_arrays), prior_shift)


def probability(
    spark: SparkSession, model: Classifier, *input_cols: Column | str
) -> Column:
    """Return the predicted probability of label 1 for a text column and any extra columns, scored in Arrow batches."""
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @arrow_udf("double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = cloudpickle.loads(broadcast_model.value)
        for batch in batches:
            yield map_slices(
                lambda *columns: pa.array(local_model.probabilities(*columns)),
                *batch.flatten(),
            )

    return classify(struct(*input_cols))


def _fits_byte_budget(sizes: list[int], max_bytes: int) -> pa.Array:
    """Return a mask that greedily selects sizes in order within the byte budget, skipping any over 1/16 of it."""
    mask, remaining_bytes = [], max_bytes
    for size in sizes:
        mask.append(size <= min(remaining_bytes, max_bytes / 16))
        remaining_bytes -= size * mask[-1]
    return pa.array(mask, pa.bool_())


def _log_odds(n_positive: int, n_negative: int) -> float:
    return math.log((n_positive + 1) / (n_negative + 1))
