"""Toxicity scoring with a convolutional text classifier and per-language thresholds."""

import json
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    from_json,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from reelrank.llm.kernels import convolution
from reelrank.llm.kernels.learning import Calibration
from reelrank.llm.kernels.text import iter_slices
from reelrank.llm.labelled import (
    SampleLimits,
    draw_sample,
    get_valid_labels,
    probability,
)
from reelrank.runtime import materialize

SAMPLE = SampleLimits(max_rows=6_000, max_bytes=20 * 2**20)
DEFAULT_THRESHOLD = 0.5
MAX_LANGUAGES = 10_000
MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated toxicity classifier. Scores depend only on the text; the language selects the rejection threshold."""

    network: convolution.TextCNN
    calibration: Calibration
    thresholds: dict[str, float]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(self.network.logits(texts))


def train(
    docs: DataFrame,
    labels: DataFrame,
    size: SampleLimits = SAMPLE,
    miss_cost: float = 2.0,
    epochs: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier for `labels.toxic` on a sample capped at `size`, holding out a fifth for calibration.

    Per-`lang` thresholds are then tuned on all labelled documents outside the training set. `miss_cost` is the cost
    of a false negative relative to a false positive. Null labels and labels with no matching document are ignored.
    If there are no toxic examples, nothing is rejected.
    """
    sample = draw_sample(docs, labels, "toxic", size, seed)
    train_idx, holdout_idx = sample.split()
    network = convolution.fit(
        sample.texts.take(train_idx), sample.labels[train_idx], epochs, seed
    )
    holdout_texts = sample.texts.take(holdout_idx)
    logits = np.concatenate(
        [
            network.logits(holdout_texts[batch_slice])
            for batch_slice in iter_slices(holdout_texts)
        ]
    )
    model = ToxicityModel(
        network,
        Calibration.fitted(logits, sample.labels[holdout_idx], sample.prior_shift),
        {},
    )

    train_doc_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": sample.doc_ids.take(train_idx)})
    )
    tuning_labels = get_valid_labels(labels, "toxic").join(
        broadcast(train_doc_ids), "doc_id", "left_anti"
    )
    return replace(
        model,
        thresholds=fit_min_cost_thresholds(
            _score_labelled_docs(docs, materialize(tuning_labels), model), miss_cost
        ),
    )


def fit_min_cost_thresholds(scored: DataFrame, miss_cost: float) -> dict[str, float]:
    """Find the per-language threshold that minimises misclassification cost over all `lang, score, label` rows.

    Candidates are spaced 0.1 apart in log-odds. Each unit of distance from the default is penalised as one false
    negative, so a few rows cannot shift the threshold. Languages that keep the default are omitted.
    """
    log_odds = sequence(lit(-30), lit(30))
    candidates = transform(
        log_odds, lambda tenths: F.round(1 / (1 + exp(-tenths / 10)), 4)
    )
    n_reached = F.size(
        F.filter(candidates, lambda threshold: col("score") >= threshold)
    ).alias("n_reached")
    counts = (
        scored.where("lang IS NOT NULL").groupBy("lang", "label", n_reached).count()
    )
    candidate_counts = counts.select(
        "*", posexplode(candidates).alias("at", "threshold")
    )

    is_error = (col("at") < col("n_reached")) != (col("label") == 1)
    error_cost = F.sum(
        is_error.cast("int")
        * col("count")
        * when(col("label") == 1, miss_cost).otherwise(1)
    )
    cost = error_cost + miss_cost * F.abs(get(log_odds, col("at"))) / 10
    costs = candidate_counts.groupBy("lang", "at", "threshold").agg(cost.alias("cost"))
    best = costs.groupBy("lang").agg(
        F.min(struct("cost", "threshold"))["threshold"].alias("threshold")
    )
    thresholds = dict(
        best.where(col("threshold") != DEFAULT_THRESHOLD).take(MAX_LANGUAGES + 1)
    )
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` has over {MAX_LANGUAGES} values, so it holds something other than languages"
        )
    return thresholds


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the `threshold` for the document's `lang`, and `rejected` (`score >= threshold`).

    Null and empty texts are also scored. Null or unseen languages use the default threshold. Does not shuffle.
    """
    scored = docs.withColumns(
        {
            "score": probability(docs.sparkSession, model, "text"),
            "threshold": _language_threshold(model),
        }
    )
    return scored.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the documents that `score` would reject, leaving the rest unchanged."""
    return docs.where(
        probability(docs.sparkSession, model, "text") < _language_threshold(model)
    )


def _score_labelled_docs(
    docs: DataFrame, known: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Score documents before joining labels, so text is never shuffled. A small label set also prefilters `docs`."""
    if known.count() <= MAX_BROADCAST_LABELS:
        docs = docs.join(broadcast(known.select("doc_id")), "doc_id", "left_semi")
    toxic_prob = probability(docs.sparkSession, model, "text")
    return docs.select(
        "doc_id", col("lang").cast("string"), toxic_prob.alias("score")
    ).join(known, "doc_id")


def _language_threshold(model: ToxicityModel) -> Column:
    thresholds = from_json(lit(json.dumps(model.thresholds)), "map<string, double>")
    return coalesce(
        try_element_at(thresholds, col("lang").cast("string")), lit(DEFAULT_THRESHOLD)
    )
