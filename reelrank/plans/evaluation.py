"""Jobs that evaluate the serving model and the nearline score against observed user behaviour."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.functions.times import utc_date, year_label
from reelrank.operators import metrics, nearline, replay
from reelrank.operators.nearline import DEFAULT_SCORING_CONFIG, ScoringConfig
from reelrank.operators.neighbors import NeighborIndex
from reelrank.plans.nearline import load_timeline_and_index
from reelrank.runtime import run_concurrently, materialize
from reelrank.sources import feeds
from reelrank.workspace import Workspace


def evaluate_holdout_file(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: str | None = None,
    model_dir: str | None = None,
    run_tag: str | None = None,
) -> DataFrame:
    """Report a model's root mean squared error on hold-out files of `item,user,rating` lines."""
    workspace = Workspace(spark, data_dir, out_dir, model_dir)
    parsed = feeds.parse_holdout(workspace.lines("holdout", source))
    rejected = workspace.quarantine("holdout_lines", feeds.rejected(parsed))
    return metrics.prediction_errors(
        feeds.accepted(parsed), workspace.model(run_tag)
    ).select(
        rejected.agg(count("*")).scalar().alias("n_rejected"),
        "n_scored",
        (col("n_rows") - col("n_scored")).alias("n_cold"),
        "rmse",
    )


def saved_model_mse(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_tag: str | None = None,
) -> DataFrame:
    """Compute a model's prediction error on the rating history, per year and overall (time span 'all')."""
    workspace = Workspace(spark, data_dir, out_dir)
    ratings = workspace.valid_ratings().withColumn(
        "time_span", year_label(col("epoch_s"))
    )
    yearly = metrics.prediction_errors(ratings, workspace.model(run_tag), "time_span")
    yearly = materialize(
        yearly.select(
            "time_span",
            col("n_rows").alias("n_ratings"),
            "n_scored",
            "mse",
            "mean_error",
        )
    )
    overall = yearly.agg(
        lit("all"),
        *(zeroifnull(F.sum(count_col)) for count_col in ("n_ratings", "n_scored")),
        *(
            try_divide(F.sum(col(metric) * col("n_scored")), F.sum("n_scored"))
            for metric in ("mse", "mean_error")
        ),
    )
    return yearly.union(overall)


def holdout_error_by_support(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_tag: str | None = None,
) -> DataFrame:
    """Report hold-out error by user and movie rating count, bucketed by order of magnitude."""
    workspace = Workspace(spark, data_dir, out_dir)
    holdout = metrics.with_support_bands(workspace.holdout(), workspace.valid_ratings())
    errors = metrics.prediction_errors(
        holdout, workspace.model(run_tag), "user_band", "item_band"
    )
    return errors.select("user_band", "item_band", "n_rows", "n_scored", "rmse", "mae")


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_tag: str | None = None,
    n: int = defaults.PAGE_SIZE,
) -> DataFrame:
    """Compute precision, recall and NDCG for each user's top `n` movies against their held-out likes."""
    workspace = Workspace(spark, data_dir, out_dir)
    return metrics.list_quality(
        workspace.model(run_tag), workspace.holdout(), workspace.ratings(), n
    )


def nearline_holdout_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Score held-out movies from each user's history to check whether higher scores predict higher actual ratings."""
    workspace = Workspace(spark, data_dir, out_dir)
    history = nearline.build_history(workspace.valid_ratings(), rule)
    index = workspace.neighbor_index(rule.neighbors)
    return metrics.calibration(
        nearline.score_pairs(history, workspace.holdout(), index, rule)
    )


def nearline_hit_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Compute daily hits and mean reciprocal rank (MRR) of the next rated movie in the top `n` recommendations."""
    trials = replay.next_movie_ranks(
        *load_timeline_and_index(Workspace(spark, data_dir, out_dir), rule.neighbors),
        [rule],
    )
    rank = col("rank_0")
    return trials.groupBy(utc_date(col("ts")).alias("event_date")).agg(
        count("*").alias("n_trials"),
        count_if(rank <= n).alias("n_hits"),
        avg(when(rank <= n, 1 / rank).otherwise(0.0)).alias("mrr"),
    )


def nearline_parameter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    n: int = defaults.PAGE_SIZE,
    list_lengths: Sequence[int] = (20, 100),
    thresholds_pct: Sequence[int] = (60, 70, 80),
) -> DataFrame:
    """Grid search neighbour list lengths and evidence thresholds by hit count, in a single replay of the event log."""
    workspace = Workspace(spark, data_dir, out_dir)
    param_grid = list(product(list_lengths, thresholds_pct))
    timeline, index = run_concurrently(
        spark,
        lambda: replay.Timeline.of(workspace.events()),
        lambda: NeighborIndex.from_pairs(workspace.similar_pairs(), max(list_lengths)),
    )
    trials = replay.next_movie_ranks(
        timeline, index, [ScoringConfig(k, pct / 100) for k, pct in param_grid]
    )
    outcomes = (
        struct(
            lit(k).alias("k"),
            lit(pct).alias("threshold_pct"),
            count("*").alias("n_trials"),
            count_if(col(f"rank_{i}") <= n).alias("n_hits"),
        )
        for i, (k, pct) in enumerate(param_grid)
    )
    return trials.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
