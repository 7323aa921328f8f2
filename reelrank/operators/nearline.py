"""Nearline scoring: after a user rates a movie, score that movie's neighbours against the user's history.

The candidates are the neighbours of the triggering movie. A rating of movie h is evidence for candidate c if
c is a neighbour of h with a similarity above the evidence threshold. Over a candidate's evidence,

    score = mean(sim * rating) + log2(max(likes, 1)) - log2(max(dislikes, 1))

and a candidate without evidence has no score. The score needs only a few sums per user and movie, so a
history is pre-aggregated to `user_id, item_id, n, likes, total`, however often a movie was rated. Rows for
the same user and movie can be merged by summing.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    log2,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.functions import bloom
from reelrank.functions.numbers import rank_key
from reelrank.functions.once import evaluate_once
from reelrank.kernels.outline import Outline
from reelrank.operators.joins import skew_join
from reelrank.operators.neighbors import NeighborIndex
from reelrank.operators.outline import StoredOutline
from reelrank.operators.ranking import score_order, explode_with_rank, top_k
from reelrank.runtime import materialize, repartition_across_cores

_CANDIDATE_KEY = ["user_id", "candidate_id"]
_MIN_ID = -(2**63)
_SIGNATURE_WORDS = 3
_CANDIDATE_SIGNATURE_WORDS = 12
_PROBED_NEIGHBORS = 4


@dataclass(frozen=True)
class ScoringConfig:
    """Scoring parameters. `neighbors` can truncate the index's neighbour lists but cannot extend them."""

    neighbors: int = defaults.NEIGHBORS
    evidence_similarity: float = defaults.EVIDENCE_SIMILARITY
    like_rating: float = defaults.LIKE_RATING
    exclude_rated: bool = True

    def is_evidence(self) -> Column:
        """Return a predicate for the `expand_to_neighbors` rows that are evidence for their candidate."""
        return col("neighbor_rank").between(1, self.neighbors) & (
            col("sim") > self.evidence_similarity
        )


DEFAULT_SCORING_CONFIG = ScoringConfig()


def score(mean_weighted: Column, likes: Column, dislikes: Column) -> Column:
    """Return the mean of similarity times rating, with a log-scaled boost for likes and penalty for dislikes."""
    return (
        mean_weighted + log2(greatest(likes, lit(1))) - log2(greatest(dislikes, lit(1)))
    )


def build_history(
    ratings: DataFrame,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate `user_id, item_id, rating` rows into one history row per user and movie."""
    return ratings.groupBy("user_id", "item_id").agg(
        count("*").alias("n"),
        count_if(col("rating") >= rule.like_rating).alias("likes"),
        F.sum("rating").alias("total"),
        *extra_aggs,
    )


def merge_histories(history: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two histories by summing their aggregates per user and movie."""
    sums = (F.sum(name).alias(name) for name in ("n", "likes", "total"))
    return history.unionByName(other).groupBy("user_id", "item_id").agg(*sums)


def get_last_events(events: DataFrame) -> DataFrame:
    """Return each user's last event in arrival order, as `user_id, trigger_item_id, event_id`."""
    return events.groupBy("user_id").agg(
        max_by("item_id", "event_id").alias("trigger_item_id"),
        F.max("event_id").alias("event_id"),
    )


def get_last_scoring_events(
    events: DataFrame,
    prior_history: DataFrame,
    index: NeighborIndex,
    rule: ScoringConfig,
) -> DataFrame:
    """Like `get_last_events`, but return each user's last event that scores a candidate, given `prior_history`.

    An event counts as evidence itself, so a last event always scores if it has an eligible neighbour above the
    evidence threshold. Probing its nearest neighbours resolves almost all users; only the rest need a full-list search.
    """
    sentinel_event_id = lit(_MIN_ID).alias("event_id")
    timeline = events.select("user_id", "item_id", "event_id").union(
        prior_history.select("user_id", "item_id", sentinel_event_id)
    )
    last_events = get_last_events(events)
    truncated_arrays = {
        name: F.slice(name, 1, _PROBED_NEIGHBORS) for name in ("neighbor_ids", "sims")
    }
    probe_index = replace(index, lists=index.lists.withColumns(truncated_arrays))
    evidence = expand_to_neighbors(
        last_events.withColumn("item_id", col("trigger_item_id")), probe_index
    ).where(rule.is_evidence())
    if rule.exclude_rated:
        evidence = evidence.join(
            timeline.select("user_id", "item_id").distinct().toDF(*_CANDIDATE_KEY),
            _CANDIDATE_KEY,
            "left_anti",
        )
    resolved = materialize(evidence.select(last_events.columns).distinct())
    return resolved.union(
        _search_scoring_events(
            skew_join(timeline, resolved, "user_id", "left_anti"), index, rule
        )
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each user's latest rating by `epoch_s` as `user_id, trigger_item_id`, breaking ties by lowest `item_id`."""
    recency_key = struct("epoch_s", bitwise_not("item_id"))
    return ratings.groupBy("user_id").agg(
        max_by("item_id", recency_key).alias("trigger_item_id")
    )


def expand_to_neighbors(
    df: DataFrame, index: NeighborIndex, among: Column | None = None
) -> DataFrame:
    """Explode each row by its movie's neighbours (limited to `among`, if given), adding `candidate_id, neighbor_rank, sim`.

    The movie itself is also emitted, at rank 0 with a null similarity. That row lets a downstream aggregation
    flag the candidate as already rated, which avoids an anti-join against the history.
    """
    return explode_neighbors(with_neighbor_lists(df, index), among)


def with_neighbor_lists(df: DataFrame, index: NeighborIndex) -> DataFrame:
    """Add each movie's `neighbor_ids` and `sims`. This first step of `expand_to_neighbors` may shuffle."""
    return index.attach(df, "item_id", "left", neighbor_ids="neighbor_ids", sims="sims")


def explode_neighbors(df: DataFrame, among: Column | None = None) -> DataFrame:
    """Explode the joined neighbour lists. This second step of `expand_to_neighbors` preserves partitioning."""
    candidate_ids = coalesce(concat(array("item_id"), "neighbor_ids"), array("item_id"))
    if among is None:
        exploded = df.select(
            "*", posexplode(candidate_ids).alias("neighbor_rank", "candidate_id")
        )
    else:
        rank = zeroifnull(array_position("neighbor_ids", col("candidate_id"))).cast(
            "int"
        )
        exploded = df.withColumn(
            "candidate_id", explode(array_intersect(candidate_ids, among))
        )
        exploded = exploded.withColumn("neighbor_rank", evaluate_once(rank))
    sim = get("sims", col("neighbor_rank") - 1)
    return exploded.withColumn("sim", sim).drop("neighbor_ids", "sims")


def generate_candidates(
    triggers: DataFrame, index: NeighborIndex, seen: DataFrame
) -> DataFrame:
    """Return the neighbours of each trigger that its user has not seen, with `item_id, sim, neighbor_rank`."""
    with_neighbors = index.attach(
        triggers, "trigger_item_id", "inner", neighbor_ids="neighbor_ids", sims="sims"
    )
    candidates = explode_with_rank(
        with_neighbors, item_id="neighbor_ids", sim="sims"
    ).withColumnRenamed("rank", "neighbor_rank")
    return candidates.join(
        seen.select("user_id", "item_id").distinct(),
        ["user_id", "item_id"],
        "left_anti",
    )


def score_candidates(
    history: DataFrame,
    triggers: DataFrame,
    index: NeighborIndex,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
    *extra_aggs: Column,
) -> DataFrame:
    """Score each user's candidates, given one trigger per user.

    Returns the trigger columns plus `item_id, likes, dislikes, mean_weighted, already_rated, score`.
    Non-candidate neighbours are pruned before they are shuffled. With a broadcast index, each history row is
    joined to its user's candidate array for this. Otherwise the row carries a Bloom filter, an eighth of the
    array's size, and a single shuffle by user covers false-positive removal, aggregation and ranking.
    """
    candidate_ids = F.slice("offer", 1, rule.neighbors)
    is_relevant = rule.is_evidence() | (col("neighbor_rank") == 0)
    if index.is_small:
        rated = repartition_across_cores(
            skew_join(history, triggers, "user_id"), "user_id", "item_id"
        )
        with_candidates = index.attach(
            rated, "trigger_item_id", "inner", offer="neighbor_ids"
        )
        scored = _aggregate_scores(
            expand_to_neighbors(with_candidates, index, among=candidate_ids).where(
                is_relevant
            ),
            triggers.columns,
            *extra_aggs,
        )
    else:
        candidate_lists = materialize(
            index.attach(triggers, "trigger_item_id", "inner", offer="neighbor_ids")
        )
        bloom_filters = candidate_lists.select(
            "user_id",
            bloom.of(candidate_ids, _CANDIDATE_SIGNATURE_WORDS).alias("signature"),
        )
        # A hash join streams the history. Sorting it with a Bloom filter on every row would spill most of it.
        hinted_index = replace(index, lists=index.lists.hint("shuffle_hash"))
        terms = expand_to_neighbors(
            skew_join(history, bloom_filters, "user_id"), hinted_index
        )
        terms = terms.where(
            is_relevant & bloom.might_contain(col("signature"), col("candidate_id"))
        )
        terms = terms.join(
            candidate_lists.withColumn("offer", candidate_ids).hint("shuffle_hash"),
            "user_id",
        )
        scored = _aggregate_scores(
            terms.where(array_contains("offer", col("candidate_id"))),
            triggers.columns,
            *extra_aggs,
        )
    return scored.where(~col("already_rated")) if rule.exclude_rated else scored


def filter_relevant_history(
    history: DataFrame, triggers: DataFrame, index: NeighborIndex, rule: ScoringConfig
) -> DataFrame:
    """Prune long histories to the rows `score_candidates` needs: candidates and evidence for them.

    This avoids shuffling the other rows for the neighbour list join. All rows are kept if the index is
    broadcast or too large for a `StoredOutline`.
    """
    if index.is_small:
        return history
    # Match Spark, which treats NaN as greater than any number.
    outline = StoredOutline.of(
        index.lists, rule.neighbors, lambda sims: ~(sims <= rule.evidence_similarity)
    )
    if outline is None:
        return history

    def filter_batch(local_outline: Outline, batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(
            local_outline.bears_on(
                np.asarray(batch["item_id"]), np.asarray(batch["trigger_item_id"])
            )
        )

    with_triggers = skew_join(
        history.dropna(subset="item_id"),
        triggers.select("user_id", "trigger_item_id"),
        "user_id",
    )
    return outline.map(
        with_triggers, filter_batch, with_triggers.schema.toNullable()
    ).select(history.columns)


def explain_candidate_scores(
    events: DataFrame,
    index: NeighborIndex,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Score the candidates of each user's last event, adding `because_item_id`: the rated movie with the strongest evidence."""
    history = build_history(events, rule, F.max("rating").alias("best_rating"))
    contribution_key = struct(
        rank_key(col("sim") * col("best_rating")), bitwise_not("item_id")
    )
    return score_candidates(
        history,
        get_last_events(events),
        index,
        rule,
        max_by("item_id", contribution_key).alias("because_item_id"),
    )


def top_n_per_user(scored: DataFrame, n: int) -> DataFrame:
    """Return each user's top `n` candidates by score, with their `rank`."""
    return top_k(scored, ["user_id"], score_order("score", "item_id"), n)


def score_pairs(
    history: DataFrame,
    pairs: DataFrame,
    index: NeighborIndex,
    rule: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Score the `user_id, item_id` pairs that have evidence, whether or not the movie was already rated.

    The number of pairs per user is unbounded, so they cannot be collected into an array. Instead, a Bloom
    filter of a few words per user prunes nearly all irrelevant neighbours before the shuffle.
    """

    def bit_mask(column: str, word: int) -> Column:
        return expr(f"shiftleft(1L, hash({column}, {word}))")

    words = range(_SIGNATURE_WORDS)
    bloom_filters = pairs.groupBy("user_id").agg(
        *(bit_or(bit_mask("item_id", word)).alias(f"word_{word}") for word in words)
    )
    rated = repartition_across_cores(
        skew_join(history, bloom_filters, "user_id"), "user_id", "item_id"
    )
    terms = expand_to_neighbors(rated, index).where(rule.is_evidence())
    for word in words:
        terms = terms.where(
            col(f"word_{word}").bitwiseAND(bit_mask("candidate_id", word)) != 0
        )
    return skew_join(
        pairs,
        _aggregate_scores(terms, ["user_id"]).select("user_id", "item_id", "score"),
        ["user_id", "item_id"],
    )


def _search_scoring_events(
    timeline: DataFrame, index: NeighborIndex, rule: ScoringConfig
) -> DataFrame:
    """Find each user's last event with a candidate that, at that point, had evidence and was not excluded as rated."""
    candidates = expand_to_neighbors(
        repartition_across_cores(timeline, *timeline.columns), index
    )
    if rule.exclude_rated:
        first_ratings = timeline.groupBy(
            "user_id", col("item_id").alias("candidate_id")
        )
        candidates = skew_join(
            candidates,
            first_ratings.agg(F.min("event_id").alias("rated_at")),
            _CANDIDATE_KEY,
            "left",
        )
        candidates = candidates.where("rated_at IS NULL OR event_id < rated_at")
    intervals = candidates.where(
        col("neighbor_rank").between(1, rule.neighbors)
    ).groupBy(_CANDIDATE_KEY)
    intervals = intervals.agg(
        F.min(when(rule.is_evidence(), col("event_id"))).alias("evident_at"),
        F.max("event_id").alias("event_id"),
        max_by("item_id", "event_id").alias("item_id"),
    )
    return get_last_events(
        intervals.where(
            (col("event_id") >= col("evident_at")) & (col("event_id") > _MIN_ID)
        )
    )


def _aggregate_scores(
    terms: DataFrame, group_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    is_neighbor = col("neighbor_rank") > 0
    sums = terms.groupBy(*group_cols, "candidate_id").agg(
        F.sum(when(is_neighbor, col("likes"))).alias("likes"),
        F.sum(when(is_neighbor, col("n") - col("likes"))).alias("dislikes"),
        F.sum(col("sim") * col("total")).alias("weighted"),
        bool_or(~is_neighbor).alias("already_rated"),
        *extra_aggs,
    )
    likes = col("likes")
    dislikes = col("dislikes")
    return (
        sums.where(likes.isNotNull())
        .withColumn("mean_weighted", col("weighted") / (likes + dislikes))
        .withColumn("score", score(col("mean_weighted"), likes, dislikes))
        .withColumnRenamed("candidate_id", "item_id")
        .drop("weighted")
    )
