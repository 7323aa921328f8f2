"""Build, join and compare neighbour lists derived from `item_id, neighbor_id, sim` pairs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.functions.catalog import genre_list
from reelrank.functions.numbers import jaccard
from reelrank.operators.joins import skew_join, filter_by_batch_keys
from reelrank.operators.ranking import (
    score_order,
    get_group_size_stats,
    collect_ordered,
    number_rows,
    to_lists,
    explode_with_rank,
    top_k,
)
from reelrank.operators.similarity import nearest_lists
from reelrank.runtime import run_concurrently, materialize

# At most 256 MB of ids and similarities.
MAX_BROADCAST_ENTRIES = 16_000_000
MAX_ROW_ENTRIES = 100_000


@dataclass(frozen=True)
class NeighborIndex:
    """Materialized, bounded-length `item_id, neighbor_ids, sims` lists. `is_small` means they can be broadcast."""

    lists: DataFrame
    is_small: bool

    @classmethod
    def of(
        cls, lists: DataFrame, max_broadcast_entries: int | None = None
    ) -> "NeighborIndex":
        """Build an index from materialized lists, estimating its size as row count times maximum list length."""
        n_entries = lists.agg(count("*") * F.max(size("neighbor_ids"))).first()[0] or 0
        return cls(lists, n_entries <= (max_broadcast_entries or MAX_BROADCAST_ENTRIES))

    @classmethod
    def from_pairs(
        cls, pairs: DataFrame, k: int = defaults.NEIGHBORS
    ) -> "NeighborIndex":
        """Build an index from each movie's `k` most similar pairs."""
        return cls.of(materialize(edges_to_lists(top_k_edges(pairs, k))))

    def narrowed_to(self, batch: DataFrame) -> "NeighborIndex":
        """Prune a large index to the `item_id`s of a micro-batch, so it is scanned but not shuffled."""
        if self.is_small:
            return self
        return NeighborIndex.of(
            materialize(filter_by_batch_keys(self.lists, batch, "item_id"))
        )

    def attach(self, df: DataFrame, on: str, how: str, **arrays: str) -> DataFrame:
        """Join the neighbour lists on the movie id column `on`; `arrays` maps each new column to `neighbor_ids` or `sims`."""
        lists = self.lists.select("item_id", *arrays.values()).toDF(on, *arrays)
        return (
            df.join(broadcast(lists), on, how)
            if self.is_small
            else skew_join(df, lists, on, how)
        )


def similarity_order() -> list[Column]:
    """Return the sort order for stored similarities, which are compared without rounding."""
    return [desc("sim"), asc("neighbor_id")]


def top_k_edges(pairs: DataFrame, k: int = defaults.NEIGHBORS) -> DataFrame:
    """Return each movie's `k` most similar pairs with their `rank`."""
    return top_k(pairs, ["item_id"], similarity_order(), k)


def edges_to_lists(edges: DataFrame) -> DataFrame:
    """Collect ranked edges into one row per movie."""
    return to_lists(edges, ["item_id"], neighbor_ids="neighbor_id", sims="sim")


def lists_to_edges(lists: DataFrame) -> DataFrame:
    """Explode neighbour lists into `item_id, rank, neighbor_id, sim` rows."""
    return explode_with_rank(lists, neighbor_id="neighbor_ids", sim="sims")


def get_movie_ids(pairs: DataFrame) -> DataFrame:
    """Return the distinct `item_id`s that appear on either side of a pair."""
    return pairs.select(
        explode(array("item_id", "neighbor_id")).alias("item_id")
    ).distinct()


def build_full_neighbor_lists(
    pairs: DataFrame, max_row_entries: int = MAX_ROW_ENTRIES
) -> DataFrame:
    """Build each movie's untruncated list, most similar first, as `item_id, first_rank, list_size, neighbors`.

    Pairs are deduplicated, keeping the highest similarity. A list with more than `max_row_entries` entries
    is split across several rows, each with its starting rank in `first_rank`.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset="item_id")
            .groupBy("item_id", "neighbor_id")
            .agg(F.max("sim").alias("sim"))
        )

    def collect_chunks(
        unique_pairs: DataFrame, largest_group_size: int | None = None
    ) -> DataFrame:
        ranked = number_rows(
            unique_pairs,
            "item_id",
            similarity_order(),
            largest_group_size,
            max_row_entries,
        )
        first_rank = col("pos") - (col("pos") - 1) % max_row_entries
        return ranked.groupBy("item_id", first_rank.alias("first_rank")).agg(
            collect_ordered("pos", struct("neighbor_id", "sim")).alias("neighbors")
        )

    _, max_pairs_per_movie = get_group_size_stats(pairs, "item_id")
    if max_pairs_per_movie <= max_row_entries:
        # There are no hot keys, so one shuffle by movie covers deduplication, ranking and aggregation.
        lists = collect_chunks(
            deduplicate(pairs.repartition("item_id")), max_pairs_per_movie
        )
        return lists.withColumn("list_size", size("neighbors").cast("bigint"))
    unique_pairs = materialize(deduplicate(pairs))
    return skew_join(
        collect_chunks(unique_pairs),
        unique_pairs.groupBy("item_id").agg(count("*").alias("list_size")),
        "item_id",
    )


def full_lists_to_edges(lists: DataFrame) -> DataFrame:
    """Explode the output of `build_full_neighbor_lists` into `item_id, rank, neighbor_id, sim, list_size` rows."""
    entries = lists.select("*", posexplode("neighbors").alias("at", "entry"))
    rank = (col("first_rank") + col("at")).cast("int")
    return entries.select(
        "item_id", rank.alias("rank"), "entry.neighbor_id", "entry.sim", "list_size"
    )


def compute_truncation_stats(
    pairs: DataFrame,
    lists: DataFrame,
    strong_sim_threshold: float = defaults.EVIDENCE_SIMILARITY,
) -> DataFrame:
    """Compute per-movie stats on truncating `pairs` to `lists`, including dropped pairs and non-reciprocal edges."""
    edges = lists.select("item_id", explode("neighbor_ids").alias("neighbor_id"))
    non_reciprocal = edges.join(
        edges.toDF("neighbor_id", "item_id"), ["item_id", "neighbor_id"], "left_anti"
    )
    return (
        lists.join(pairs.groupBy("item_id").agg(count("*").alias("n_pairs")), "item_id")
        .join(
            non_reciprocal.groupBy("item_id").agg(count("*").alias("n_one_way")),
            "item_id",
            "left",
        )
        .select(
            "item_id",
            "neighbor_ids",
            (col("n_pairs") - size("neighbor_ids")).alias("n_cut"),
            array_min("sims").alias("min_sim"),
            size(F.filter("sims", lambda sim: sim > strong_sim_threshold))
            .cast("bigint")
            .alias("n_strong"),
            zeroifnull("n_one_way").alias("n_one_way"),
        )
    )


def extend_with_new_movies(
    pairs: DataFrame, items: DataFrame, rank: int, k: int, min_similarity: float
) -> DataFrame:
    """Add the movies that have a vector but no pairs, and return ranked edges with an `is_added` flag.

    New movies are searched against all movies, and existing movies only against the new ones. Both searches
    truncate to the top `k` locally.
    """
    flagged = materialize(
        items.join(
            get_movie_ids(pairs).withColumn("is_known", lit(True)), "item_id", "left"
        )
    )
    new_items = flagged.where("is_known IS NULL")
    known_items = flagged.where("is_known")
    results = run_concurrently(
        items.sparkSession,
        lambda: nearest_lists(flagged, rank, k, min_similarity, starts=new_items),
        lambda: nearest_lists(new_items, rank, k, min_similarity, starts=known_items),
    )
    added_pairs = lists_to_edges(results[0].union(results[1])).drop("rank")
    all_pairs = pairs.withColumn("is_added", lit(False)).unionByName(
        added_pairs.withColumn("is_added", lit(True))
    )
    return top_k(all_pairs, ["item_id"], score_order("sim", "neighbor_id"), k)


def compute_list_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the sizes, overlap and Jaccard similarity of each movie's old and new neighbour lists."""
    empty_array = array().cast("array<bigint>")
    joined = old.select("item_id", col("neighbor_ids").alias("old")).join(
        new.select("item_id", col("neighbor_ids").alias("new")), "item_id", "full"
    )
    old_ids = coalesce("old", empty_array)
    new_ids = coalesce("new", empty_array)
    sizes = joined.select(
        "item_id",
        size(old_ids).cast("bigint").alias("n_old"),
        size(new_ids).cast("bigint").alias("n_new"),
        size(array_intersect(old_ids, new_ids)).cast("bigint").alias("n_shared"),
    )
    return sizes.withColumn(
        "jaccard", jaccard(col("n_shared"), col("n_old"), col("n_new"))
    )


def compute_genre_agreement(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    """Measure how often paired movies share a genre (case-insensitive), per 0.1 similarity band."""
    genres = movies.select("item_id", genre_list(lower("genres")).alias("own")).where(
        size("own") > 0
    )
    with_genres = skew_join(
        skew_join(pairs, genres, "item_id"),
        genres.toDF("neighbor_id", "other"),
        "neighbor_id",
    )
    sim, n_shared = col("sim"), col("shared")
    band = when(sim >= 0.9, 9).when(sim >= 0.8, 8).when(sim >= 0.7, 7).otherwise(6)
    return (
        with_genres.withColumn("shared", size(array_intersect("own", "other")))
        .groupBy(band.alias("sim_band"))
        .agg(
            count("*").alias("n_pairs"),
            count_if(n_shared > 0).alias("n_agreeing"),
            avg(jaccard(n_shared, size("own"), size("other"))).alias("mean_jaccard"),
        )
    )
