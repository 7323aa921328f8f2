"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

Under any global ordering of shingles, two sufficiently similar sets must share a shingle within a short prefix of
each. Since this holds for every ordering, a pair is verified only if its prefixes overlap under several of them. Each
ordering sorts rarer shingles first and uses its own hash to break ties between shingles of similar frequency.

1. Shingles unique to one document sort first in every ordering. A document whose prefixes contain only those cannot
   match. This prunes most of a corpus while shuffling only 32-bit hashes and their document IDs.
2. Identical shingle sets are deduplicated, so exact duplicates are never compared.
3. Candidate pairs come from a join on the first ordering's prefixes. The remaining prefix filters and verification
   run in tiles. A set is sent to a tile once, regardless of how many of that tile's pairs include it.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from reelrank.kernels.arrays import find, concat_ranges, run_starts
from reelrank.llm.corpus import unique_column_name, text_or_empty
from reelrank.llm.kernels.ragged import Ragged, is_repeated
from reelrank.llm.kernels.text import mix64, hash_shingles, iter_slices
from reelrank.operators.graph import find_min_reachable_ids
from reelrank.operators.joins import broadcast_if_small, skew_join
from reelrank.runtime import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    create_empty_df,
    task_count,
)

BUCKET_TEXT_BYTES = 12 * 2**20
TILE_SHINGLES = 4_000_000
TILE_PAIRS = 500_000
BLOCK_SETS = 512
# Leaders per pass. While a near-duplicate cluster spans many components, its members are compared only with leaders.
LEADERS = (1, 8, 64, 512)
PAIRS_PER_POSTING = 4

_TEXT_CHUNK_BYTES = 8 * 2**20
_FREQUENCY_CLASS_BASE = 4

Counts = TypeVar("Counts", Column, np.ndarray)


@dataclass(frozen=True)
class Similarity:
    """Similarity join settings. Documents match if their shingle sets have a Jaccard similarity >= `threshold`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace with A-Z lowercased. A shorter text is
    a single shingle, and a text with no words has none and never matches. `n_orders` affects only performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.shingle_words >= 1 and self.n_orders >= 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the counts at least 1"
            )

    def reached(self, overlap: Counts, total: Counts) -> Counts:
        """Check whether `overlap / total` meets the threshold. Uses integer arithmetic so that exact ties match."""
        return overlap * self._ratio.denominator >= total * self._ratio.numerator

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with any match."""
        return ceil(size * self._ratio.numerator / self._ratio.denominator).cast("int")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def find_connected_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id` per row, labeling each connected component by its minimum `doc_id`.

    The result is exact, but already connected pairs are skipped, so the cost of a near-duplicate cluster is linear
    in its size. Repeated rows count as duplicates. `component_id` is null only if all its `doc_id` values are null.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each component, unchanged. Rows with no words are always kept.

    Ties between rows with the same `doc_id` and `text` are broken arbitrarily.
    """
    members = _assign_components(docs, similarity).where(col("component").isNotNull())
    doc_stats = members.groupBy("doc_id", "text_hash").agg(
        F.max("is_first"), F.count("*")
    )
    doc_id, text_hash, is_first, n_rows = temp_cols = [
        unique_column_name(docs, base) for base in ("id", "hash", "first", "rows")
    ]
    doc_stats, metrics = materialize_with_metrics(
        doc_stats.toDF(*temp_cols), n_rows=zeroifnull(F.max(n_rows))
    )

    join_condition = col("doc_id").eqNullSafe(col(doc_id)) & (
        xxhash64(text_or_empty()) == col(text_hash)
    )
    deduped_df = docs.join(
        broadcast_if_small(doc_stats.where(~col(is_first) | (col(n_rows) > 1))),
        join_condition,
        "left_anti",
    )
    if metrics["n_rows"] > 1:
        duplicates_df = docs.join(
            doc_stats.where(col(is_first) & (col(n_rows) > 1)), join_condition
        )
        deduped_df = deduped_df.union(
            duplicates_df.dropDuplicates([doc_id, text_hash]).drop(*temp_cols)
        )
    return deduped_df


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching set pairs (`left, right, jaccard`) and the document-to-set mapping (`doc_id, set_id`).

    Exact duplicates share a set and are not expanded into pairs. Documents that cannot match appear in neither
    DataFrame. The pair count is quadratic in near-duplicate cluster size; `find_connected_components` avoids this.
    """
    with freeing_shuffles(docs.sparkSession):
        _, members, sets = _build_shingle_sets(docs, similarity)
        postings = _build_postings(sets).withColumn("component", col("set_id"))
        pairs = _generate_candidate_pairs(
            materialize(_filter_unresolved_postings(postings)), None, similarity
        )
        return _verify_pairs(pairs, sets, similarity), members.select(
            "doc_id", "set_id"
        )


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    with freeing_shuffles(docs.sparkSession):
        singletons, members, sets = _build_shingle_sets(docs, similarity)
        members = materialize(
            _with_component(members, _link_similar_sets(sets, similarity))
        )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    members = skew_join(
        members,
        members.groupBy("component").agg(F.min(sort_key).alias("first")),
        "component",
    )
    members = members.withColumns(
        {"component_id": col("first.doc_id"), "is_first": sort_key == col("first")}
    )
    return members.unionByName(
        singletons.withColumn("component_id", col("doc_id")), allowMissingColumns=True
    )


def _with_component(df: DataFrame, component_labels: DataFrame) -> DataFrame:
    labeled_df = skew_join(
        df.drop("component"),
        component_labels.toDF("set_id", "component"),
        "set_id",
        "left",
    )
    return labeled_df.withColumn("component", coalesce("component", "set_id"))


def _build_shingle_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the rows that cannot match, the remaining rows with their `set_id`, and the sets with their prefixes."""
    doc_id = col("doc_id").cast("bigint")
    texts = docs.select(
        doc_id,
        zeroifnull(doc_id).alias("key"),
        xxhash64(text_or_empty()).alias("text_hash"),
        "text",
    )
    summaries = skew_join(
        texts,
        broadcast_if_small(_estimate_shared_counts(texts, similarity)),
        "key",
        "left",
    ).mapInArrow(
        partial(_summarize_shingle_sets, similarity=similarity),
        "doc_id bigint, text_hash bigint, n_shingles bigint, sum bigint, mixed_sum bigint, shingles array<bigint>",
    )
    indexed_df = materialize(
        summaries.withColumn("row_id", monotonically_increasing_id())
    )
    candidates = indexed_df.where(col("sum").isNotNull())
    set_ids = candidates.groupBy("sum", "mixed_sum").agg(
        F.min("row_id").alias("set_id")
    )
    members = skew_join(candidates, set_ids, ["sum", "mixed_sum"])
    distinct_sets = members.where("row_id = set_id").select(
        "set_id", "n_shingles", "shingles"
    )
    doc_cols = ["doc_id", "text_hash", "n_shingles"]
    singletons = indexed_df.where(col("sum").isNull()).select(doc_cols)
    return (
        singletons,
        members.select(*doc_cols, "set_id"),
        materialize(_with_prefixes(distinct_sets, similarity)),
    )


def _estimate_shared_counts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `key, n_shared`, an upper bound on how many of each document's shingles also occur in another row."""
    n_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_tasks = task_count(texts.sparkSession, n_bytes, 2 * BUCKET_TEXT_BYTES)
    n_buckets = max(2 * n_tasks, math.ceil(n_bytes / BUCKET_TEXT_BYTES))
    blocks = texts.select("key", "text").mapInArrow(
        partial(
            _partition_shingles, width=similarity.shingle_words, n_buckets=n_buckets
        ),
        "bucket bigint, keys binary, n_known binary, n_asked binary, asked binary, known binary",
    )

    def count_shared(bucket: pa.Table) -> pa.Table:
        return _count_shared_in_bucket(bucket, n_tasks)

    buckets = blocks.repartition(n_tasks, "bucket").groupBy("bucket")
    partial_counts = buckets.applyInArrow(
        count_shared, "home bigint, keys binary, counts binary"
    )
    return materialize(
        partial_counts.groupBy("home").applyInArrow(
            _merge_partial_counts, "key bigint, n_shared bigint"
        )
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles by their high 32 bits, packing the low 32 bits into one row per bucket and text chunk.

    Shingles shared by several documents in a chunk are emitted once, in `known`, to avoid skewed buckets.
    The rest are listed per document in `asked` and checked after the shuffle.
    """
    for batch in (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], _TEXT_CHUNK_BYTES)
    ):
        sets = Ragged.stacked(
            [
                hash_shingles(batch["text"][rows], width).distinct()
                for rows in iter_slices(batch["text"])
            ]
        )
        buckets = ((sets.values >> 32) * np.uint64(n_buckets) >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        hashes = sets.values[order]
        buckets = buckets[order]
        doc_indices = sets.owners[order]
        bucket_starts = run_starts(buckets)
        by_bucket = Ragged(hashes, np.diff(bucket_starts, append=len(hashes)))
        is_doc_start = Ragged(doc_indices, by_bucket.sizes).run_heads()
        by_bucket_doc = Ragged(
            hashes, np.diff(np.flatnonzero(is_doc_start), append=len(hashes))
        )
        is_shared = is_repeated(hashes)
        docs_per_bucket = by_bucket.sums(is_doc_start)
        n_shared = by_bucket_doc.sums(is_shared)
        unresolved = by_bucket.where(~is_shared)
        shared = by_bucket.where(is_shared).distinct()
        columns = {
            "keys": Ragged(
                batch["key"].to_numpy()[doc_indices[is_doc_start]], docs_per_bucket
            ),
            "n_known": Ragged(n_shared.astype(np.int32), docs_per_bucket),
            "n_asked": Ragged(
                (by_bucket_doc.sizes - n_shared).astype(np.int32), docs_per_bucket
            ),
            "asked": Ragged(unresolved.values.astype(np.uint32), unresolved.sizes),
            "known": Ragged(shared.values.astype(np.uint32), shared.sizes),
        }
        packed = {name: rows.to_binary() for name, rows in columns.items()}
        yield pa.record_batch(
            {"bucket": buckets[bucket_starts].astype(np.int64)} | packed
        )


def _count_shared_in_bucket(bucket: pa.Table, n_partitions: int) -> pa.Table:
    """Count each document's shared shingles in a bucket. Returns one packed row per document partition (`home`)."""
    dtypes = {
        "keys": np.int64,
        "n_known": np.int32,
        "n_asked": np.int32,
        "asked": np.uint32,
        "known": np.uint32,
    }
    keys, n_known_shared, n_unresolved, unresolved, known_shared = (
        Ragged.from_binary(bucket[name], dtypes[name]).values for name in dtypes
    )
    is_shared = is_repeated(np.concatenate([unresolved, known_shared]))[
        : len(unresolved)
    ]
    n_shared = n_known_shared + Ragged(unresolved, n_unresolved).sums(is_shared)
    keys, counts = _sum_by_key(keys[n_shared > 0], n_shared[n_shared > 0])
    partition_ids = (mix64(keys) % np.uint64(n_partitions)).astype(np.int64)
    order = np.argsort(partition_ids, kind="stable")
    partition_ids, sizes = np.unique(partition_ids, return_counts=True)
    packed = [Ragged(column[order], sizes).to_binary() for column in (keys, counts)]
    return pa.table([partition_ids, *packed], ["home", "keys", "counts"])


def _merge_partial_counts(home: pa.Table) -> pa.Table:
    keys, counts = _sum_by_key(
        *(
            Ragged.from_binary(home[name], np.int64).values
            for name in ("keys", "counts")
        )
    )
    return pa.table({"key": keys, "n_shared": counts})


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, plus its shingles and two checksums if it shares enough shingles to possibly match."""
    for batch in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        sets = hash_shingles(batch["text"], similarity.shingle_words).distinct()
        is_candidate = (sets.sizes > 0) & similarity.reached(
            batch["n_shared"].fill_null(0).to_numpy(), sets.sizes
        )
        candidates = sets.where(is_candidate[sets.owners])
        checksums = (
            candidates.sums(hashes).view(np.int64)
            for hashes in (candidates.values, mix64(candidates.values))
        )
        checksums = [pa.array(totals, mask=~is_candidate) for totals in checksums]
        shingles = Ragged(candidates.values.view(np.int64), candidates.sizes).to_lists()
        output_cols = [
            "doc_id",
            "text_hash",
            "n_shingles",
            "sum",
            "mixed_sum",
            "shingles",
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["text_hash"], sets.sizes, *checksums, shingles],
            output_cols,
        )


def _with_prefixes(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `set_id, n_shingles, n_shared`, the shingles `shared` with other sets, and their prefix per ordering.

    A prefix ends where the remaining shingles alone could not meet the threshold. Its elements are sort keys, with
    the shingle's frequency class in the high bits and its hash in the low bits.
    """
    exploded_df = sets.select(
        "set_id", "n_shingles", explode("shingles").alias("shingle")
    )
    counts = exploded_df.groupBy("shingle").count().where("count > 1")
    freq_classes = counts.select(
        "shingle",
        log(float(_FREQUENCY_CLASS_BASE), "count").cast("tinyint").alias("class"),
    )
    grouped = skew_join(exploded_df, freq_classes, "shingle").groupBy(
        "set_id", "n_shingles"
    )
    grouped = grouped.agg(collect_list(struct("class", "shingle")).alias("held"))

    def build_prefix(order: int) -> Column:
        def to_sort_key(entry: Column) -> Column:
            tiebreaker = shiftrightunsigned(xxhash64(lit(order), entry.shingle), 7)
            return shiftleft(entry["class"].cast("bigint"), 57) + tiebreaker

        sort_keys = sort_array(transform("held", to_sort_key))
        return F.slice(
            sort_keys,
            1,
            F.size("held") - similarity.least_overlap(col("n_shingles")) + 1,
        )

    return grouped.where(
        F.size("held") >= similarity.least_overlap(col("n_shingles"))
    ).select(
        "set_id",
        "n_shingles",
        F.size("held").alias("n_shared"),
        sort_array("held.shingle").alias("shared"),
        *(
            build_prefix(order).alias(f"prefix_{order}")
            for order in range(similarity.n_orders)
        ),
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Explode each set's first prefix into a row per `token`. `left` counts the shingles from that token onward."""
    exploded_df = sets.select(
        "set_id", "n_shingles", "n_shared", posexplode("prefix_0").alias("at", "token")
    )
    return exploded_df.selectExpr(
        "token", "set_id", "n_shingles", "CAST(n_shared - at AS bigint) AS left"
    )


def _link_similar_sets(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each non-root set to the minimum set ID in its component. The final pass compares all unresolved pairs."""
    component_labels = create_empty_df(sets.sparkSession, "high bigint, low bigint")
    postings, pair_budget = _build_postings(sets), 0
    for n_leaders in (*LEADERS, None):
        postings, metrics = materialize_with_metrics(
            _filter_unresolved_postings(
                _with_component(
                    postings.select("token", "set_id", "n_shingles", "left"),
                    component_labels,
                )
            ),
            n_postings=F.count("*"),
            n_pairs=F.sum(col("n_outsiders").cast("double")),
        )
        if not metrics["n_postings"]:
            break
        pair_budget = max(pair_budget, PAIRS_PER_POSTING * metrics["n_postings"])
        is_last_pass = n_leaders is None or metrics["n_pairs"] <= pair_budget
        edges = _verify_pairs(
            _generate_candidate_pairs(
                postings, None if is_last_pass else n_leaders, similarity
            ),
            sets,
            similarity,
        )
        if not edges.isEmpty():
            component_labels = find_min_reachable_ids(
                component_labels.union(edges.select("left", "right"))
            )
        if is_last_pass:
            break
    return component_labels


def _filter_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose token spans multiple components. `n_outsiders` counts those outside the token's largest."""
    component_counts = postings.groupBy("token", "component").count()
    token_stats = component_counts.groupBy("token").agg(
        F.sum("count").alias("n_sets"),
        (F.sum("count") - F.max("count")).alias("n_outsiders"),
        F.max(struct("count", "component"))["component"].alias("largest"),
    )
    return skew_join(postings, token_stats.where("n_outsiders > 0"), "token")


def _generate_candidate_pairs(
    postings: DataFrame, n_leaders: int | None, similarity: Similarity
) -> DataFrame:
    """Generate `left, right` pairs of sets in different components that share a token and pass the positional filter.

    The probe side is the sets outside a token's largest component. If `n_leaders` is set, they are hashed into that
    many buckets and only each bucket's leader is paired: the least edited set, i.e. the one with the highest
    `left / n_shingles`. Both sides of a skewed token are salted into blocks, so no task gets more than one of each.
    """
    probes = postings.where("component != largest")
    n_probes = col("n_outsiders")
    if n_leaders:
        buckets = probes.groupBy("token", "n_sets", pmod(xxhash64("set_id"), n_leaders))
        sort_key = struct(
            expr("left / n_shingles AS share"),
            "set_id",
            "n_shingles",
            "left",
            "component",
        )
        probes = buckets.agg(F.max(sort_key).alias("best")).select(
            "token", "n_sets", "best.*"
        )
        n_probes = lit(n_leaders)

    def assign_salt(count: Column) -> Column:
        return pmod(xxhash64("set_id"), ceil(count / BLOCK_SETS))

    def explode_salts(count: Column) -> Column:
        return explode(sequence(lit(0).cast("bigint"), ceil(count / BLOCK_SETS) - 1))

    posting = struct("set_id", "n_shingles", "left", "component")
    probe_df = probes.select(
        "token", assign_salt(n_probes), explode_salts(col("n_sets")), posting
    ).toDF("token", "i", "j", "a")
    index_df = postings.select(
        "token", explode_salts(n_probes), assign_salt(col("n_sets")), posting
    ).toDF("token", "i", "j", "b")
    max_overlap = least("a.left", "b.left")
    can_match = similarity.reached(
        max_overlap, col("a.n_shingles") + col("b.n_shingles") - max_overlap
    )
    pairs = probe_df.join(index_df, ["token", "i", "j"]).where(
        can_match & expr("a.component != b.component")
    )
    return pairs.selectExpr(
        "least(a.set_id, b.set_id) AS left", "greatest(a.set_id, b.set_id) AS right"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their `jaccard` similarity.

    Sets are hashed into stripes, so any number of pairs between two stripes involves few sets. Stripe pairs are
    grouped into tiles, whose count scales with the number of shingles to shuffle. Using more stripes replicates
    sets with many candidates more often, but spreads a single leader's pairs across more tasks.
    """
    spark = sets.sparkSession
    pairs = materialize(pairs)
    n_pairs, (n_sets, n_shared) = (
        pairs.count(),
        sets.agg(F.count("*"), zeroifnull(F.sum("n_shared"))).first(),
    )
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    n_stripes = (
        parallelism
        if n_pairs <= 2 * n_sets
        else math.isqrt(4 * max(parallelism, n_pairs // TILE_PAIRS))
    )
    n_stripes = max(n_stripes, math.ceil(2 * n_shared / TILE_SHINGLES))
    n_shuffled_shingles = 2 * n_shared * min(n_pairs / max(n_sets, 1), n_stripes)
    n_full_tiles = max(
        math.ceil(n_pairs / TILE_PAIRS), math.ceil(n_shuffled_shingles / TILE_SHINGLES)
    )
    n_tiles = 4 * max(parallelism, n_full_tiles)
    n_tasks = task_count(spark, 2 * n_full_tiles, 1)

    stripes = (pmod(xxhash64(side), n_stripes) for side in ("left", "right"))
    pairs = pairs.withColumn("tile", pmod(xxhash64(*stripes), n_tiles))
    tile_set_ids = pairs.selectExpr(
        "tile AS for_tile", "explode(array(left, right)) AS set_id"
    ).distinct()
    sets_by_tile = (
        skew_join(tile_set_ids, sets.drop("prefix_0"), "set_id")
        .repartition(n_tasks, "for_tile")
        .groupBy("for_tile")
    )

    def verify(tile_pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
        return _verify_tile(tile_pairs, tile_sets, similarity)

    tiles = pairs.repartition(n_tasks, "tile").groupBy("tile").cogroup(sets_by_tile)
    return materialize(
        tiles.applyInArrow(verify, "left bigint, right bigint, jaccard double")
    )


def _verify_tile(pairs: pa.Table, sets: pa.Table, similarity: Similarity) -> pa.Table:
    set_ids = sets["set_id"].to_numpy()
    sizes = sets["n_shingles"].to_numpy()
    id_order = np.argsort(set_ids)
    pairs = pairs.sort_by("left")
    left, right = (
        id_order[find(set_ids[id_order], pairs[side].to_numpy())]
        for side in ("left", "right")
    )
    for order in range(1, similarity.n_orders):
        has_overlap = (
            _intersection_sizes(Ragged.from_lists(sets[f"prefix_{order}"]), left, right)
            > 0
        )
        left = left[has_overlap]
        right = right[has_overlap]
    overlaps = _intersection_sizes(Ragged.from_lists(sets["shared"]), left, right)
    union_sizes = sizes[left] + sizes[right] - overlaps
    scored_pairs = pa.table(
        {
            "left": set_ids[left],
            "right": set_ids[right],
            "jaccard": overlaps / union_sizes,
        }
    )
    return scored_pairs.filter(similarity.reached(overlaps, union_sizes))


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sorted rows. Expects pairs to be grouped by left row."""
    starts = sets.starts
    counts = np.zeros(len(left), np.int64)
    group_starts = run_starts(left)
    for start, end in zip(group_starts, [*group_starts[1:], len(left)]):
        left_values = sets.values[starts[left[start]] :][: sets.sizes[left[start]]]
        sizes = sets.sizes[right[start:end]]
        right_sets = Ragged(
            sets.values[concat_ranges(starts[right[start:end]], sizes)], sizes
        )
        counts[start:end] = right_sets.sums(find(left_values, right_sets.values) >= 0)
    return counts
