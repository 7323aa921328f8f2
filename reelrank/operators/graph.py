"""Graph algorithms on the neighbour index: connected components, multi-hop expansion and PageRank."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.operators.joins import skew_join
from reelrank.operators.neighbors import (
    NeighborIndex,
    lists_to_edges,
    get_movie_ids,
    top_k_edges,
)
from reelrank.operators.ranking import score_order, explode_with_rank, top_k
from reelrank.operators.sparse import SparseMatrix, iterating
from reelrank.runtime import run_concurrently, materialize, repartition_across_cores

DAMPING_FACTOR = 0.85
WALK_STEPS = 20


def find_connected_components(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Return each movie's component as `item_id, group_id, group_size`, using edges with `sim >= min_similarity`."""
    edges = pairs.where(col("sim") >= min_similarity)
    min_ids = find_min_reachable_ids(edges.select("item_id", "neighbor_id"))
    components = get_movie_ids(pairs).join(
        min_ids.toDF("item_id", "low"), "item_id", "left"
    )
    components = components.select(
        "item_id", coalesce("low", "item_id").alias("group_id")
    )
    non_root_counts = min_ids.groupBy(col("low").alias("group_id")).count()
    return skew_join(components, non_root_counts, "group_id", "left").select(
        "item_id", "group_id", (zeroifnull("count") + 1).alias("group_size")
    )


def find_min_reachable_ids(pairs: DataFrame) -> DataFrame:
    """Map each non-root vertex (`high`) of a two-column edge list to the minimum id in its component (`low`).

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond". It reduces
    each component to a star rooted at its minimum id in about log(n) iterations, regardless of its diameter.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize(edges.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbor_ids(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = skew_join(
        edges, _min_neighbor_ids(edges).toDF("low", "lowest"), "low", "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbor_ids(edges), "high")
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an edge to a smaller id has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("is_high", "item_id")
    )
    degrees = endpoints.groupBy("item_id").agg(
        count("*").alias("n_links"), F.max("is_high").alias("points")
    )
    return degrees.where("points = 1 AND n_links > 1").isEmpty()


def expand_short_neighbor_lists(
    index: NeighborIndex, size: int = defaults.PAGE_SIZE, max_hops: int = 3
) -> DataFrame:
    """For movies with fewer than `size` neighbours, return the top `size` by path strength within `max_hops` hops.

    A path's strength is the product of its edge similarities. Paths are aggregated per destination after each hop,
    and the last hop prunes those that cannot reach the top `size`.
    """
    short_lists = repartition_across_cores(
        index.lists.where(F.size("neighbor_ids") < size), "item_id"
    )
    paths = lists_to_edges(short_lists).selectExpr(
        "item_id", "neighbor_id", "sim AS strength", "1 AS hops"
    )
    order = score_order("strength", "neighbor_id")
    for hop in range(2, max_hops + 1):
        frontier = paths
        is_candidate = col("next_id") != col("item_id")
        if hop == max_hops:
            paths = materialize(paths)
            kth_best = top_k(paths, ["item_id"], order, size).where(col("rank") == size)
            cutoff = col("strength") - 2 * 10.0**-defaults.RANK_DECIMALS
            frontier = paths.join(
                kth_best.select("item_id", cutoff.alias("bar")), "item_id", "left"
            )
            is_candidate &= col("bar").isNull() | (
                col("strength") * col("sim") >= col("bar")
            )
        with_neighbors = index.attach(
            repartition_across_cores(frontier, "item_id"),
            "neighbor_id",
            "inner",
            ids="neighbor_ids",
            sims="sims",
        )
        new_paths = explode_with_rank(with_neighbors, next_id="ids", sim="sims")
        new_paths = new_paths.where(is_candidate).select(
            "item_id", "next_id", col("strength") * col("sim"), lit(hop)
        )
        paths = paths.union(new_paths).groupBy("item_id", "neighbor_id")
        paths = paths.agg(
            F.max("strength").alias("strength"), F.min("hops").alias("hops")
        )
    return top_k(paths, ["item_id"], order, size).select(
        "item_id", "rank", "neighbor_id", "strength", "hops"
    )


def compute_pagerank(
    pairs: DataFrame,
    k: int = defaults.NEIGHBORS,
    iterations: int = WALK_STEPS,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Compute similarity-weighted PageRank over each movie's top `k` edges. Returns `item_id, weight, in_degree`.

    In each iteration, weight that is not propagated along an edge is redistributed uniformly. This teleport term is
    a scalar, so an iteration only needs to pass the propagated weights through the fixed transition matrix.
    """
    edges, movies = run_concurrently(
        pairs.sparkSession,
        lambda: _with_transition_probabilities(top_k_edges(pairs, k), damping),
        lambda: materialize(get_movie_ids(pairs)),
    )
    n_movies = movies.count()
    teleport = 1 / max(n_movies, 1)
    with (
        SparseMatrix(edges.select("neighbor_id", "item_id", "share")) as transitions,
        iterating(
            movies.withColumn("weight", lit([0.0])), 1, iterations * n_movies, n_movies
        ) as contributions,
    ):
        for _ in range(iterations if n_movies else 0):
            contributions = transitions.step(
                contributions, partial(_propagate_weights, teleport), lambda sums: sums
            )
            teleport = (
                1 - contributions.total(lambda weights: weights.sum(axis=0)).item()
            ) / n_movies
        inflows = materialize(
            contributions.rows().selectExpr("id AS item_id", "features[0] AS flow")
        )
    in_degrees = edges.groupBy(col("neighbor_id").alias("item_id")).count()
    joined = movies.join(inflows, "item_id", "left").join(in_degrees, "item_id", "left")
    return joined.select(
        "item_id",
        (zeroifnull("flow") + teleport).alias("weight"),
        zeroifnull("count").alias("in_degree"),
    )


def _propagate_weights(
    handout: float, arrived: np.ndarray, shares: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(((arrived + handout) * shares).T, np.cumsum(sizes) - sizes)


def _with_transition_probabilities(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability as `share`. Assumes few outgoing edges per movie."""
    probability = (
        damping * col("sim") / F.sum("sim").over(Window.partitionBy("item_id"))
    )
    return materialize(
        edges.select("item_id", "neighbor_id", probability.alias("share"))
    )
