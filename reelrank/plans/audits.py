"""Audit jobs for the ratings, the neighbour index and the recommendations displayed by each tier."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.operators import exposure, neighbors, popularity, quality, similarity
from reelrank.runtime import run_concurrently
from reelrank.sources import schemas
from reelrank.workspace import Workspace


def ratings_quality_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Count data quality check failures in the rating history before it is used for training."""
    return quality.count_rating_check_failures(
        Workspace(spark, data_dir, out_dir).ratings()
    )


def movie_coverage_audit(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Find rated movies that are missing from the model, the similar pairs or the catalogue."""
    workspace = Workspace(spark, data_dir, out_dir)
    ratings = workspace.valid_ratings()
    events = workspace.events()
    items = workspace.model().items
    return quality.compute_movie_coverage(
        ratings, events, items, workspace.similar_pairs(), workspace.movies()
    )


def approx_genre_audience(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store mergeable sketches per genre and year, and estimate distinct raters and the median rating from them."""
    workspace = Workspace(spark, data_dir, out_dir)
    sketches = popularity.build_audience_sketches(
        workspace.valid_ratings(), workspace.movies()
    )
    return popularity.estimate_audience(
        workspace.table(schemas.AUDIENCE_SKETCHES).replace(sketches)
    )


def neighbor_index_drift(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Measure per-movie drift between the streaming job's neighbour index and the serving model's neighbours."""
    workspace = Workspace(spark, data_dir, out_dir)
    model = workspace.model()
    index, model_lists = run_concurrently(
        spark,
        workspace.neighbor_index,
        lambda: similarity.nearest_lists(model.items, model.rank),
    )
    return neighbors.compute_list_drift(index.lists, model_lists)


def neighbor_genre_agreement(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate the similarity thresholds by measuring how often similar movies share a catalogue genre."""
    workspace = Workspace(spark, data_dir, out_dir)
    return neighbors.compute_genre_agreement(
        workspace.similar_pairs(), workspace.movies()
    )


def item_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    page_size: int = defaults.PAGE_SIZE
) -> DataFrame:
    """Aggregate each movie's impressions, distinct users and page position by day and tier."""
    workspace = Workspace(spark, data_dir, out_dir)
    requests = workspace.input("page_requests")
    return exposure.aggregate_impressions(
        requests, workspace.store_entries(), workspace.movies(), page_size
    )


def tier_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    page_size: int = defaults.PAGE_SIZE
) -> DataFrame:
    """Measure the overlap between each user's displayed nearline and offline recommendations."""
    return exposure.compute_tier_overlap(
        Workspace(spark, data_dir, out_dir).store_entries(), page_size
    )


def tier_catalog_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    page_size: int = defaults.PAGE_SIZE
) -> DataFrame:
    """Measure catalogue coverage and exposure concentration for each tier."""
    workspace = Workspace(spark, data_dir, out_dir)
    return exposure.compute_catalog_coverage(
        workspace.store_entries(), workspace.movies(), page_size
    )
