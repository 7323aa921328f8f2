"""Exposure metrics and event attribution for stored recommendation lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    size,
    transform,
    try_divide,
    unix_micros,
    when,
)

from reelrank import defaults
from reelrank.functions import packing
from reelrank.functions.numbers import jaccard
from reelrank.functions.ratings import is_like
from reelrank.functions.times import MICROS_PER_SECOND, utc_date
from reelrank.operators.as_of import as_of_join
from reelrank.operators.joins import skew_join, filter_by_batch_keys
from reelrank.operators.serving import (
    filter_in_catalog,
    prepare_requests,
    explode_list_entries,
    get_user_lists,
)

TIERS = ["nearline", "offline"]


def aggregate_impressions(
    requests: DataFrame, store: DataFrame, movies: DataFrame, page_size: int
) -> DataFrame:
    """Compute impression count, user count and mean page position per day, tier and movie.

    Requests are pre-aggregated per user and day before the join, so a heavy user's requests fan out only once.
    """
    visits = prepare_requests(requests).groupBy(
        utc_date(col("ts")).alias("request_date"), "tier", "cache_key"
    )
    visits = visits.agg(count("*").alias("n_visits"))
    entries = filter_in_catalog(explode_list_entries(store, page_size), movies).groupBy(
        "cache_key", "item_id"
    )
    entries = entries.agg(count("*").alias("n_cards"), F.sum("pos").alias("pos_sum"))
    n_impressions = F.sum(col("n_visits") * col("n_cards"))
    impressions = visits.join(entries, "cache_key")
    return impressions.groupBy("request_date", "tier", "item_id").agg(
        n_impressions.alias("n_impressions"),
        count("*").alias("n_users"),
        (F.sum(col("n_visits") * col("pos_sum")) / n_impressions).alias("mean_pos"),
    )


def compute_tier_overlap(store: DataFrame, page_size: int) -> DataFrame:
    """Compute the sizes, overlap and Jaccard similarity of each user's displayed nearline and offline lists."""
    pages = get_user_lists(store).withColumn("page", _page_item_ids(page_size))
    per_user = pages.groupBy("user_id").agg(
        *(
            flatten(collect_list(when(col("tier") == tier, col("page")))).alias(tier)
            for tier in TIERS
        )
    )
    sizes = per_user.select(
        "user_id",
        *(size(tier).cast("bigint").alias(f"n_{tier}") for tier in TIERS),
        size(array_intersect(*TIERS)).cast("bigint").alias("n_shared"),
    )
    return sizes.withColumn(
        "jaccard", jaccard(col("n_shared"), col("n_nearline"), col("n_offline"))
    )


def compute_catalog_coverage(
    store: DataFrame, movies: DataFrame, page_size: int
) -> DataFrame:
    """Compute each tier's catalog coverage and the Gini coefficient of its per-movie list counts.

    The coefficient weights each movie's count by the number of movies ranked below it minus the number above. Movies
    with equal counts are grouped, so only the distinct counts are sorted: at most sqrt(2 * entries).
    """
    lists = get_user_lists(store)
    n_movies = movies.count()
    by_item = lists.select(
        "tier", explode(_page_item_ids(page_size)).alias("item_id")
    ).groupBy("tier", "item_id")
    histogram = (
        filter_in_catalog(by_item.count(), movies)
        .groupBy("tier", "count")
        .agg(count("*").alias("n_alike"))
    )
    n_tied = col("n_alike")
    exposure = col("count").cast("double") * n_tied
    n_above = (
        F.sum(n_tied).over(Window.partitionBy("tier").orderBy(desc("count"))) - n_tied
    )
    histogram = histogram.withColumn("lead", n_movies - 2 * n_above - n_tied)
    exposure_stats = histogram.groupBy("tier").agg(
        F.sum(n_tied).alias("n_covered"),
        (F.sum(exposure * col("lead")) / (n_movies * F.sum(exposure))).alias("gini"),
    )
    list_counts = lists.agg(
        *(count_if(col("tier") == tier).alias(tier) for tier in TIERS)
    )
    tier_stats = (
        list_counts.unpivot([], TIERS, "tier", "n_lists")
        .join(exposure_stats, "tier", "left")
        .fillna(0, "n_covered")
    )
    coverage = try_divide("n_covered", lit(n_movies))
    return tier_stats.select(
        "tier", "n_lists", "n_covered", coverage.alias("coverage"), "gini"
    )


def get_displayed_items(
    store: DataFrame, page_size: int = defaults.PAGE_SIZE
) -> DataFrame:
    """Return each list's displayed movies as `cache_key, item_id, pos`, deduplicated to their first position."""
    entries = explode_list_entries(store, page_size).where(col("item_id").isNotNull())
    return entries.groupBy("cache_key", "item_id").agg(F.min("pos").alias("pos"))


def match_events_to_lists(events: DataFrame, store: DataFrame) -> DataFrame:
    """Join each event to its user's lists that display the movie. Returns `cache_key, ts, event_id, pos, liked`.

    Only the lists of users in `events` are unpacked, so a micro-batch never shuffles the store.
    """
    user_id = col("user_id")
    keyed_events = events.withColumn(
        "cache_key",
        explode(array(packing.nearline_key(user_id), packing.offline_key(user_id))),
    )
    matched = skew_join(
        keyed_events,
        get_displayed_items(filter_by_batch_keys(store, keyed_events, "cache_key")),
        ["cache_key", "item_id"],
    )
    return matched.select(
        "cache_key", "ts", "event_id", "pos", is_like().alias("liked")
    )


def with_last_impression(
    events: DataFrame, impressions: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Add `shown_at, request_id, tier` from the latest request for each event's list, as of the event.

    Events with no request in the preceding `max_gap_seconds` are dropped.
    """
    matched = as_of_join(
        events, impressions.select("cache_key", "ts", "request_id", "tier"), "cache_key"
    )
    matched = matched.selectExpr(
        *events.columns, "latest.ts AS shown_at", "latest.request_id", "latest.tier"
    )
    return matched.where(
        unix_micros("ts") - unix_micros("shown_at")
        <= max_gap_seconds * MICROS_PER_SECOND
    )


def _page_item_ids(page_size: int) -> Column:
    page = F.slice(packing.entries(col("cache_value")), 1, page_size)
    return array_distinct(array_compact(transform(page, packing.entry_item)))
