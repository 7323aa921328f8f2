"""Transform the serving store's `cache_key, cache_value` entries into recommendation pages."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank import defaults
from reelrank.functions import packing
from reelrank.functions.catalog import imdb_key, short_title
from reelrank.functions.once import evaluate_once
from reelrank.functions.text import format_six_decimals
from reelrank.operators.as_of import as_of_join
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import (
    collect_ordered,
    number_rows,
    explode_with_rank,
    top_k,
)


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered page requests and add the `cache_key` each one reads, which is null for a bad request."""
    return requests.distinct().withColumn(
        "cache_key", packing.request_key(col("user_id"), col("tier"))
    )


def get_user_lists(store: DataFrame) -> DataFrame:
    """Return the store entries that hold a user's list, with `tier` and `user_id` parsed from the key."""
    key = col("cache_key")
    lists = store.withColumns(
        {"tier": packing.parse_key_tier(key), "user_id": packing.parse_key_user_id(key)}
    )
    return lists.where("tier IS NOT NULL")


def explode_list_entries(lists: DataFrame, limit: int | None = None) -> DataFrame:
    """Replace `cache_value` with one row for each of its first `limit` entries: `list_size, pos, entry, item_id`."""
    passthrough_cols = [name for name in lists.columns if name != "cache_value"]
    parsed = lists.select(
        *passthrough_cols, packing.entries(col("cache_value")).alias("entries")
    )
    limited_entries = col("entries") if limit is None else F.slice("entries", 1, limit)
    list_size = size("entries").cast("bigint").alias("list_size")
    exploded = parsed.select(
        *passthrough_cols, list_size, posexplode(limited_entries).alias("pos", "entry")
    )
    return exploded.withColumn("pos", col("pos") + 1).withColumn(
        "item_id", evaluate_once(packing.entry_item(col("entry")))
    )


def filter_in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep the rows whose `item_id` exists in the movie catalog."""
    return skew_join(df, movies.select("item_id"), "item_id", "left_semi")


def filter_unseen(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Keep the rows whose `user_id, item_id` pair is not in `seen`."""
    return df.join(
        seen.select("user_id", "item_id").distinct(),
        ["user_id", "item_id"],
        "left_anti",
    )


def parse_store_entries(store: DataFrame) -> DataFrame:
    """Parse every list entry into typed columns. `is_good` flags the entries that match their tier's format."""
    entry = col("entry")
    is_nearline = col("tier") == "nearline"
    entries = explode_list_entries(get_user_lists(store)).withColumn(
        "score", evaluate_once(when(is_nearline, packing.parse_entry_score(entry)))
    )
    is_bare_id = col("item_id").isNotNull() & ~entry.contains(",")
    return entries.withColumn(
        "is_good", when(is_nearline, col("score").isNotNull()).otherwise(is_bare_id)
    )


def serialize_offline_lists(lists: DataFrame) -> DataFrame:
    """Add the `cache_key` and serialized `cache_value` for each `user_id, item_ids` list."""
    return lists.withColumns(
        {
            "cache_key": packing.offline_key(col("user_id")),
            "cache_value": packing.pack_ids(col("item_ids")),
        }
    )


def serialize_nearline_lists(candidates: DataFrame) -> DataFrame:
    """Serialize each user's scored candidates as a store entry, highest score first, with scores at six decimals."""
    entries = candidates.withColumns(
        {
            "order": struct(-F.round("score", 6), "item_id"),
            "entry": concat_ws(",", "item_id", format_six_decimals(col("score"))),
        }
    )
    serialized = entries.groupBy("user_id").agg(
        array_join(collect_ordered("order", "entry"), "|").alias("cache_value")
    )
    return serialized.select(
        packing.nearline_key(col("user_id")).alias("cache_key"), "cache_value"
    )


def get_stored_nearline_lists(users: DataFrame, store: DataFrame) -> DataFrame:
    """Return the well-formed entries of the given users' nearline lists as `user_id, item_ids, scores`."""
    cache_hits = users.withColumn(
        "cache_key", packing.nearline_key(col("user_id"))
    ).join(store, "cache_key")
    parsed = cache_hits.withColumn(
        "entries", evaluate_once(packing.parse_scored_entries(col("cache_value")))
    )
    return parsed.select(
        "user_id",
        col("entries.item_id").alias("item_ids"),
        col("entries.score").alias("scores"),
    )


def assemble_histories(events: DataFrame, store: DataFrame) -> DataFrame:
    """Return each active user's stored list followed by their events as `user_id, pos, item_id, rating, origin`."""
    lists = get_stored_nearline_lists(events.select("user_id").distinct(), store)
    stored = lists.select(
        "user_id", posexplode(arrays_zip("item_ids", "scores")).alias("at", "entry")
    )
    stored = stored.select(
        "user_id", col("at") + 1, "entry.item_ids", "entry.scores", lit("stored")
    )
    sizes = lists.select("user_id", size("item_ids").alias("n_stored"))
    numbered_events = skew_join(
        number_rows(events, "user_id", [col("event_id")]), sizes, "user_id", "left"
    )
    pos = col("pos") + zeroifnull("n_stored")
    return numbered_events.select(
        "user_id", pos.alias("pos"), "item_id", "rating", lit("event").alias("origin")
    ).union(stored)


def check_cache_hits(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return the cache lookup status and list size for each request."""
    sizes = store.select(
        "cache_key",
        size(packing.entries(col("cache_value"))).cast("bigint").alias("size"),
    )
    status = (
        when(col("cache_key").isNull(), "bad_request")
        .when(col("size").isNull(), "miss")
        .when(col("size") == 0, "empty")
        .otherwise("hit")
    )
    return skew_join(prepare_requests(requests), sizes, "cache_key", "left").select(
        "request_id",
        status.alias("status"),
        "cache_key",
        zeroifnull("size").alias("list_size"),
    )


def find_offline_cache_misses(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return the users who requested a missing or empty offline list, with its `cache_key` and `n_misses`."""
    offline_requests = prepare_requests(
        requests.where("tier = 'offline' AND user_id IS NOT NULL")
    )
    counts = offline_requests.groupBy("user_id", "cache_key").agg(
        count("*").alias("n_misses")
    )
    return counts.join(store.where("cache_value != ''"), "cache_key", "left_anti")


def build_display_cards(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Enrich the catalog with the display fields `short_title` and `imdb_key`."""
    cards = movies.join(
        links.select("item_id", imdb_key(col("imdb_id")).alias("imdb_key")),
        "item_id",
        "left",
    )
    return cards.withColumn("short_title", short_title(col("title")))


def render_pages(
    requests: DataFrame,
    store: DataFrame,
    movies: DataFrame,
    links: DataFrame,
    page_size: int = defaults.PAGE_SIZE,
) -> DataFrame:
    """Return the display cards for each request. Lists are counted, then truncated, then filtered to catalog movies.

    Each list is rendered once, regardless of how many requests read it.
    """
    keyed_requests = prepare_requests(requests)
    requested_lists = store.join(
        keyed_requests.select("cache_key").distinct(), "cache_key", "left_semi"
    )
    pages = skew_join(
        explode_list_entries(requested_lists, page_size),
        build_display_cards(movies, links),
        "item_id",
    )
    return skew_join(keyed_requests, pages, "cache_key").select(
        "request_id", "pos", "item_id", "list_size", "short_title", "imdb_key"
    )


def render_point_in_time_pages(
    requests: DataFrame, list_versions: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the catalog movies served to each nearline request, given all list versions with `user_id, ts, event_id`."""
    nearline_requests = requests.where(
        "tier IN ('nearline', 'online') AND user_id IS NOT NULL"
    ).distinct()
    matched = as_of_join(
        nearline_requests, list_versions.select("user_id", "ts", "event_id"), "user_id"
    ).where("latest IS NOT NULL")
    pages = skew_join(
        matched.select("request_id", "latest.event_id"),
        list_versions.drop("user_id", "ts"),
        "event_id",
    )
    return filter_in_catalog(
        explode_with_rank(pages, item_id="item_ids", score="scores"), movies
    ).withColumnRenamed("rank", "pos")


def pivot_tier_cards(
    users: DataFrame, tiers: dict[str, DataFrame], cards: DataFrame, page_size: int
) -> DataFrame:
    """Pivot ranked tiers into one row per user and `pos`, with card columns per tier that are null for unknown movies."""
    tier_pages = (
        df.where(col("rank") <= page_size).select(
            "user_id", col("rank").alias("pos"), "item_id", lit(name)
        )
        for name, df in tiers.items()
    )
    entries = reduce(DataFrame.union, tier_pages).toDF(
        "user_id", "pos", "item_id", "tier"
    )
    entries = entries.join(users, "user_id", "left_semi")
    slots = users.select(
        "user_id", explode(sequence(lit(1), lit(page_size))).alias("pos")
    )
    fields = {"item_id": "item_id", "title": "short_title", "imdb_key": "imdb_key"}
    padded = skew_join(entries, cards.select(*fields.values()), "item_id").unionByName(
        slots, allowMissingColumns=True
    )
    return padded.groupBy("user_id", "pos").agg(
        *(
            F.max(when(col("tier") == tier, col(column))).alias(f"{tier}_{name}")
            for tier in tiers
            for name, column in fields.items()
        )
    )


def blend_lists(
    users: DataFrame,
    store: DataFrame,
    popular: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    page_size: int = defaults.PAGE_SIZE,
) -> DataFrame:
    """Build one page of unseen catalog movies per user from their nearline list, then offline list, then `popular`.

    `popular` is a short ranked list of `rank, item_id` shared by all users.
    """
    user_id = col("user_id")
    origins = ["nearline", "offline", "popular"]
    cache_keys = array(packing.nearline_key(user_id), packing.offline_key(user_id))
    user_keys = users.select(
        user_id, posexplode(cache_keys).alias("source", "cache_key")
    )
    personalized = filter_in_catalog(
        explode_list_entries(store.join(user_keys, "cache_key")), movies
    ).select(user_id, "source", "pos", "item_id")
    popular_ids = (
        filter_in_catalog(popular, movies)
        .agg(collect_ordered("rank", "item_id"))
        .scalar()
    )
    fallback = users.select(user_id, popular_ids.alias("favourites"))
    fallback = fallback.select(
        user_id, lit(origins.index("popular")), posexplode("favourites")
    )
    # Pack source and position into one bigint so that the minimum can use a hash aggregation.
    sort_key = shiftleft(col("source").cast("bigint"), 32) + col("pos")
    deduplicated = (
        personalized.union(fallback)
        .groupBy("user_id", "item_id")
        .agg(F.min(sort_key).alias("place"))
    )
    page = top_k(
        filter_unseen(deduplicated, seen), ["user_id"], [col("place")], page_size
    )
    return page.select(
        user_id,
        "rank",
        "item_id",
        lit(origins)[shiftright("place", 32).cast("int")].alias("origin"),
    )


def prune_lists(store: DataFrame, movies: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove malformed, unknown, duplicate and seen movies from every list; `cache_value` is null if none remain."""
    lists = get_user_lists(store)
    valid_entries = filter_in_catalog(explode_list_entries(lists), movies)
    deduplicated = valid_entries.groupBy("cache_key", "user_id", "item_id").agg(
        F.min("pos").alias("pos")
    )
    retained_positions = (
        filter_unseen(deduplicated, seen)
        .groupBy("cache_key")
        .agg(sort_array(collect_list("pos")).alias("kept"))
    )
    lists = lists.join(retained_positions, "cache_key", "left").withColumn(
        "entries", packing.entries(col("cache_value"))
    )
    n_kept = zeroifnull(array_size("kept")).cast("bigint")
    return lists.select(
        "cache_key",
        array_join(
            transform("kept", lambda pos: element_at("entries", pos)), "|"
        ).alias("cache_value"),
        n_kept.alias("n_kept"),
        (size("entries") - n_kept).alias("n_removed"),
    )


def sample_random_items(
    users: DataFrame, n: int, id_range: int, seed: int
) -> DataFrame:
    """Sample `n` ids per user with replacement as `user_id, rank, item_id`, by hashing the seed, user and rank."""
    slots = users.select("user_id", explode(sequence(lit(1), lit(n))).alias("rank"))
    return slots.withColumn(
        "item_id", pmod(xxhash64(lit(seed), "user_id", "rank"), lit(id_range))
    )
