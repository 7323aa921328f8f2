"""Schemas and keys of the tables stored in a workspace."""

from reelrank.sources.inputs import SCHEMAS
from reelrank.sources.table import TableSpec

_USER_KEY = ("user_id",)
_ITEM_KEY = ("item_id",)
_USER_ITEM_KEY = ("user_id", "item_id")
_LINE_SCHEMA = "line_id bigint, file_name string, content_hash bigint, line_no bigint"
_SCORED_LIST_SCHEMA = "user_id bigint, item_ids array<bigint>, scores array<double>"
_STORE_ENTRY_SCHEMA = "cache_key string, cache_value string, line_id bigint"

# Ingestion tables and their merge targets.
RATING_FILES = TableSpec(
    "delivered_rating_files",
    "file_name string, content_hash bigint, id_shift bigint, last_line_id bigint, is_loaded boolean",
    ("file_name", "content_hash"),
)
DELIVERED_RATINGS = TableSpec(
    "delivered_ratings",
    f"{_LINE_SCHEMA}, user_id bigint, item_id bigint, rating double, epoch_s bigint, rated_at timestamp",
)
REJECTED_RATING_LINES = TableSpec(
    "quarantine/delivered_ratings", f"{_LINE_SCHEMA}, raw_line string, reason string"
)
RATINGS = TableSpec("ratings", SCHEMAS["ratings"], _USER_ITEM_KEY)
MOVIES = TableSpec("movies", SCHEMAS["movies"], _ITEM_KEY)
MOVIE_LINKS = TableSpec("movie_links", SCHEMAS["movie_links"], _ITEM_KEY)
DELIVERED_CATALOG = TableSpec(
    "delivered_catalog",
    f"{SCHEMAS['movies']}, imdb_id string, tmdb_id bigint",
    _ITEM_KEY,
)

# Item neighbors. The index stores each movie's top neighbors as parallel arrays; the lists are not truncated.
NEIGHBOR_INDEX = TableSpec(
    "neighbor_index",
    "item_id bigint, neighbor_ids array<bigint>, sims array<double>",
    _ITEM_KEY,
)
NEIGHBOR_LOOKUPS = TableSpec(
    "neighbor_lookups",
    "item_id bigint, neighbor_ids array<bigint>, sim_by_neighbor map<bigint,double>",
    _ITEM_KEY,
)
NEIGHBOR_LISTS = TableSpec(
    "neighbor_lists",
    "item_id bigint, first_rank bigint, list_size bigint, neighbors array<struct<neighbor_id:bigint,sim:double>>",
    ("item_id", "first_rank"),
)

# Recommendations. Store entries written by a stream record the ID of the source line.
OFFLINE_STORE = TableSpec("store/offline", _STORE_ENTRY_SCHEMA, ("cache_key",))
NEARLINE_STORE = TableSpec("store/nearline", _STORE_ENTRY_SCHEMA, ("cache_key",))
OFFLINE_LISTS = TableSpec("offline_lists", _SCORED_LIST_SCHEMA, _USER_KEY)
FEEDBACK_STATE = TableSpec(
    "feedback_state",
    f"{_SCORED_LIST_SCHEMA}, n_updates bigint, event_id bigint",
    _USER_KEY,
)
PAGES = TableSpec(
    "pages",
    "request_id bigint, pos int, item_id bigint, list_size bigint, short_title string, imdb_key string",
    ("request_id", "pos"),
)
REPLAYED_PAGES = TableSpec(
    "replayed_pages",
    "request_id bigint, pos int, item_id bigint, score double, event_id bigint, list_size bigint",
    ("request_id", "pos"),
)
PAGE_TIERS = ("random", "nearline", "offline")
TIERED_PAGES = TableSpec(
    "tiered_pages",
    "user_id bigint, pos int, "
    + ", ".join(
        f"{name}_item_id bigint, {name}_title string, {name}_imdb_key string"
        for name in PAGE_TIERS
    ),
    ("user_id", "pos"),
)

# Reports.
AUDIENCE_SKETCHES = TableSpec(
    "audience_sketches",
    "genre string, time_span string, n_ratings bigint, users binary, ratings binary",
    ("genre", "time_span"),
)

# Streaming state and output tables.
WIRE_RATINGS = TableSpec(
    "wire_ratings",
    "line_id bigint, ts timestamp, user_id bigint, item_id bigint, rating double",
)
WIRE_REFRESHES = TableSpec(
    "wire_refreshes", "line_id bigint, ts timestamp, user_id bigint"
)
REFRESH_REQUESTS = TableSpec(
    "refresh_requests",
    "user_id bigint, n_requests bigint, last_line_id bigint",
    _USER_KEY,
)
NEARLINE_LISTS = TableSpec(
    "nearline/lists",
    f"{_SCORED_LIST_SCHEMA}, event_id bigint, index_version int",
    _USER_KEY,
)
NEARLINE_BATCHES = TableSpec(
    "nearline/batches",
    "batch_id bigint, n_events bigint, n_rejected bigint, index_version int",
)
WIRE_LISTS = TableSpec(
    "wire_recommender/lists",
    f"{_SCORED_LIST_SCHEMA}, event_id bigint, sent_ms bigint",
    _USER_KEY,
)
RECENT_LISTS = TableSpec(
    "recent_lists",
    f"{_SCORED_LIST_SCHEMA}, events array<struct<ts:timestamp,event_id:bigint,item_id:bigint,rating:double>>",
    _USER_KEY,
)
ONLINE_LISTS = TableSpec(
    "online/lists", f"{_SCORED_LIST_SCHEMA}, features array<double>", _USER_KEY
)
LATEST_RATINGS = TableSpec(
    "latest_ratings",
    "user_id bigint, item_id bigint, rating double, ts timestamp, event_id bigint, n_events bigint",
    _USER_ITEM_KEY,
)
TRAFFIC_COUNTS = TableSpec(
    "traffic_counts",
    "window_start timestamp, n_lines bigint, n_events bigint, n_users bigint",
    ("window_start",),
)
TRENDING = TableSpec(
    "trending",
    "window_start timestamp, movies array<struct<item_id:bigint,n_likers:bigint,n_events:bigint>>",
    ("window_start",),
)
HOURLY_ERROR = TableSpec(
    "hourly_error",
    "window_start timestamp, n_events bigint, n_scored bigint, error_sum double, squared_error_sum double",
    ("window_start",),
)
SHOWN_LISTS = TableSpec(
    "attribution/shown",
    "slot bigint, cache_key string, request_id bigint, ts timestamp, tier string",
    ("slot", "cache_key", "request_id"),
)
LISTED_EVENTS = TableSpec(
    "attribution/events",
    "slot bigint, cache_key string, event_id bigint, ts timestamp, pos int, liked boolean",
    ("slot", "cache_key", "event_id"),
)
CREDITS = TableSpec(
    "attribution/credits",
    "event_id bigint, request_id bigint, tier string, pos int, liked boolean, shown_at timestamp",
    ("event_id",),
)


def tier_spec(tier: str) -> TableSpec:
    """Return the table spec for a recommendation tier. Each tier is overwritten independently."""
    return TableSpec(
        f"recommendations/{tier}",
        "user_id bigint, rank int, item_id bigint, score double",
        ("user_id", "rank"),
    )


def history_spec(stream_name: str) -> TableSpec:
    """Return the table spec for a stream's rating history, aggregated by user and movie."""
    return TableSpec(
        f"{stream_name}/history",
        "user_id bigint, item_id bigint, n bigint, likes bigint, total double",
        _USER_ITEM_KEY,
    )


def rejected_lines_spec(stream_name: str) -> TableSpec:
    """Return the quarantine table spec for a stream's rejected lines."""
    return TableSpec(
        f"quarantine/{stream_name}", f"{SCHEMAS['wire_lines']}, reason string"
    )


def rejected_events_spec(stream_name: str) -> TableSpec:
    """Return the quarantine table spec for a stream's rejected events."""
    return TableSpec(
        f"quarantine/{stream_name}", f"{SCHEMAS['rating_events']}, reason string"
    )


def late_rows_spec(
    stream_name: str, schema: str = SCHEMAS["rating_events"]
) -> TableSpec:
    """Return the quarantine table spec for rows that exceeded a stream's allowed lateness."""
    return TableSpec(f"quarantine/{stream_name}_late", schema)
