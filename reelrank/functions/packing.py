"""Text serialization format for the serving store.

Key `17` holds user 17's nearline list as `item,score|item,score`.
Key `17_offline` holds the offline list as `item|item`, in rank order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    lit,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from reelrank.functions.numbers import is_finite
from reelrank.functions.text import (
    ID_PATTERN,
    SCIENTIFIC_PATTERN,
    is_full_match,
    parse_id,
)

OFFLINE_SUFFIX = "_offline"
_USER_ID_PATTERN = "[1-9][0-9]{0,17}"


def nearline_key(user_id: Column) -> Column:
    """Build the key for a user's nearline list."""
    return user_id.cast("string")


def offline_key(user_id: Column) -> Column:
    """Build the key for a user's offline list."""
    return concat(user_id.cast("string"), lit(OFFLINE_SUFFIX))


def request_key(user_id: Column, tier: Column) -> Column:
    """Return the lookup key for a page request, or null if it is invalid. 'online' uses the nearline list."""
    return when(tier == "offline", offline_key(user_id)).when(
        tier.isin("nearline", "online"), nearline_key(user_id)
    )


def parse_key_tier(key: Column) -> Column:
    """Return the key's tier, 'nearline' or 'offline', or null if it is not a user list key."""
    return when(is_full_match(key, _USER_ID_PATTERN), "nearline").when(
        is_full_match(key, _USER_ID_PATTERN + OFFLINE_SUFFIX), "offline"
    )


def parse_key_user_id(key: Column) -> Column:
    """Extract the user id from a nearline or offline key."""
    return substring_index(key, "_", 1).try_cast("bigint")


def entries(value: Column) -> Column:
    """Split a list into entries in stored order, including empty and malformed ones. An empty value yields none."""
    return when(value != "", split(value, r"\|")).otherwise(
        array().cast("array<string>")
    )


def entry_item(entry: Column) -> Column:
    """Parse the item id to serve from an entry (the text before any comma), or return null if it is invalid."""
    return parse_id(substring_index(entry, ",", 1))


def parse_entry_score(entry: Column) -> Column:
    """Parse the score from an `item,score` entry, or return null if the entry is malformed."""
    score = substring_index(entry, ",", -1).try_cast("double")
    return when(
        is_full_match(entry, f"{ID_PATTERN},{SCIENTIFIC_PATTERN}") & is_finite(score),
        score,
    )


def parse_scored_entries(value: Column) -> Column:
    """Parse a nearline list into `(item_id, score)` structs in stored order, dropping malformed entries."""
    parsed = transform(
        entries(value),
        lambda entry: struct(
            entry_item(entry).alias("item_id"), parse_entry_score(entry).alias("score")
        ),
    )
    return F.filter(parsed, lambda entry: entry["score"].isNotNull())


def pack_ids(item_ids: Column) -> Column:
    """Serialize an array of ids as an offline list."""
    return array_join(item_ids.cast("array<string>"), "|")


def pack_scored(item_ids: Column, scores: Column) -> Column:
    """Serialize parallel id and score arrays as a nearline list. Doubles round-trip exactly."""
    return array_join(
        zip_with(item_ids, scores, lambda item, score: concat_ws(",", item, score)), "|"
    )
