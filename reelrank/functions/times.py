"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    year,
)

# 2100-01-01 UTC. In practice, larger values are epoch milliseconds.
MAX_EPOCH_SECONDS = 4_102_444_800
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def is_plausible_epoch(epoch_s: Column) -> Column:
    """Return false for nulls, non-positive sentinel values and epoch milliseconds."""
    return epoch_s.isNotNull() & (epoch_s > 0) & (epoch_s < MAX_EPOCH_SECONDS)


def epoch_date(epoch_s: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_s / SECONDS_PER_DAY).try_cast("int"))


def utc_date(ts: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_date(unix_seconds(ts))


def year_label(epoch_s: Column) -> Column:
    """Return the UTC year as a string, or 'unknown' for an implausible epoch value."""
    return when(
        is_plausible_epoch(epoch_s), year(epoch_date(epoch_s)).cast("string")
    ).otherwise("unknown")


def window_start(ts: Column, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))
