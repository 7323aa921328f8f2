"""Parsing and formatting of ids and numbers in feeds, stream lines and stored lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, regexp_replace, when

# Up to 18 digits always fit in a 64-bit integer.
ID_PATTERN = "[0-9]{1,18}"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
SCIENTIFIC_PATTERN = DECIMAL_PATTERN + "(?:[eE][-+]?[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches. Unlike `$`, these anchors do not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    """Parse a string as an id, or return null if it is invalid."""
    return when(is_full_match(text, ID_PATTERN), text.try_cast("bigint"))


def format_plain_decimal(number: Column) -> Column:
    """Format a number between -1 and 1 at full precision, avoiding the scientific notation Spark uses below 0.001."""
    return when(F.abs(number) >= 0.001, number.cast("string")).otherwise(
        format_string("%.30f", number)
    )


def format_six_decimals(number: Column) -> Column:
    """Format a finite number to exactly six decimal places, without scientific notation or negative zero."""
    return coalesce(
        number.try_cast("decimal(38,6)").cast("string"), format_string("%.6f", number)
    )


def format_trimmed_decimal(number: Column) -> Column:
    """Format a finite number to six decimal places, stripping trailing zeros and any trailing decimal point."""
    return regexp_replace(format_six_decimals(number), r"\.0{6}\z|0{1,5}\z", "")
