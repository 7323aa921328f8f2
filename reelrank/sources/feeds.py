"""Read text feeds and parse their lines into typed rows.

Input lines have the columns `line_id, file_name, line_no, raw_line`. Each parser preserves these and adds the
typed fields and a rejection `reason`. Valid lines have a null `reason`; invalid lines have null typed fields.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

from reelrank.functions.once import evaluate_once
from reelrank.functions.ratings import is_rating_in_range
from reelrank.functions.text import DECIMAL_PATTERN, ID_PATTERN, is_full_match
from reelrank.runtime import materialize

LINE_COLUMNS = ["line_id", "file_name", "line_no", "raw_line"]

# Matches a quoted or unquoted CSV field. Possessive quantifiers prevent a regex stack overflow on very long titles.
_CSV_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


@dataclass(frozen=True)
class _Field:
    name: str
    type: str
    pattern: str


_USER = _Field("user_id", "bigint", ID_PATTERN)
_ITEM = _Field("item_id", "bigint", ID_PATTERN)
_RATING = _Field("rating", "double", DECIMAL_PATTERN)
_ANY_TEXT = "(?s).*"
_OPTIONAL_ID = f"(?:{ID_PATTERN})?"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines. `line_id` is sequential across files, ordered by file name.

    Lines are numbered within each input split on read; only the per-split line counts are summed across tasks.
    """
    split_key = ["file_name", "start"]
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("raw_line"),
        )
    )
    splits = lines.groupBy(split_key).agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    splits = splits.select(
        *split_key,
        (F.sum("size").over(Window.orderBy(*split_key)) - col("last_serial")).alias(
            "id_shift"
        ),
        (
            F.sum("size").over(Window.partitionBy("file_name").orderBy("start"))
            - col("last_serial")
        ).alias("no_shift"),
    )
    return lines.join(splits, split_key).select(
        (col("serial") + col("id_shift")).alias("line_id"),
        "file_name",
        (col("serial") + col("no_shift")).alias("line_no"),
        "raw_line",
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse `user,item,rating,seconds` lines, skipping the header."""
    fields = [_USER, _ITEM, _RATING, _Field("epoch_s", "bigint", ID_PATTERN)]
    return _validate_rating_range(_parse_numbers(_drop_header(lines), fields), fields)


def parse_holdout(lines: DataFrame) -> DataFrame:
    """Parse headerless `item,user,rating` lines. Note that the item ID comes first."""
    fields = [_ITEM, _USER, _RATING]
    return _validate_rating_range(_parse_numbers(lines, fields), fields)


def parse_similarities(lines: DataFrame) -> DataFrame:
    """Parse headerless `item,neighbor,sim` lines."""
    return _parse_numbers(
        lines,
        [
            _ITEM,
            _Field("neighbor_id", "bigint", ID_PATTERN),
            _Field("sim", "double", DECIMAL_PATTERN),
        ],
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse `item,title,genres` lines with CSV quoting, skipping the header."""
    fields = [
        _ITEM,
        _Field("title", "string", _ANY_TEXT),
        _Field("genres", "string", _ANY_TEXT),
    ]
    return _parse_quoted(_drop_header(lines), fields)


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse `item,imdb,tmdb` CSV lines, skipping the header. The IMDb ID stays a string to preserve leading zeros."""
    fields = [
        _ITEM,
        _Field("imdb_id", "string", _OPTIONAL_ID),
        _Field("tmdb_id", "bigint", _OPTIONAL_ID),
    ]
    return _parse_quoted(_drop_header(lines), fields)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows."""
    return parsed.where(col("reason").isNull()).drop("raw_line", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their source location, raw text and rejection reason."""
    return parsed.where(col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def _drop_header(lines: DataFrame) -> DataFrame:
    return lines.where(col("line_no") != 1)


def _cast_fields(
    lines: DataFrame, fields: list[_Field], values: list[Column], reason: Column
) -> DataFrame:
    is_valid = col("verdict").isNull()
    typed_columns = [
        when(is_valid, value.try_cast(field.type)).alias(field.name)
        for field, value in zip(fields, values)
    ]
    return lines.withColumn("verdict", evaluate_once(reason)).select(
        *LINE_COLUMNS, *typed_columns, col("verdict").alias("reason")
    )


def _parse_numbers(lines: DataFrame, fields: list[_Field]) -> DataFrame:
    text = btrim("raw_line", lit(" \t\r"))
    lines = lines.withColumn("parts", split(text, ","))
    reason = when(size("parts") != len(fields), "field_count").when(
        ~is_full_match(text, ",".join(field.pattern for field in fields)), "bad_number"
    )
    return _cast_fields(
        lines, fields, [get("parts", i) for i in range(len(fields))], reason
    )


def _validate_rating_range(parsed: DataFrame, fields: list[_Field]) -> DataFrame:
    reason = coalesce("reason", when(~is_rating_in_range(), "rating_range"))
    return _cast_fields(parsed, fields, [col(field.name) for field in fields], reason)


def _parse_quoted(lines: DataFrame, fields: list[_Field]) -> DataFrame:
    """Parse single-line CSV strictly. Spark's CSV reader tolerates malformed quotes, which must be rejected here."""
    text = regexp_replace("raw_line", r"\r\z", "")
    record_pattern = ",".join([f"({_CSV_FIELD})"] * len(fields))
    lines = lines.withColumns(
        {
            field.name: _unquote(regexp_extract(text, rf"\A{record_pattern}\z", i))
            for i, field in enumerate(fields, 1)
        }
    )
    reason = when(
        ~is_full_match(text, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"), "bad_quotes"
    )
    reason = reason.when(~is_full_match(text, record_pattern), "field_count")
    for field in fields:
        reason = reason.when(
            ~is_full_match(col(field.name), field.pattern), "bad_number"
        )
    return _cast_fields(
        lines, fields, [nullif(col(field.name), lit("")) for field in fields], reason
    )


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
