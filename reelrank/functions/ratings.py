"""Validation rules for rows with `user_id`, `item_id` and `rating` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from reelrank import defaults
from reelrank.functions.numbers import is_finite


def has_ids() -> Column:
    """Check that both `user_id` and `item_id` are non-null."""
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def is_rating_in_range() -> Column:
    """Check that the rating is in the valid range. False for null and NaN."""
    return col("rating").isNotNull() & col("rating").between(
        defaults.MIN_RATING, defaults.MAX_RATING
    )


def is_like() -> Column:
    """Check whether the rating meets the like threshold."""
    return col("rating") >= defaults.LIKE_RATING


def is_valid_rating() -> Column:
    """Check that the row is valid for model training or evaluation."""
    return has_ids() & is_rating_in_range()


def is_valid_event() -> Column:
    """Check that the row is valid for the nearline tier, which accepts any finite rating."""
    return has_ids() & is_finite(col("rating"))


def rejection_reason() -> Column:
    """Return the first applicable rejection reason for a row that has already failed validation."""
    return (
        when(~has_ids(), "null_id")
        .when(col("rating").isNull(), "null_rating")
        .when(~is_finite(col("rating")), "not_finite")
        .otherwise("rating_range")
    )
