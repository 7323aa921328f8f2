"""Numeric expressions: finiteness checks, ranking keys and ratios."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, try_divide, when

from reelrank import defaults


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and positive or negative infinity. Spark orders NaN above infinity."""
    return number.isNotNull() & (number > -math.inf) & (number < math.inf)


def rank_key(score: Column, decimals: int = defaults.RANK_DECIMALS) -> Column:
    """Return a sort key equivalent to the score rounded half away from zero.

    Avoids `F.round`, which allocates a BigDecimal for every row.
    """
    scaled = score * 10.0**decimals
    rounded = (scaled + signum(score) * 0.5).cast("bigint")
    return when(F.abs(scaled) < 2.0**52, rounded).otherwise(scaled)


def jaccard(intersection_size: Column, left_size: Column, right_size: Column) -> Column:
    """Compute Jaccard similarity (intersection over union), or null if both sets are empty."""
    return try_divide(intersection_size, left_size + right_size - intersection_size)
