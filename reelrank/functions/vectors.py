"""Column expressions for factor vectors stored as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, expr, forall, size

from reelrank.functions.numbers import is_finite


def is_valid_vector(features: Column, rank: int) -> Column:
    """Check that the array contains exactly `rank` values, all finite."""
    return features.isNotNull() & (size(features) == rank) & forall(features, is_finite)


def is_nonzero_vector(features: Column) -> Column:
    """Return false for the zero vector, for which cosine similarity is undefined."""
    return (array_max(features) > 0) | (array_min(features) < 0)


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product of two array columns, or null if either is null. Unrolled to stay within codegen."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(rank)))
