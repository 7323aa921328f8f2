"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap an expression for `withColumn` so that it is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which can run the
    same regex many times. Generator output is not inlined.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often it is referenced, including inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]
