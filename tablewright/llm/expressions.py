"""Helpers that make Spark evaluate an expensive expression once instead of at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across higher-order functions, so the value is
    bound by aggregating over an empty array. Indexing a transformed array would also work, but
    Spark would then recompute the data type of the whole body on every evaluation.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a ``select`` column that later filters and projections cannot inline."""
    return F.explode_outer(F.array(value))
