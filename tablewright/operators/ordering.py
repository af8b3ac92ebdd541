"""Sort, number and preview whole tables.

Ascending order puts nulls first and NaN last; descending order is the reverse. Strings are ordered
by Unicode code point.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array, quote
from tablewright.sources import scratch
from tablewright.sources.sizing import limit_partitions

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


@dataclass(frozen=True)
class KeyOrder:
    """A sort order that a join can pre-partition for: the join ``key``, then ``then`` ascending."""

    key: str
    then: str
    descending: bool = False

    def __iter__(self) -> Iterator[Column]:
        yield F.desc(quote(self.key)) if self.descending else F.asc(quote(self.key))
        yield F.asc(quote(self.then))

    @property
    def range_column(self) -> str:
        """Name of the column that marks a DataFrame as range-partitioned by this order."""
        return (
            f"_range_by_{self.key}_{'desc' if self.descending else 'asc'}_{self.then}"
        )


def sort_rows(df: DataFrame, order: Order | KeyOrder) -> DataFrame:
    """Sort all rows, breaking ties by input partition ID to avoid skew from duplicate sort keys.

    If a join has already range-partitioned the rows by ``order``, only sort within partitions.
    """
    if isinstance(order, KeyOrder) and order.range_column in df.columns:
        return df.drop(order.range_column).sortWithinPartitions(*order)
    return df.orderBy(*order, F.spark_partition_id())


def number_rows(df: DataFrame, order: Order, output: str, start: int = 1) -> DataFrame:
    """Sort all rows and add consecutive row numbers as the first column.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions. The
    sorted DataFrame is checkpointed because range boundaries are sampled: recomputing it could
    produce different partitions from those that were counted.
    """
    sorted_df = scratch.checkpoint(
        sort_rows(df, order).selectExpr(
            "*", "spark_partition_id() AS _range", f"{_ROW_IN_PARTITION} AS _row"
        )
    )
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    offset_expr = array(f"{offset}L" for offset in offsets) + "[_range]"
    return sorted_df.selectExpr(
        f"{offset_expr} + _row AS {quote(output)}", "* EXCEPT (_range, _row)"
    )


def top_n_rows(df: DataFrame, order: Order, output: str, n: int = 20) -> DataFrame:
    """Return the first ``n`` sorted rows, numbered from 1. Each task emits at most ``n`` rows."""
    return _number_single_partition(
        limit_partitions(df).orderBy(*order).limit(n).coalesce(1), order, output
    )


def number_report(report: DataFrame, order: Order, output: str) -> DataFrame:
    """Sort and number rows in one task, for a result whose size does not grow with the input."""
    return _number_single_partition(report.repartition(1), order, output)


def _number_single_partition(df: DataFrame, order: Order, output: str) -> DataFrame:
    sorted_df = df.sortWithinPartitions(*order)
    return sorted_df.selectExpr(
        f"int(monotonically_increasing_id()) + 1 AS {quote(output)}", "*"
    )
