"""Select, rename, fill, round and combine columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import number, quote
from tablewright.functions.numeric import (
    as_double,
    finite_or_null,
    ratio,
    round_half_even,
)
from tablewright.operators.columnwise import (
    FLOAT_TYPES,
    aggregate_per_column,
    columns_containing,
    columns_of_type,
)
from tablewright.operators.joins import join
from tablewright.sources import scratch


def select_containing(
    df: DataFrame, substring: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, followed by those whose name contains ``substring``."""
    return df.selectExpr(
        *map(quote, dict.fromkeys([*keep, *columns_containing(df, substring)]))
    )


def filter_below(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return the rows where ``column`` is below ``threshold``, excluding null and NaN."""
    return df.filter(f"{quote(column)} < {number(threshold)}")


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"got {len(names)} names for the {len(df.columns)} columns {df.columns}"
        )
    return df.toDF(*names)


def rename_mapped(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Unknown names are ignored."""
    return rename_by_position(df, [mapping.get(name, name) for name in df.columns])


def fill_numeric(
    df: DataFrame, value: float = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN with ``value`` in numeric columns, optionally limited to ``columns``."""
    return df.na.fill(
        value, None if columns is None else [quote(name) for name in columns]
    )


def round_floats(df: DataFrame, scale: int = 2) -> DataFrame:
    """Round all floating-point columns half to even, using their shortest decimal form."""
    return df.withColumns(
        {
            name: F.expr(round_half_even(as_double(name), scale)).cast(
                df.schema[name].dataType
            )
            for name in columns_of_type(df, FLOAT_TYPES)
        }
    )


def concat_as_text(df: DataFrame, columns: Sequence[str], output: str) -> DataFrame:
    """Concatenate ``columns`` as strings into ``output`` with no separator; null if any is null."""
    return df.withColumn(
        output, F.concat(*(F.col(quote(name)).cast("string") for name in columns))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and sum the finite values of each column. The sum is null if there are none."""
    values = {name: finite_or_null(quote(name)) for name in columns}
    return aggregate_per_column(
        df,
        {
            name: {"n_values": f"count({v})", "total": f"sum({v})"}
            for name, v in values.items()
        },
    )


def with_share_of_total(df: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_total``, the sum of all finite values, and each row's ``<column>_norm``.

    The share is null if the value is not finite or the total is zero. The total is a scalar
    subquery, so the rows themselves are never shuffled.
    """
    return _with_total_and_share(
        df, column, df.selectExpr(f"sum({finite_or_null(quote(column))})")
    )


def with_share_of_group(
    df: DataFrame, column: str, by: str, output: str, and_of_total: bool = False
) -> DataFrame:
    """Add each value's share of its group's total; null where the grouping key is null.

    ``and_of_total`` also adds the columns of ``with_share_of_total``. The first scan computes the
    group totals, from which the grand total and hot keys are derived. A second scan joins them
    back, because a window would process an entire group in one task.
    """
    aggs = F.expr("count(*) AS _rows"), F.expr(
        f"sum({finite_or_null(quote(column))}) AS _group_total"
    )
    groups = scratch.stage(df.groupBy(quote(by)).agg(*aggs))
    joined = join(
        df, groups.drop("_rows"), by, "left", left_keys=groups.drop("_group_total")
    )
    share = F.expr(ratio(quote(column), "_group_total")).alias(output)
    result = joined.select(*map(quote, df.columns), share)
    grand_total = groups.selectExpr("sum(_group_total)")
    return (
        _with_total_and_share(result, column, grand_total) if and_of_total else result
    )


def _with_total_and_share(df: DataFrame, column: str, total_df: DataFrame) -> DataFrame:
    total_col = f"{column}_total"
    share = F.expr(ratio(quote(column), quote(total_col)))
    return df.withColumn(total_col, total_df.scalar()).withColumn(
        f"{column}_norm", share
    )
