"""Apply one computation to many columns at once."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType

from tablewright.functions.literals import array, struct, text
from tablewright.functions.numeric import as_double, finite_or_null

FLOAT_TYPES = (FloatType, DoubleType)

# Wide tables are scanned in batches of this many columns. Parquet reads each column only once
# either way, but a batch is narrow enough for whole-stage code generation.
COLUMN_BATCH_SIZE = 32


def columns_of_type(
    df: DataFrame, data_type: type[DataType] | tuple[type[DataType], ...]
) -> list[str]:
    """Return the names of the columns of the given type, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring`` (case-sensitive), in schema order."""
    return [name for name in df.columns if substring in name]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column with each source's name."""
    return union_all(
        df.selectExpr(f"{text(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def stack(df: DataFrame, exprs: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot same-typed expressions into ``position`` and ``value``, after the ``keep`` columns.

    Grouping by ``position`` then needs only one set of aggregates, regardless of the column count.
    """
    if not exprs:
        raise ValueError("need at least one column")
    return union_all(
        df.selectExpr(
            *keep,
            f"posexplode({array(exprs[start : start + COLUMN_BATCH_SIZE])}) AS (slot, value)",
        ).selectExpr("* EXCEPT (slot, value)", f"slot + {start} AS position", "value")
        for start in range(0, len(exprs), COLUMN_BATCH_SIZE)
    )


def stack_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns with ``stack``, replacing non-finite values with null.

    Without ``keep``, every position is present even if the input is empty.
    """
    stacked_df = stack(df, [as_double(column) for column in columns], keep)
    stacked_df = stacked_df.selectExpr(
        "* EXCEPT (value)", f"{finite_or_null('value')} AS value"
    )
    return stacked_df if keep else pad_positions(stacked_df, len(columns))


def pad_positions(stacked_df: DataFrame, n_positions: int) -> DataFrame:
    """Add a row of nulls per position so that every column is reported even for empty input."""
    positions_df = stacked_df.sparkSession.range(
        n_positions, numPartitions=1
    ).selectExpr("int(id) AS position")
    return stacked_df.unionByName(positions_df, allowMissingColumns=True)


def aggregate_per_column(
    df: DataFrame, statistics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Evaluate ``{column: {statistic: aggregate}}`` and return one row per column.

    Unlike ``stack``, this supports columns of different types. The generated code grows with the
    column count, so it is best suited to a few simple aggregates per column.
    """
    struct_exprs = (
        struct({"column_name": text(name), **fields})
        for name, fields in statistics.items()
    )
    return union_all(
        df.selectExpr(f"{array(batch)} AS statistics").selectExpr("inline(statistics)")
        for batch in batched(struct_exprs, COLUMN_BATCH_SIZE)
    )
