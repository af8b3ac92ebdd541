"""Convert small tables between local Python data and Spark DataFrames.

Data is transferred in Arrow's columnar format, which preserves column types, including nullable
integers. Spark knows the exact row count of these DataFrames when it plans a join.
"""

from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str
LocalData = Iterable[Sequence] | Mapping[str, Sequence] | pd.DataFrame


class TooManyRowsError(ValueError):
    """Raised when a DataFrame has too many rows to collect to the driver."""


def create_dataframe(
    spark: SparkSession, data: LocalData, schema: Schema | None = None
) -> DataFrame:
    """Create a DataFrame from local data. Rows match ``schema`` by position, columns by name."""
    if isinstance(data, pd.DataFrame):
        return from_pandas(spark, data, schema)
    if isinstance(data, Mapping):
        return from_columns(spark, data, schema)
    return from_rows(spark, data, schema)


def from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: Schema | Sequence[str] | None = None,
) -> DataFrame:
    """Create a DataFrame from tuples or lists.

    ``schema`` is a full schema or a list of column names. Names default to ``_1``, ``_2``, ...
    """
    rows = list(rows)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if schema is None:
        if not rows:
            raise ValueError("a table without rows needs a schema")
        schema = [f"_{i + 1}" for i in range(len(rows[0]))]
    struct_type = schema if isinstance(schema, StructType) else None
    names = struct_type.names if struct_type else list(schema)
    if any(len(row) != len(names) for row in rows):
        raise ValueError(
            f"every row needs {len(names)} values, one for each of {names}"
        )
    columns = [pa.array([row[i] for row in rows]) for i in range(len(names))]
    return spark.createDataFrame(pa.table(columns, names=names), struct_type)


def from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: Schema | None = None
) -> DataFrame:
    """Create a DataFrame from ``{name: values}``; ``schema`` selects and casts columns by name."""
    return _from_arrow(spark, pa.table(dict(columns)), schema)


def from_pandas(
    spark: SparkSession, pandas_df: pd.DataFrame, schema: Schema | None = None
) -> DataFrame:
    """Like ``from_columns``, but for pandas. The index is dropped and missing values become null."""
    return _from_arrow(
        spark, pa.Table.from_pandas(pandas_df, preserve_index=False), schema
    )


def _from_arrow(
    spark: SparkSession, table: pa.Table, schema: Schema | None
) -> DataFrame:
    if schema is None:
        return spark.createDataFrame(table)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if missing_cols := [
        name for name in schema.names if name not in table.column_names
    ]:
        raise ValueError(f"the local table lacks the columns {missing_cols}")
    return spark.createDataFrame(table.select(schema.names), schema)


def collect_as_arrow(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``TooManyRowsError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRowsError(f"the table has more than {max_rows} rows")
    return table


def collect_as_tuples(df: DataFrame, max_rows: int) -> list[tuple]:
    """Like ``collect_as_arrow``, but return a list of tuples."""
    return list(
        zip(*(column.to_pylist() for column in collect_as_arrow(df, max_rows).columns))
    )


def collect_as_pandas(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """Like ``collect_as_arrow``, but return a pandas DataFrame with nullable dtypes."""
    return collect_as_arrow(df, max_rows).to_pandas(types_mapper=pd.ArrowDtype)


def schema_table(df: DataFrame) -> DataFrame:
    """Return the 1-based position, name and data type of each column."""
    return from_rows(
        df.sparkSession,
        [
            (position, name, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        "column_position int, column_name string, column_type string",
    )
