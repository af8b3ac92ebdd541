"""Data quality reports for deciding which columns to impute, drop or encode."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from tablewright.functions.literals import array, quote, struct
from tablewright.functions.statistics import build_agg_columns
from tablewright.operators.columnwise import FLOAT_TYPES, aggregate_per_column, stack
from tablewright.sources import local

# 2^14 HyperLogLog registers give a 0.8% standard error and near-exact counts at low cardinality.
_SKETCH_BITS = 14

# Sketches are merged in two stages: within groups of this many input partitions, then globally.
_SKETCHES_PER_MERGE = 1_024


def missing_values(df: DataFrame) -> DataFrame:
    """Return null, NaN and empty string counts and the null-or-NaN fraction for every column."""
    counts = aggregate_per_column(
        df, {field.name: _missing_count_exprs(field) for field in df.schema}
    )
    return counts.selectExpr("*", "try_divide(n_null + n_nan, n_rows) AS missing_share")


def distinct_counts(df: DataFrame, max_categories: int = 4) -> DataFrame:
    """Return each column's value count and approximate distinct count, excluding null and NaN.

    ``is_categorical`` is true for columns with 1 to ``max_categories`` distinct values. The flag is
    exact: columns with an estimate near or below that threshold are rescanned for an exact count.
    """
    value_exprs = [_normalize_nan_and_zero(field) for field in df.schema]
    non_null_counts, cardinalities = _count_and_approx_distinct(df, value_exprs)
    if candidate_indices := [
        i for i, estimate in enumerate(cardinalities) if estimate <= 2 * max_categories
    ]:
        distinct_df = (
            stack(df, [f"string({value_exprs[i]})" for i in candidate_indices])
            .dropna()
            .distinct()
        )
        for position, exact_count in distinct_df.groupBy("position").count().collect():
            cardinalities[candidate_indices[position]] = exact_count
    is_categorical = (1 <= count <= max_categories for count in cardinalities)
    return local.from_rows(
        df.sparkSession,
        zip(df.columns, non_null_counts, cardinalities, is_categorical),
        "column_name string, n_values bigint, approx_distinct bigint, is_categorical boolean",
    )


def _missing_count_exprs(field: StructField) -> dict[str, str]:
    column = quote(field.name)
    return {
        "n_rows": "count(*)",
        "n_null": f"count(*) - count({column})",
        "n_nan": (
            f"count_if(isnan({column}))"
            if isinstance(field.dataType, FLOAT_TYPES)
            else "0L"
        ),
        "n_empty": (
            f"count_if({column} = '')"
            if isinstance(field.dataType, StringType)
            else "0L"
        ),
    }


def _normalize_nan_and_zero(field: StructField) -> str:
    """Return SQL that converts NaN to null and, by adding zero, negative zero to zero."""
    column = quote(field.name)
    return (
        f"nanvl({column} + 0D, NULL)"
        if isinstance(field.dataType, FLOAT_TYPES)
        else column
    )


def _count_and_approx_distinct(
    df: DataFrame, values: list[str]
) -> tuple[list[int], list[int]]:
    """Return the non-null count and approximate distinct count of each expression."""
    hashes = {
        f"h{i}": f"if({v} IS NULL, NULL, xxhash64({v}))" for i, v in enumerate(values)
    }
    merge_group = f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS merge"
    # Hashing in a generator uses codegen; inside the sketch aggregate it would be interpreted.
    hashed = df.selectExpr(f"inline(array({struct(hashes)}))").selectExpr(
        "*", merge_group
    )
    counts = {f"n_{h}": f"count({h})" for h in hashes}
    sketches = {h: f"hll_sketch_agg({h}, {_SKETCH_BITS})" for h in hashes}
    partials = hashed.groupBy("merge").agg(*build_agg_columns(counts | sketches))
    total_counts = array(f"coalesce(sum({name}), 0)" for name in counts)
    estimates = array(f"hll_sketch_estimate(hll_union_agg({h}))" for h in hashes)
    return tuple(partials.selectExpr(total_counts, estimates).first())
