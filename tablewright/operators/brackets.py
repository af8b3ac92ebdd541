"""Find values by rank using counts, without sorting or shuffling the input column.

``values_df`` has the columns ``series`` (a numeric ID for each column or group) and ``value``. A
*bracket* is a contiguous range of a series' sorted values. It covers ``size`` values from ``low``
to ``high``; ``below`` counts the smaller values and ``n_values`` counts the whole series. One pass
splits any number of brackets into about a thousand sub-brackets each. Counts are exact, so results
do not depend on the input partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import number
from tablewright.functions.statistics import build_agg_columns, summary
from tablewright.operators.joins import join
from tablewright.sources.sizing import materialize

_SPLITS_PER_BRACKET = 1_024


def summarize_series(values_df: DataFrame) -> DataFrame:
    """Compute and materialize ``statistics.summary`` for each series."""
    return materialize(
        values_df.groupBy("series").agg(*build_agg_columns(summary("value")))
    )


def initial_brackets(summary_df: DataFrame) -> DataFrame:
    """Return one bracket spanning the full range of each non-empty series."""
    return summary_df.filter("n_values > 0").selectExpr(
        "series",
        "n_values",
        "0L AS below",
        "n_values AS size",
        "min_value AS low",
        "max_value AS high",
    )


def join_to_brackets(values_df: DataFrame, brackets_df: DataFrame) -> DataFrame:
    """Join each value to the bracket that contains it, dropping unmatched values."""
    return join(values_df, brackets_df, "series").filter(
        "value >= low AND value <= high"
    )


def split_brackets(
    values_df: DataFrame, brackets_df: DataFrame, which: str, keep: str = "true"
) -> DataFrame:
    """Replace brackets matching the ``which`` predicate with sub-brackets matching ``keep``."""
    width = f"greatest(high / {_SPLITS_PER_BRACKET} - low / {_SPLITS_PER_BRACKET}, {number(5e-324)})"
    # One extreme outlier puts all other values in the sub-brackets around zero, so split those
    # further by order of magnitude. The offset keeps the logarithm of any double positive.
    magnitude = "coalesce(floor(signum(value) * 8 * (log2(abs(value)) + 1100)), 0)"
    window_spec = "PARTITION BY series, below ORDER BY low"
    sub_brackets_df = (
        join_to_brackets(values_df, brackets_df.filter(which))
        .groupBy(
            "series",
            "n_values",
            "below",
            F.expr(f"floor((value - low) / {width}) AS piece"),
            F.expr(f"if(abs(value) < {width}, {magnitude}, 1) AS magnitude"),
        )
        .agg(
            *build_agg_columns(
                {"size": "count(*)", "low": "min(value)", "high": "max(value)"}
            )
        )
        .withColumn("below", F.expr(f"below + sum(size) OVER ({window_spec}) - size"))
        .drop("piece", "magnitude")
    )
    return materialize(
        brackets_df.filter(f"NOT ({which})").unionByName(sub_brackets_df.filter(keep))
    )
