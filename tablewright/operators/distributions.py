"""Statistics for histograms, pair plots and box plots, computed over all finite values."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array, number, quote, string_at
from tablewright.functions.numeric import (
    as_double,
    edge_bin,
    equal_width_bin,
    finite_or_null,
)
from tablewright.functions.statistics import build_agg_columns
from tablewright.operators.columnwise import stack_finite_values
from tablewright.operators.percentiles import summarize_with_percentiles
from tablewright.operators.profile import QUARTILES

BINS = 10


def equal_width_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Compute a histogram with ``bins`` equal-width bins for each column, including empty bins.

    A constant column has one bin, and a column with no finite values has none.
    """
    values_df = stack_finite_values(df, columns).filter("value IS NOT NULL")
    # Safe to broadcast: one row per column, regardless of the input size.
    ranges_df = values_df.groupBy("position").agg(
        *build_agg_columns({"lo": "min(value)", "hi": "max(value)"})
    )
    return (
        values_df.join(F.broadcast(ranges_df), "position")
        .selectExpr(
            "* EXCEPT (value)", f"{equal_width_bin('value', 'lo', 'hi', bins)} AS bin"
        )
        .groupBy("position", "lo", "hi", "bin")
        .count()
        .groupBy("position", "lo", "hi")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, if(lo = hi, 0, {bins - 1}))) AS bin")
        .selectExpr(
            f"{string_at(columns, 'position')} AS column_name",
            "bin",
            f"lo + bin * (hi - lo) / {bins} AS lower_edge",
            f"lo + (bin + 1) * (hi - lo) / {bins} AS upper_edge",
            "coalesce(counts[bin], 0) AS n_values",
        )
    )


def histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Compute a histogram over ``edges``, including empty bins and ignoring out-of-range values."""
    n_bins = len(edges) - 1
    binned_df = df.selectExpr(f"{edge_bin(quote(column), edges)} AS bin", "1 AS hit")
    all_bins_df = df.sparkSession.range(n_bins, numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    edges_expr = array(map(number, edges))
    return (
        binned_df.union(all_bins_df)
        .groupBy("bin")
        .agg(F.expr("sum(hit) AS n_values"))
        .filter(f"bin >= 0 AND bin < {n_bins}")
        .selectExpr(
            "bin",
            f"{edges_expr}[bin] AS lower_edge",
            f"{edges_expr}[bin + 1] AS upper_edge",
            "n_values",
        )
    )


def with_bins(
    df: DataFrame, output_names: Mapping[str, str], bins: int = BINS
) -> DataFrame:
    """Add an equal-width bin index column for each entry in ``{column: output name}``.

    All column ranges are computed in one pass and inlined into the query plan as literals.
    """
    exprs = [finite_or_null(quote(column)) for column in output_names]
    ranges = df.selectExpr(
        *(f"struct(min({expr}), max({expr}))" for expr in exprs)
    ).first()
    return df.withColumns(
        {
            output_name: F.expr(
                equal_width_bin(as_double(column), number(low), number(high), bins)
            )
            for (column, output_name), (low, high) in zip(output_names.items(), ranges)
        }
    )


def pair_counts(df: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """Compute a 2D histogram for every pair of columns, omitting empty cells.

    A row is counted for a pair if both values are finite. Pairing a column with itself gives its
    1D histogram. The cost is quadratic in the number of columns.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    cell_ids_expr = array(f"_bin_{a} * {bins} + _bin_{b}" for a, b in pairs)
    return (
        with_bins(df, {column: f"_bin_{i}" for i, column in enumerate(columns)}, bins)
        .selectExpr(f"posexplode({cell_ids_expr}) AS (pair, cell)")
        .filter("cell IS NOT NULL")
        .groupBy("pair", "cell")
        .count()
        .selectExpr(
            f"{string_at((columns[a] for a, _ in pairs), 'pair')} AS column_a",
            f"{string_at((columns[b] for _, b in pairs), 'pair')} AS column_b",
            f"int(cell DIV {bins}) AS bin_a",
            f"cell % {bins} AS bin_b",
            "count AS n_rows",
        )
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each column.

    Whiskers are the most extreme values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    # Safe to broadcast: one row per column, regardless of the input size.
    quartiles_df = summarize_with_percentiles(df, columns, QUARTILES).selectExpr(
        "position",
        "percentiles[0] AS q1",
        "percentiles[1] AS median",
        "percentiles[2] AS q3",
    )
    margin = f"{number(iqr_multiplier)} * (q3 - q1)"
    within_fences = f"value >= q1 - {margin} AND value <= q3 + {margin}"
    tail_aggs = {
        "lower_whisker": f"min(value) FILTER (WHERE {within_fences})",
        "upper_whisker": f"max(value) FILTER (WHERE {within_fences})",
        "n_outliers": f"count_if(NOT ({within_fences}))",
    }
    name_expr = f"{string_at(columns, 'position')} AS column_name"
    return (
        stack_finite_values(df, columns)
        .join(F.broadcast(quartiles_df), "position")
        .groupBy("position", "q1", "median", "q3")
        .agg(*build_agg_columns({"n_values": "count(value)", **tail_aggs}))
        .selectExpr(name_expr, "n_values", "q1", "median", "q3", *tail_aggs)
    )
