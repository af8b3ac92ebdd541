"""Exact, linearly interpolated percentiles for groups of any size.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. Here a group is
sorted in a task only if its row count is known to be small. Large groups are never fully sorted or
shuffled. Instead, their value range is split into ``brackets``, and those containing a target rank
are split repeatedly until each is small enough to sort or holds a single distinct value.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array, number, quote
from tablewright.functions.statistics import build_agg_columns, summary
from tablewright.operators import brackets
from tablewright.operators.columnwise import COLUMN_BATCH_SIZE, stack_finite_values
from tablewright.operators.joins import join
from tablewright.settings import MAX_SORTED_VALUES
from tablewright.sources import scratch
from tablewright.sources.sizing import materialize

_log = logging.getLogger(__name__)

# A task collects several groups at once, so each gets only a fraction of the per-task limit.
_GROUPS_PER_TASK = 32

_SUMMARY = summary("value")
_SORTED_VALUES_EXPR = "sort_array(collect_list(value)) AS sorted"


def summarize_with_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute summary statistics and percentiles of each column's finite values, per ``by`` group.

    Returns the ``by`` columns, the column's ``position`` in ``columns``, the fields of
    ``statistics.summary``, and ``percentiles``, an array in the order of ``percents``. Percentile
    p lies at the zero-based position (n - 1) * p / 100 of the n sorted values.

    ``df`` is evaluated several times and must be deterministic.
    """
    if not columns:
        raise ValueError("need at least one column")
    if not percents or not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(f"need percents between 0 and 100, got {list(percents)}")
    keys = [f"_key_{i}" for i in range(len(by))]
    keyed_df = df.selectExpr(
        *(f"{quote(name)} AS {key}" for name, key in zip(by, keys)),
        *map(quote, columns),
    )
    task_limit = MAX_SORTED_VALUES.get(df.sparkSession)
    group_limit = max(1, task_limit // _GROUPS_PER_TASK)
    if keyed_df.count() * min(len(columns), COLUMN_BATCH_SIZE) <= task_limit:
        result = _percentiles_by_sorting(
            stack_finite_values(keyed_df, columns, keys), keys, percents
        )
    elif by:
        result = _percentiles_per_group(keyed_df, columns, keys, percents, group_limit)
    else:
        values = stack_finite_values(keyed_df, columns).withColumnRenamed(
            "position", "series"
        )
        result = _percentiles_by_bracketing(
            values, percents, group_limit
        ).withColumnRenamed("series", "position")
    return result.toDF(*by, "position", *_SUMMARY, "percentiles")


def _percentiles_per_group(
    df: DataFrame,
    columns: Sequence[str],
    keys: list[str],
    percents: Sequence[float],
    limit: int,
) -> DataFrame:
    """Compute percentiles by sorting groups of at most ``limit`` rows and bracketing the rest."""
    # Wrap the keys in a struct for a null-safe join, so null keys form a regular group.
    group_expr = f"struct({', '.join(keys)}) AS _group"
    group_sizes = df.groupBy(*keys).count()
    large_groups = materialize(
        group_sizes.filter(f"count > {limit}").selectExpr(
            group_expr, "monotonically_increasing_id() AS _id"
        )
    )
    if large_groups.isEmpty():
        return _percentiles_by_sorting(
            stack_finite_values(df, columns, keys), keys, percents
        )

    num_columns = len(columns)
    tagged_df = join(df.selectExpr("*", group_expr), large_groups, "_group", "left")
    small_group_values = stack_finite_values(
        tagged_df.filter("_id IS NULL"), columns, keys
    )
    large_group_values = stack_finite_values(
        tagged_df.filter("_id IS NOT NULL"), columns, ["_id"]
    )
    # Bracketing takes several passes. Staging avoids rescanning small groups and unused columns.
    series = scratch.stage(
        large_group_values.selectExpr(
            f"_id * {num_columns} + position AS series", "value"
        )
    )
    large_group_stats = (
        _percentiles_by_bracketing(series, percents, limit)
        .selectExpr("*", f"series DIV {num_columns} AS _id")
        .join(large_groups, "_id")
        .selectExpr(
            "_group.*",
            f"int(series % {num_columns}) AS position",
            *_SUMMARY,
            "percentiles",
        )
    )
    return _percentiles_by_sorting(small_group_values, keys, percents).unionByName(
        large_group_stats
    )


def _percentiles_by_sorting(
    values: DataFrame, keys: list[str], percents: Sequence[float]
) -> DataFrame:
    """Compute percentiles for groups that are known to fit in a single task."""
    percentiles = _interpolate_percentiles(
        percents, lambda rank: f"get(sorted, int({rank}))"
    )
    return (
        values.groupBy(*keys, "position")
        .agg(*build_agg_columns(_SUMMARY), F.expr(_SORTED_VALUES_EXPR))
        .selectExpr("* EXCEPT (sorted)", f"{percentiles} AS percentiles")
    )


def _percentiles_by_bracketing(
    values: DataFrame, percents: Sequence[float], limit: int
) -> DataFrame:
    """Compute percentiles of ``value`` per ``series`` by repeatedly splitting brackets.

    Splitting stops once all brackets larger than ``limit`` would fit in one task together.
    """
    needs_split = f"size > {limit} AND low < high"
    contains_target_rank = " OR ".join(
        f"(ceil({rank}) >= below AND floor({rank}) < below + size)"
        for rank in map(_fractional_rank_expr, percents)
    )
    summaries = brackets.summarize_series(values)
    target_brackets = brackets.initial_brackets(summaries)
    while True:
        target_brackets = brackets.split_brackets(
            values, target_brackets, which=needs_split, keep=contains_target_rank
        )
        (oversized_total,) = (
            target_brackets.filter(needs_split)
            .selectExpr("coalesce(sum(size), 0)")
            .first()
        )
        if oversized_total <= limit * _GROUPS_PER_TASK:
            break
        _log.info(
            "percentiles: narrowing again, %d values are in large brackets",
            oversized_total,
        )
        # At least two more passes follow, and they only need the values in unresolved brackets.
        remaining = brackets.join_to_brackets(
            values, target_brackets.filter("low < high")
        )
        values = scratch.stage(remaining.select("series", "value"))

    percentiles = _interpolate_percentiles(percents, lambda rank: f"at_rank[{rank}]")
    return summaries.join(
        _values_at_ranks(values, target_brackets, percents), "series", "left"
    ).selectExpr("* EXCEPT (at_rank)", f"{percentiles} AS percentiles")


def _values_at_ranks(
    values: DataFrame, target_brackets: DataFrame, percents: Sequence[float]
) -> DataFrame:
    """Map each series' target ranks to values in ``at_rank``, using small or constant brackets."""
    ranks = array(
        f"{round_fn}({_fractional_rank_expr(p)})"
        for p in percents
        for round_fn in ("floor", "ceil")
    )

    def map_entries_expr(size: str, value: str) -> str:
        ranks_in_bracket = f"filter(array_distinct({ranks}), rank -> rank >= below AND rank < below + {size})"
        return f"transform({ranks_in_bracket}, rank -> struct(rank, {value} AS value)) AS entries"

    constant_entries = target_brackets.filter("low = high").selectExpr(
        "series", map_entries_expr("size", "low")
    )
    sorted_entries = (
        brackets.join_to_brackets(values, target_brackets.filter("low < high"))
        .groupBy("series", "n_values", "below")
        .agg(F.expr(_SORTED_VALUES_EXPR))
        .selectExpr(
            "series", map_entries_expr("size(sorted)", "sorted[int(rank - below)]")
        )
    )
    rank_map = F.expr("map_from_entries(flatten(collect_list(entries))) AS at_rank")
    return constant_entries.union(sorted_entries).groupBy("series").agg(rank_map)


def _fractional_rank_expr(percent: float) -> str:
    return f"((n_values - 1) * {number(percent)} / 100)"


def _interpolate_percentiles(
    percents: Sequence[float], value_at: Callable[[str], str]
) -> str:
    """Build a SQL array of percentiles, given the SQL for the value at a zero-based rank."""

    def interpolate(rank: str) -> str:
        lower = value_at(f"floor({rank})")
        upper = value_at(f"ceil({rank})")
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    return f"transform({array(map(_fractional_rank_expr, percents))}, place -> {interpolate('place')})"
