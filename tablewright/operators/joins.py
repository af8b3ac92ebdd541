"""Equi-joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed partition only on a side whose rows can be processed by
separate tasks: never in a full join, and not on the nullable side of a left or right join.
``join`` handles those cases by salting.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from tablewright.functions.literals import array, quote, struct, text
from tablewright.operators.columnwise import union_with_label
from tablewright.operators.ordering import KeyOrder
from tablewright.operators.ranges import Ranges, can_copartition, compute_ranges
from tablewright.settings import HOT_KEY_ROWS
from tablewright.sources import scratch
from tablewright.sources.sizing import fits_broadcast

_log = logging.getLogger(__name__)

JOIN_TYPES = ("inner", "left", "right", "full")

# Any key outside this many most frequent keys accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 4_096

# The sampling fraction is set to yield this many rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50

# A task's output row limit for one key is this multiple of its input row limit.
_PAIRS_PER_HOT_ROW = 200


def join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    left_keys: DataFrame | None = None,
    order: KeyOrder | None = None,
) -> DataFrame:
    """Return the rows of ``left.join(right, on, how)``, spreading hot keys across tasks.

    The join key appears once, as the first column. Null keys never match, and duplicate keys fan
    out. A side that passes the size check is broadcast. Otherwise the keys are sampled to detect
    hot keys; the sample affects only partitioning, never which rows are returned.

    ``left_keys`` avoids computing ``left`` for that sample. It is a cheaper DataFrame with roughly
    the same keys, all of which must exist in ``left``: either one key per row, or each key with
    its row count.

    Pass ``order``, by ``on`` and a column of one side, when the result goes directly to
    ``sort_rows`` with the same order. Large tables are then range-partitioned in one shuffle that
    serves both steps. Such a result has an extra column, which ``sort_rows`` drops.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; use one of {JOIN_TYPES}")
    if order and (
        order.key != on or (left.columns + right.columns).count(order.then) != 1
    ):
        raise ValueError(f"a join on {on!r} cannot prepare {order}")
    can_broadcast_right = fits_broadcast(right)
    if order and not (can_broadcast_right and fits_broadcast(left)):
        ranges = _compute_shared_ranges(left, right, order)
        if ranges is not None:
            return _range_partitioned_join(left, right, on, how, ranges)
    if can_broadcast_right and how in ("inner", "left"):
        return left.join(F.broadcast(right), on, how)
    can_broadcast_left = fits_broadcast(left)
    if can_broadcast_left and can_broadcast_right:
        return left.join(right, on, how)
    if can_broadcast_left and how in ("inner", "right"):
        return F.broadcast(left).join(right, on, how)
    salt_counts = _compute_salt_counts(left, right, on, left_keys)
    return (
        left.join(right, on, how)
        if salt_counts is None
        else _salted_join(left, right, on, how, salt_counts)
    )


def key_counts(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Count the rows per ``key`` on each side as ``n_left`` and ``n_right``, including null keys."""
    return _sum_counts_by_key(
        *(side.select(quote(on), F.lit(1)) for side in (left, right))
    )


def _sum_counts_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
    left = left.toDF("key", "n").selectExpr("key", "n AS n_left", "0 AS n_right")
    right = right.toDF("key", "n").selectExpr("key", "0 AS n_left", "n AS n_right")
    sums = F.expr("sum(n_left) AS n_left"), F.expr("sum(n_right) AS n_right")
    return left.union(right).groupBy("key").agg(*sums)


def join_coverage(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Report a full join's matched rows, unmatched rows and fan-out, using only key counts.

    Returns one row per ``side`` ("both", "left_only", "right_only") with its joined row count,
    distinct key count, null-key row count, and maximum rows per key.
    """
    rows_per_key = {
        "both": "if(key IS NULL, 0, n_left * n_right)",
        "left_only": "if(key IS NULL OR n_right = 0, n_left, 0)",
        "right_only": "if(key IS NULL OR n_left = 0, n_right, 0)",
    }
    side_stats = array(
        struct(
            {
                "side": text(side),
                "n_rows": f"coalesce(sum({row_count}), 0)",
                "n_keys": f"count_if(key IS NOT NULL AND {row_count} > 0)",
                "n_null_keys": f"coalesce(sum({row_count}) FILTER (WHERE key IS NULL), 0)",
                "max_rows_per_key": f"coalesce(max({row_count}) FILTER (WHERE key IS NOT NULL), 0)",
            }
        )
        for side, row_count in rows_per_key.items()
    )
    return (
        key_counts(left, right, on)
        .selectExpr(f"{side_stats} AS sides")
        .selectExpr("inline(sides)")
    )


def _compute_salt_counts(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_keys: DataFrame | None = None,
    right_keys: DataFrame | None = None,
) -> DataFrame | None:
    """Return a local DataFrame of hot keys and salt counts per side, or None if no key is hot."""
    spark = left.sparkSession
    hot_key_rows = HOT_KEY_ROWS.get(spark)
    samples_per_key = min(_SAMPLES_PER_HOT_KEY, hot_key_rows)
    left_keys = left.select(quote(on)) if left_keys is None else left_keys
    right_keys = right.select(quote(on)) if right_keys is None else right_keys

    def sample_keys(keys: DataFrame) -> DataFrame:
        if len(keys.columns) == 1:
            return keys.sample(samples_per_key / hot_key_rows, seed=0).select(
                "*", F.lit(1)
            )
        expected_counts = keys.toDF("key", "n").selectExpr(
            "key", f"n * {samples_per_key} DIV {hot_key_rows} AS n"
        )
        return expected_counts.filter("n > 0")

    def salt_count_expr(side: str) -> str:
        input_salts = f"n_{side} / {samples_per_key}"
        output_salts = f"sqrt(n_left * n_right / {_PAIRS_PER_HOT_ROW} * {hot_key_rows}) / {samples_per_key}"
        # Each salt replicates the other side. Capping the salt count at the sampled row count
        # ensures that replicas never outnumber the joined rows.
        required_salts = (
            f"ceil(greatest({input_salts}, least({output_salts}, n_{side}), 1))"
        )
        return f"int(least({required_salts}, {_MAX_SALTS})) AS _{side}_salts"

    salt_counts = (
        _sum_counts_by_key(sample_keys(left_keys), sample_keys(right_keys))
        .selectExpr(
            f"key AS {quote(on)}", salt_count_expr("left"), salt_count_expr("right")
        )
        .filter("_left_salts * _right_salts > 1")
        .orderBy(F.expr("_left_salts * _right_salts").desc())
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = salt_counts.toArrow()
    _log.info("join on %s: %d hot keys to salt", on, hot_keys.num_rows)
    return (
        spark.createDataFrame(hot_keys, salt_counts.schema)
        if hot_keys.num_rows
        else None
    )


def _salted_join(
    left: DataFrame, right: DataFrame, on: str, how: str, salt_counts: DataFrame
) -> DataFrame:
    """Join on the key and one salt per side, producing each matching pair of rows exactly once.

    Rows are replicated only for keys seen on the other side. Those rows are known to have a match,
    so any unmatched replica is an artefact of salting and is dropped.
    """
    joined = _with_salts(left, on, salt_counts, "left", "right").join(
        _with_salts(right, on, salt_counts, "right", "left"),
        [on, "_left_salt", "_right_salt"],
        how,
    )
    return _drop_unmatched_replicas(joined).drop("_left_salt", "_right_salt")


def _with_salts(
    df: DataFrame, on: str, salt_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side."""
    num_salts = f"if({quote(on)} IS NULL, {_MAX_SALTS}, coalesce(_{side}_salts, 1))"
    return (
        df.join(F.broadcast(salt_counts), on, "left")
        .selectExpr(
            "* EXCEPT (_left_salts, _right_salts)",
            f"int(pmod({_row_salt_expr(df)}, {num_salts})) AS _{side}_salt",
            f"coalesce(_{other_side}_salts, 1) AS _{side}_copies",
        )
        .selectExpr(
            "*", f"explode(sequence(0, _{side}_copies - 1)) AS _{other_side}_salt"
        )
    )


def _row_salt_expr(df: DataFrame) -> str:
    """Return a SQL expression for a salt that distributes rows with the same key.

    The salt combines a row hash, which spreads a key confined to one input partition, with the
    partition ID, which spreads duplicate rows. Both are stable across task retries.
    """
    hashable_columns = [
        quote(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return f"bigint(hash({', '.join(['0', *hashable_columns])})) + spark_partition_id()"


def _compute_shared_ranges(
    left: DataFrame, right: DataFrame, order: KeyOrder
) -> Ranges | None:
    """Compute range partitions for ``order`` of about ``HOT_KEY_ROWS`` rows, at any table size.

    Returns None if range partitioning does not apply, or if a key is hot on both sides, which
    requires salting.
    """
    if not can_copartition(left, right, order):
        return None
    hot_key_rows = HOT_KEY_ROWS.get(left.sparkSession)
    samples_per_key = min(_SAMPLES_PER_HOT_KEY, hot_key_rows)
    split_df, replicated_df = (
        (left, right) if order.then in left.columns else (right, left)
    )
    key_expr = f"{quote(order.key)} AS key"
    sides = {
        "divided": split_df.selectExpr(key_expr, f"{quote(order.then)} AS then"),
        "copied": replicated_df.selectExpr(key_expr, "NULL AS then"),
    }
    sample = scratch.stage(
        union_with_label("side", sides).sample(samples_per_key / hot_key_rows, seed=0)
    )
    sample_weight = F.lit(math.ceil(hot_key_rows / samples_per_key))
    keys = (
        sample.filter(sample.side == side).select("key", sample_weight)
        for side in sides
    )
    salt_counts = _compute_salt_counts(split_df, replicated_df, order.key, *keys)
    hot_on_both_sides = (
        f"{quote(order.key)} IS NOT NULL AND least(_left_salts, _right_salts) > 1"
    )
    if salt_counts is not None and not salt_counts.filter(hot_on_both_sides).isEmpty():
        return None
    return compute_ranges(sample, sides["divided"], order, samples_per_key)


def _range_partitioned_join(
    left: DataFrame, right: DataFrame, on: str, how: str, ranges: Ranges
) -> DataFrame:
    """Join by range partition, so that the result only needs sorting within partitions."""

    def partition_by_range(df: DataFrame, replica_count_column: str) -> DataFrame:
        partitioned = ranges.deal(df, _row_salt_expr(df), replica_count_column)
        # A sort-merge join would buffer both sides alongside the final sort. Larger tables get more
        # ranges, so the hash table stays small unless many tied rows share the same salt.
        return (
            partitioned
            if ranges.side_of(df) in ranges.flooded
            else partitioned.hint("shuffle_hash")
        )

    _log.info("join on %s: %d ranges", on, ranges.count)
    joined = partition_by_range(left, "_left_copies").join(
        partition_by_range(right, "_right_copies"), [on, "_range"], how
    )
    return _drop_unmatched_replicas(joined).withColumnRenamed(
        "_range", ranges.order.range_column
    )


def _drop_unmatched_replicas(joined: DataFrame) -> DataFrame:
    """Drop unmatched replicas, keeping unmatched rows that were not replicated."""
    is_matched = "_left_copies IS NOT NULL AND _right_copies IS NOT NULL"
    return joined.filter(
        f"({is_matched}) OR coalesce(_left_copies, _right_copies) = 1"
    ).drop("_left_copies", "_right_copies")
