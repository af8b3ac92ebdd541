"""Deduplicate rows to the latest version per key.

The latest version is selected by an aggregation with a map-side combine, so even a key with many
versions shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quote, struct


def merge_changes(
    snapshot: DataFrame, changes: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest change per key into ``snapshot``, returning one row per key.

    ``changes`` has the columns of ``snapshot`` plus the ``order_by`` columns, and its nulls
    overwrite existing values. An added ``origin`` column marks each row as "kept", "inserted" or
    "updated". Both inputs share one shuffle.
    """
    candidates = snapshot.selectExpr("*", "false AS _is_change").unionByName(
        changes.selectExpr("*", "true AS _is_change"), allowMissingColumns=True
    )
    latest = f"max_by({_struct_expr(snapshot.columns)}, {_struct_expr(['_is_change', *order_by])})"
    origin = """CASE WHEN bool_and(_is_change) THEN 'inserted'
        WHEN bool_or(_is_change) THEN 'updated' ELSE 'kept' END"""
    return (
        candidates.groupBy(quote(key))
        .agg(F.expr(f"{latest} AS _latest"), F.expr(f"{origin} AS origin"))
        .select("_latest.*", "origin")
    )


def _struct_expr(columns: Sequence[str]) -> str:
    return struct({name: quote(name) for name in columns})
