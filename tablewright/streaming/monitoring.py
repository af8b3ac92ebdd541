"""Update model metrics incrementally, so cost scales with batch size rather than table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import quote
from tablewright.functions.statistics import build_agg_columns
from tablewright.operators.joins import join
from tablewright.sources.sizing import materialize
from tablewright.sources.store import Store

# Running statistic -> (aggregate over scored rows, expression that merges partial aggregates).
_ERROR_AGGREGATES = {
    "n_test": ("count(*)", "sum(n_test)"),
    "n": ("count(error)", "sum(n)"),
    "errors": ("sum(error)", "sum(errors)"),
    "sse": ("sum(error * error)", "sum(sse)"),
    "mean": ("avg(label)", "first(pooled_mean)"),
    "sst": (
        "count(*) * var_pop(label)",
        "sum(sst + n_test * pow(mean - pooled_mean, 2))",
    ),
    "low": ("min(label)", "min(low)"),
    "high": ("max(label)", "max(high)"),
}


def lookup_join(batch: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join a micro-batch with a stored table that is sorted by ``key``.

    Only the row groups in the batch's key range are read, and the batch is broadcast if it is
    small enough. A stream-static join would scan and shuffle the whole table.
    """
    materialized_batch = materialize(batch)
    min_key, max_key = materialized_batch.agg(
        F.min(quote(key)), F.max(quote(key))
    ).first()
    return join(
        lookup_df.filter(F.col(quote(key)).between(min_key, max_key)),
        materialized_batch,
        key,
    )


def update_error_sums(
    store: Store, name: str, scored: DataFrame, group_col: str, batch_id: int
) -> DataFrame:
    """Merge scored rows into the stored per-group sums, skipping batches that were already applied."""
    batch_exprs, merge_exprs = (
        {field: exprs[i] for field, exprs in _ERROR_AGGREGATES.items()} for i in (0, 1)
    )
    sums = scored.groupBy(quote(group_col)).agg(*build_agg_columns(batch_exprs))
    if store.parts(name):
        previous_sums = store.read(name)
        if not previous_sums.filter(f"batch_id >= {batch_id}").isEmpty():
            return previous_sums
        window = f"OVER (PARTITION BY {quote(group_col)})"
        sums = (
            sums.unionByName(previous_sums.drop("batch_id"))
            .selectExpr(
                "*",
                f"sum(n_test * mean) {window} / sum(n_test) {window} AS pooled_mean",
            )
            .groupBy(quote(group_col))
            .agg(*build_agg_columns(merge_exprs))
        )
    return store.replace(
        name, sums.withColumn("batch_id", F.lit(batch_id).cast("long"))
    )


def accuracy_from_sums(sums: DataFrame, group_col: str) -> DataFrame:
    """Derive the ``evaluation.compute_regression_metrics`` metrics from ``update_error_sums`` output."""
    return sums.selectExpr(
        quote(group_col),
        "n_test",
        "try_divide(errors, n) AS mean_error",
        "sqrt(try_divide(sse, n)) AS rmse",
        "if(low < high, 1 - try_divide(sse, sst), NULL) AS r2",
    )
