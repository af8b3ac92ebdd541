"""Run checkpointed streaming queries and materialize their results as tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.session import is_local, settings_applied
from tablewright.settings import TRIGGER_SECONDS
from tablewright.sources import local
from tablewright.sources.store import Store

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State such as deduplication keys grows with the data, so store it on disk instead of the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    writer: DataStreamWriter, store: Store, name: str, large_state: bool = False
) -> None:
    """Resume the stream ``name`` from its checkpoint and block until available input is processed.

    If ``TRIGGER_SECONDS`` is set, keep polling for new files until the query is stopped.
    """
    spark = store.spark
    seconds = TRIGGER_SECONDS.get(spark)
    trigger = (
        {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    )
    checkpoint_path = store.section("checkpoints").location(name)
    with settings_applied(spark, _stream_settings(spark, large_state)):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialize_aggregate(
    agg_df: DataFrame,
    store: Store,
    name: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    large_state: bool = False,
) -> DataFrame:
    """Overwrite the table ``name`` with a streaming aggregate after each batch, and return it.

    Intended for low-cardinality aggregates. ``finish`` transforms the aggregate before it is
    written. Writes are idempotent, so a failed batch can be safely replayed. Until the first file
    arrives, the table holds the result of applying ``finish`` to an empty DataFrame.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.replace(name, finish(batch_df))

    store.read_or_create(
        name, lambda: finish(local.from_rows(store.spark, [], agg_df.schema))
    )
    writer = agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    run_stream(writer, store, name, large_state)
    return store.read(name)


def _stream_settings(spark: SparkSession, large_state: bool) -> dict[str, str]:
    settings = {}
    if large_state:
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONFIG.items()
        }
    if is_local(spark):
        # Each partition opens and commits a state store, so having more than cores only adds cost.
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
        settings[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
    return settings
