"""Deduplicate redelivered rows in a stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def drop_copies(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, however late duplicates arrive. Keys are never evicted from state.

    Streaming ``dropDuplicates`` shuffles all rows without map-side aggregation, so a heavily
    duplicated key would overload one task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
