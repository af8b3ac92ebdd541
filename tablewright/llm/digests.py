"""Streaming SHA-256 digests of texts split across rows, without loading a full text in memory."""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_DIGESTS_PER_BATCH = 1_024


def digest_parts(
    df: DataFrame, key_col: str, part_col: str, texts: Sequence[str]
) -> DataFrame:
    """Replace the ``texts`` columns with hex digests per ``key_col``, hashed in ``part_col`` order.

    All other columns are summed. A row with a null ``part_col`` is complete and is hashed without a
    shuffle. SHA-256 is sequential, so all parts of a key are streamed through a single task.
    """
    unsplit_df = df.where(F.isnull(part_col)).drop(part_col)
    schema = to_arrow_schema(unsplit_df.schema)
    sum_cols = [name for name in unsplit_df.columns if name not in (key_col, *texts)]

    def digest_group(rows: Iterator[dict]) -> dict:
        hashers = {name: hashlib.sha256() for name in texts}
        sums = Counter()
        for row in rows:
            sums.update({name: row[name] for name in sum_cols})
            for name, hasher in hashers.items():
                hasher.update(row[name].encode())
        return {name: hasher.hexdigest() for name, hasher in hashers.items()} | dict(
            sums
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {key_col: key} | digest_group(group)
            for key, group in groupby(rows, lambda row: row[key_col])
        )
        for chunk in batched(digests, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), schema)

    parts_df = (
        df.where(F.isnotnull(part_col))
        .repartition(key_col)
        .sortWithinPartitions(key_col, part_col)
    )
    digests_df = parts_df.mapInArrow(digest_partition, unsplit_df.schema)
    return unsplit_df.withColumns({name: F.sha2(name, 256) for name in texts}).union(
        digests_df
    )
