"""Compute word n-gram (shingle) sets and find the shingles shared between different sets.

Letters A to Z are lowercased and words are split on ASCII whitespace. A text with fewer words
than the n-gram width has one shingle, its full word sequence; a text without words has none.
Each shingle is stored as a 64-bit hash, and each set is identified by a 128-bit ``fingerprint``.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.batches import find_run_offsets, split_batches

_SHINGLES_PER_BUCKET = 3_000_000
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# A block stores concatenated runs of shingles, plus a metadata record for each run.
_SHINGLE_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "runs": pa.binary(), "shingles": pa.binary()}
)
_RUN_DTYPE = np.dtype(
    [("fingerprint", "V16"), ("length", "<i4"), ("known_shared", "?")]
)


def fingerprint_shingle_sets(df: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with the size (``n_shingles``) and ``fingerprint`` of its shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = compute_shingle_hashes(batch["text"], width)
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column(
                    "fingerprint",
                    pa.array(map(_fingerprint, shingle_sets), pa.binary()),
                )
            )

    passthrough_ddl = df.drop("text").schema.toDDL()
    return df.mapInArrow(
        fingerprint_batches, f"{passthrough_ddl}, n_shingles long, fingerprint binary"
    )


def find_shared_shingles(df: DataFrame, width: int, total_shingles: int) -> DataFrame:
    """Return ``(fingerprint, shingles)`` with each set's shingles that also occur in another set.

    This is the only step that shuffles every shingle, so they are packed into blocks of flat
    arrays, one per input batch and bucket. ``total_shingles`` determines the number of buckets.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallelism, -(-total_shingles // _SHINGLES_PER_BUCKET))
    return (
        df.select("text")
        # Sorting makes duplicates adjacent and keeps bucketing deterministic across task retries.
        .sortWithinPartitions(F.xxhash64("text"))
        .mapInArrow(
            partial(_partition_shingles, width=width, buckets=buckets),
            from_arrow_schema(_SHINGLE_BLOCK_SCHEMA),
        )
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_shingles, "fingerprint binary, shingle long")
        .groupBy("fingerprint")
        .agg(F.collect_set("shingle").alias("shingles"))
    )


def compute_shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    dict_encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = window_hashes = hashes[dict_encoded.indices.to_numpy()]
    for shift in range(1, width):
        window_hashes = (window_hashes ^ (window_hashes >> 32))[
            :-1
        ] * _GOLDEN_RATIO + word_hashes[shift:]

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            return sorted_hashes[find_run_offsets(sorted_hashes)[:-1]]
        short_text_hashes = (
            [xxhash.xxh3_64_intdigest(word_hashes[start:end])] if end > start else []
        )
        return np.array(short_text_hashes, np.uint64)

    return [
        build_shingle_set(start, end)
        for start, end in pairwise(words.offsets.to_pylist())
    ]


def _fingerprint(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles, assigning each to its hash bucket at most twice per batch.

    Occurrences in two sets are enough to prove that a shingle is shared. Further occurrences are
    flagged as shared and spread across all buckets, so common boilerplate does not cause skew.
    """
    previous_fingerprints = set()
    for batch in split_batches(batches, "text"):
        distinct_sets = {
            _fingerprint(s): s
            for s in compute_shingle_hashes(batch["text"], width)
            if len(s)
        }
        new_sets = {
            fp: shingles
            for fp, shingles in distinct_sets.items()
            if fp not in previous_fingerprints
        }
        previous_fingerprints = set(distinct_sets)
        if not new_sets:
            continue
        shingles = np.concatenate(list(new_sets.values()))
        set_ids = np.repeat(
            np.arange(len(new_sets)), [len(s) for s in new_sets.values()]
        )
        order = np.argsort(shingles)
        sorted_shingles = shingles[order]
        known_shared = np.zeros(len(shingles), dtype=bool)
        known_shared[order[2:][sorted_shingles[2:] == sorted_shingles[:-2]]] = True
        # The high bits determine the bucket, so a sorted set forms one contiguous run per bucket.
        hash_bucket = ((shingles >> 32) * buckets >> 32).astype(np.int64)
        bucket_ids = np.where(
            known_shared, (set_ids + int(shingles[0] % buckets)) % buckets, hash_bucket
        )
        fingerprints = np.array(list(new_sets), _RUN_DTYPE["fingerprint"])
        yield _pack_shingle_blocks(
            shingles, bucket_ids, known_shared, set_ids, fingerprints
        )


def _pack_shingle_blocks(
    shingles: np.ndarray,
    bucket_ids: np.ndarray,
    known_shared: np.ndarray,
    set_ids: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    """Pack one block per bucket. All inputs except ``fingerprints`` have an element per shingle."""
    run_keys = (2 * bucket_ids + known_shared) * len(fingerprints) + set_ids
    order = np.argsort(run_keys, kind="stable")
    offsets = find_run_offsets(run_keys[order])
    run_starts, shingles = order[offsets[:-1]], shingles[order]
    runs = np.rec.fromarrays(
        [fingerprints[set_ids[run_starts]], np.diff(offsets), known_shared[run_starts]],
        _RUN_DTYPE,
    )
    blocks = [
        {
            "bucket": bucket_ids[run_starts[start]],
            "runs": runs[start:end].tobytes(),
            "shingles": shingles[offsets[start] : offsets[end]].astype("<u8").tobytes(),
        }
        for start, end in pairwise(find_run_offsets(bucket_ids[run_starts]))
    ]
    return pa.RecordBatch.from_pylist(blocks, _SHINGLE_BLOCK_SCHEMA)


def _filter_shared_shingles(parcels: pa.Table) -> pa.Table:
    """Unpack a bucket's blocks and drop shingles unique to one set; duplicate sets count once."""
    runs = np.frombuffer(b"".join(parcels["runs"].to_pylist()), _RUN_DTYPE)
    shingles = np.frombuffer(b"".join(parcels["shingles"].to_pylist()), "<i8")
    buffers = [None, pa.py_buffer(runs["fingerprint"].tobytes())]
    fingerprints = pa.Array.from_buffers(
        pa.binary(16), len(runs), buffers
    ).dictionary_encode()
    set_ids = np.repeat(fingerprints.indices.to_numpy(), runs["length"])

    order = np.argsort(shingles)
    offsets = find_run_offsets(shingles[order])
    ordered_set_ids = set_ids[order]
    in_multiple_sets = np.minimum.reduceat(
        ordered_set_ids, offsets[:-1]
    ) != np.maximum.reduceat(ordered_set_ids, offsets[:-1])
    is_shared = np.repeat(runs["known_shared"], runs["length"])
    is_shared[order[np.repeat(in_multiple_sets, np.diff(offsets))]] = True
    shared_fingerprints = fingerprints.dictionary.cast(pa.binary()).take(
        set_ids[is_shared]
    )
    return pa.table(
        {"fingerprint": shared_fingerprints, "shingle": shingles[is_shared]}
    )
