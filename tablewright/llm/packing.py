"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011):
among the examples that fit, pick the one whose demand best matches the sequence's remaining
capacity. Each partition is packed independently from a sliding pool, so tokens are never shuffled
and memory is bounded. Only the last sequences of a partition run short of candidates.

The result has one row per piece (contiguous slice) of an example:

- ``doc_id`` and ``doc_tokens``: the example's id and token count
- ``start`` and ``length``: the position of the piece in the example
- ``sequence_id`` and ``offset``: its position in a sequence, contiguous from 0
- ``token_ids``: little-endian unsigned 32-bit integers, the format training loaders memory-map
- ``loss_mask``: one byte per token, or null if all tokens contribute to the loss
- ``loss_tokens``: the number of tokens that contribute to the loss

Every token belongs to exactly one piece. Each row is a separate example, even if its id is null or
duplicated; rows without tokens produce no pieces. Other columns are ignored, ties are broken by
position in the pool, and empty input produces an empty result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.llm.batches import split_batches
from tablewright.llm.tokenizing import broadcast_encoder

_POOL_SIZE = 512
_PIECES_PER_BATCH = 512

# Except for a sequence's first and last segment, weight the direction of a demand vector more than
# its magnitude. Otherwise small examples accumulate and hit the segment limit.
_SIZE_DISCOUNT = 0.8

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "loss_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    An example that exceeds a limit by itself is split. Others stay whole unless ``max_padding`` is
    set, in which case one is also split to fill a sequence that would need more padding than that.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int | None = None
    max_padding: int | None = None

    def __post_init__(self):
        if self.capacity.min() < 1:
            raise ValueError("every limit must be at least 1")

    @property
    def capacity(self) -> np.ndarray:
        """The capacity of an empty sequence, as ``[tokens, segments, loss_tokens]``."""
        loss_tokens = self.tokens if self.loss_tokens is None else self.loss_tokens
        return np.array([self.tokens, self.segments, loss_tokens])


class Piece(NamedTuple):
    """Tokens ``[start, end)`` of an example. Without a ``mask``, all contribute to the loss."""

    doc_id: int | None
    ids: np.ndarray
    mask: np.ndarray | None
    start: int
    end: int

    def demand(self) -> tuple[int, int, int]:
        """Return the capacity this piece requires, as ``(tokens, segments, loss_tokens)``."""
        length = self.end - self.start
        return (
            length,
            1,
            length if self.mask is None else self.mask[self.start : self.end].sum(),
        )

    def cut_to(self, capacity: np.ndarray) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix that fits ``capacity`` and the rest; either may be empty."""
        max_tokens, _, max_loss_tokens = map(int, capacity)
        end = min(self.end, self.start + max_tokens)
        if self.mask is None:
            end = min(end, self.start + max_loss_tokens)
        else:
            end = self.start + int(
                (self.mask[self.start : end].cumsum() <= max_loss_tokens).sum()
            )
        return self._replace(end=end), self._replace(start=end)


def pack_examples(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack ``(doc_id, token_ids, loss_mask)`` rows. Both arrays must have the same length.

    If the mask is null, every token contributes to the loss. Null mask elements are treated as
    false; a null token id raises an error.
    """

    def read_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, ids, mask in zip(
                batch["doc_id"], batch["token_ids"], batch["loss_mask"]
            ):
                flags = (
                    np.asarray(mask.values.fill_null(False)) if mask.is_valid else None
                )
                if (
                    ids.values.null_count
                    or flags is not None
                    and len(flags) != len(ids)
                ):
                    raise ValueError(
                        f"example {doc_id} has a null id or a mask of another length"
                    )
                yield Piece(
                    doc_id.as_py(),
                    ids.values.to_numpy().astype("<u4"),
                    flags,
                    0,
                    len(ids),
                )

    df = examples.selectExpr("bigint(doc_id) AS doc_id", "token_ids", "loss_mask")
    return _pack_rows(df.where("size(token_ids) > 0"), read_examples, limits)


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize and pack ``(doc_id, text)`` rows in one pass.

    ``eos_id`` is appended to every text, including null ones.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches, "text"):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                yield Piece(
                    doc_id, np.append(ids, eos_id).astype("<u4"), None, 0, len(ids) + 1
                )

    return _pack_rows(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), tokenize, limits
    )


def assemble_sequences(pieces: DataFrame, seq_length: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    ``token_ids`` and ``loss_mask`` are padded to ``seq_length``; ``lengths`` lists piece lengths.
    """

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        parts = F.col(f"parts.{field}").cast("array<string>")
        concatenated = F.array_join(parts, "").cast("binary")
        return F.rpad(
            concatenated, seq_length * len(pad_bytes), F.lit(pad_bytes)
        ).alias(field)

    mask = F.coalesce(
        "loss_mask", F.unhex(F.repeat(F.lit("01"), F.col("length").cast("int")))
    )
    part = F.struct("offset", "length", "token_ids", mask.alias("loss_mask"))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts")
    )
    return sequences.select(
        "sequence_id",
        concat_and_pad("token_ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", b"\0"),
        F.col("parts.length").alias("lengths"),
    )


def fill_sequences(
    examples: Iterable[Piece], limits: SequenceLimits
) -> Iterator[list[Piece]]:
    """Greedily pack examples and yield the pieces of each sequence. Runs on executors."""
    capacity = limits.capacity
    input_pieces = (
        piece for example in examples for piece in _split_to_fit(example, capacity)
    )
    pool, demands = [], np.zeros((3, _POOL_SIZE))
    while True:
        for piece in islice(input_pieces, _POOL_SIZE - len(pool)):
            demands[:, len(pool)] = piece.demand()
            pool.append(piece)
        if not pool:
            return
        # Normalize demand and remaining capacity by each limit, and weight by mean relative demand.
        weights = demands[:, : len(pool)].mean(axis=1) / capacity.astype(float) ** 3
        remaining, sequence = capacity.astype(float), []
        while pool and remaining[0] and remaining[1]:
            pool_demands = demands[:, : len(pool)]
            scores = (weights * remaining) @ pool_demands
            if sequence and remaining[1] > 1:
                scores /= np.sqrt(weights @ pool_demands**2) ** _SIZE_DISCOUNT
            fits = (pool_demands[0] <= remaining[0]) & (pool_demands[2] <= remaining[2])
            best_idx = np.where(fits, scores, -1).argmax()
            if fits[best_idx]:
                piece = pool[best_idx]
                pool[best_idx], demands[:, best_idx] = pool[-1], pool_demands[:, -1]
                pool.pop()
            elif (
                limits.max_padding is not None
                and remaining[0] > limits.max_padding
                and remaining[2]
            ):
                best_idx = scores.argmax()
                piece, pool[best_idx] = pool[best_idx].cut_to(remaining)
                demands[:, best_idx] = pool[best_idx].demand()
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand()
        yield sequence


def _split_to_fit(example: Piece, capacity: np.ndarray) -> Iterator[Piece]:
    while example.start < example.end:
        piece, example = example.cut_to(capacity)
        yield piece


def _pack_rows(
    df: DataFrame,
    reader: Callable[[Iterable[pa.RecordBatch]], Iterator[Piece]],
    limits: SequenceLimits,
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sequences = fill_sequences(reader(chain([first_batch], batches)), limits)
        indexed = enumerate(sequences, start=first_batch["partition"][0].as_py() << 32)
        rows = (
            row
            for sequence_id, pieces in indexed
            for row in _pieces_to_rows(sequence_id, pieces)
        )
        for chunk in batched(rows, _PIECES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _PIECE_SCHEMA)

    # Sorting makes task retries deterministic; using a hash also randomizes the example order.
    sorted_df = df.sortWithinPartitions(F.xxhash64("doc_id"), *df.columns)
    return sorted_df.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def _pieces_to_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[dict]:
    offset = 0
    for piece in pieces:
        length, _, loss_tokens = piece.demand()
        span = slice(piece.start, piece.end)
        yield {
            "doc_id": piece.doc_id,
            "doc_tokens": len(piece.ids),
            "start": piece.start,
            "length": length,
            "sequence_id": sequence_id,
            "offset": offset,
            "loss_tokens": loss_tokens,
            "token_ids": piece.ids[span].tobytes(),
            "loss_mask": None if piece.mask is None else piece.mask[span].tobytes(),
        }
        offset += length
