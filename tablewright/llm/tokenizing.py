"""Encode text as token IDs for sequence packing, using a ``tokenizers`` JSON file.

No special tokens are added, and special-token strings in the input are encoded as plain text, so a
document cannot inject an end-of-sequence token. Null text is treated as empty.
"""

import json
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tablewright.llm.batches import lengths_to_offsets, split_batches
from tablewright.llm.words import split_into_words, join_into_runs

_MAX_CACHE_BYTES = 24 * 1024 * 1024
_WORDS_PER_CALL = 256


class TextEncoder:
    """Tokenizer wrapper that caches token IDs per word without changing the output.

    Caching applies to byte-level tokenizers only; other tokenizers encode each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_spaces = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        if not self._splits_at_spaces:
            return [
                np.array(self._ids(text or ""), np.uint32) for text in texts.to_pylist()
            ]
        words = split_into_words(texts)
        encoded = self._look_up(words.values)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.take(words.offsets).to_numpy()
        return [ids[start:end] for start, end in pairwise(offsets)]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = dict_encoded.dictionary, ids
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated runs of words, then split the IDs per word using byte offsets."""
        runs = join_into_runs(words, _WORDS_PER_CALL).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, runs)), np.uint32)
        byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets, ids)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[pa.Array], list]:
    """Broadcast a driver-local tokenizer file and return ``TextEncoder.encode`` for use in tasks.

    Workers retain broadcast values between tasks, so the encoder and its word cache are reused.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> list[np.ndarray]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"].encode(texts)

    return encode


def encode_masked(examples: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``(doc_id, text, loss_spans)`` into ``(doc_id, token_ids, loss_mask)``.

    Each segment between span boundaries is encoded separately, so no token is partially masked.
    Null spans produce an all-false mask.
    """
    encode = broadcast_encoder(examples.sparkSession, tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            texts = batch["text"].fill_null("").to_pylist()
            spans = batch["loss_spans"].to_pylist()
            segments_by_row = list(map(_split_at_spans, texts, spans))
            encoded_segments = iter(
                encode(pa.array(chain.from_iterable(segments_by_row), pa.string()))
            )
            encoded = [
                [next(encoded_segments) for _ in segments]
                for segments in segments_by_row
            ]
            masks = [
                np.repeat(np.arange(len(ids)) % 2 == 1, [*map(len, ids)])
                for ids in encoded
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": pa.array(
                        map(np.concatenate, encoded), pa.list_(pa.int64())
                    ),
                    "loss_mask": pa.array(masks, pa.list_(pa.bool_())),
                }
            )

    return examples.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "loss_spans"
    ).mapInArrow(
        encode_batches, "doc_id long, token_ids array<long>, loss_mask array<boolean>"
    )


def _split_at_spans(text: str, spans: list[dict] | None) -> list[str]:
    boundaries = [
        0,
        *(span[key] for span in spans or [] for key in ("start", "end")),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries)]


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
    )
