"""Byte-level BPE in Spark expressions, producing the same ids as tiktoken for a given rank file.

Each word is split into bytes, and the lowest-ranked adjacent pair is merged until no merge applies.
Words are deduplicated before encoding: frequent words across the corpus, in a dictionary of bounded
size, and the remaining rare words within each batch. Arrow dictionary-encodes each batch and
expands the token ids afterwards, so texts are never shuffled.

Spark map lookups are linear scans, so the literal rank map is an array of small maps, indexed by a
hash of the key. Lookup tables reach tasks as scalar subqueries, which Spark sends as raw bytes.

Rows are processed independently and other columns pass through; an existing output column is
overwritten. Null text is treated as empty, and empty input produces an empty result.
"""

import base64
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import split_batches
from tablewright.llm.expressions import let, evaluate_once
from tablewright.llm.staging import materialize
from tablewright.llm.words import split_into_words

# The slot count and maximum word length cap the dictionary at about 200 MB; 55 MB is typical.
DICTIONARY_SLOTS = 2**20
_MAX_COMMON_WORD_LENGTH = 32

_RANK_TABLES = pa.struct(
    {
        "bytes": pa.list_(pa.int32()),
        "words": pa.list_(pa.map_(pa.string(), pa.int32())),
        "merges": pa.list_(pa.map_(pa.int32(), pa.int64())),
    }
)

# During merging, each part of a word is packed into a long. From high to low bits: the rank of its
# merge with the next part, its position and its token id. The minimum is therefore the next merge.
_RANK_SHIFT, _PLACE_SHIFT = 40, 32
_BELOW_RANK = (1 << _RANK_SHIFT) - 1
_PLACE_BITS = 0xFF << _PLACE_SHIFT
_NO_MERGE = 1 << 62

# A pair's bucket index is (left id * _STRIDE + right id) modulo the number of buckets.
_STRIDE = 1_021


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank. The rank is also the token id."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, rank_file: str) -> "Vocabulary":
        """Read a local ``.tiktoken`` file with one base64 token and its rank per line."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    @property
    def size(self) -> int:
        """The highest token id plus one."""
        return max(self.ranks.values()) + 1


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str | None = None,
    dictionary_slots: int = DICTIONARY_SLOTS,
    and_decode: bool = False,
) -> DataFrame:
    """Replace ``text`` with the ``token_ids`` of its ``pattern`` matches, without special tokens.

    ``pattern`` is a Java regex and defaults to the result of ``build_split_pattern``. As in all
    standard patterns, a match must start at every space followed by a visible character.
    ``dictionary_slots`` must be a power of two; it trades memory for speed without affecting the
    ids. ``and_decode`` also applies ``decode``, avoiding a separate Python worker for it.
    """
    spark = docs.sparkSession
    encoder = _Fold(vocabulary.size)
    pattern = F.lit(pattern or build_split_pattern(spark))
    ranks_df = _build_rank_tables(spark, vocabulary)
    matches_df = (
        _dictionary_encode_batches(docs.select("text"))
        .select(F.explode("words").alias("word"))
        .select(F.explode_outer(F.regexp_extract_all("word", pattern, 0)))
    )
    dictionary_df = _build_word_dictionary(
        matches_df, encoder, ranks_df, dictionary_slots
    )

    def encode_words(
        cached_words: Column, cached_ids: Column, tables: Column
    ) -> Column:
        def lookup_or_else(fallback: Column, word: Column) -> Column:
            slot = _hash_slot(word, dictionary_slots)
            return F.when(cached_words[slot] == word, cached_ids[slot]).otherwise(
                fallback
            )

        def encode_matches(word: Column) -> Column:
            matches = F.regexp_extract_all(word, pattern, 0)
            return F.flatten(
                F.transform(
                    matches, lambda m: lookup_or_else(encoder.word_ids(m, tables), m)
                )
            )

        # Most words are a single match that is already in the dictionary, so they skip the split.
        return F.transform(
            "words", lambda word: lookup_or_else(encode_matches(word), word)
        )

    def encode_with_lookups(lookups: Column) -> Column:
        cache = lookups["known"]
        tables = lookups["tables"]
        return let(
            cache["words"],
            lambda w: let(cache["ids"], lambda i: encode_words(w, i, tables)),
        )

    lookups = F.struct(
        dictionary_df.scalar().alias("known"), ranks_df.scalar().alias("tables")
    )
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if and_decode else {}
    )
    input_df = docs.drop(*output_types)
    decoder = _build_decoder(vocabulary) if and_decode else None
    schema_df = input_df.drop("text").withColumns(
        {n: F.lit(None).cast(t) for n, t in output_types.items()}
    )
    encoded_df = _with_lookup(
        _dictionary_encode_batches(input_df), "ids", lookups, encode_with_lookups
    ).select("rows", "ids")
    return encoded_df.mapInArrow(
        lambda batches: _expand_token_ids(batches, decoder), schema_df.schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of ``token_ids``, or null if ``token_ids`` is null.

    Null and out-of-vocabulary ids decode to the Unicode replacement character.
    """
    return encoded_df.withColumn(
        "decoded", F.arrow_udf(_build_decoder(vocabulary), "binary")("token_ids")
    )


def _build_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    size = vocabulary.size
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    token_bytes = pa.array(
        [tokens_by_rank.get(i, "\ufffd".encode()) for i in range(size + 1)], pa.binary()
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(np.where((ids >= 0) & (ids < size), ids, size))
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    return decode_ids


def build_split_pattern(spark: SparkSession) -> str:
    """Build the GPT-2 split pattern as a Java regex with Unicode whitespace, letters and numbers.

    A JVM only supports the Unicode version it shipped with, so newer letters and numbers are added
    from Arrow's tables.
    """
    code_points = (
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    characters = pa.array(map(chr, code_points), pa.string())

    def extend_category(
        category: str, predicate: Callable[[pa.Array], pa.Array]
    ) -> str:
        members = F.lit("".join(characters.filter(predicate(characters)).to_pylist()))
        unmatched = F.regexp_replace(members, category, "").alias("unknown")
        missing_chars = spark.range(1).select(unmatched).first().unknown
        runs = [
            list(run)
            for _, run in groupby(enumerate(missing_chars), lambda c: ord(c[1]) - c[0])
        ]
        ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
        return rf"{category}[\p{{Cn}}&&[{ranges}]]" if ranges else category

    letter = extend_category(r"\p{L}", pc.utf8_is_alpha)
    number = extend_category(r"\p{N}", pc.utf8_is_numeric)
    return (
        rf"(?U)'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^\s{letter}{number}]+"
        r"|\s+(?!\S)|\s+"
    )


def _dictionary_encode_batches(docs: DataFrame) -> DataFrame:
    """Return one row per batch with its distinct ``words`` and its serialized ``rows``.

    In ``rows``, each text is replaced with a list of indices into ``words``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = split_into_words(batch["text"])
            encoded = words.values.dictionary_encode()
            word_indices = pa.ListArray.from_arrays(words.offsets, encoded.indices)
            rows = batch.drop_columns("text").append_column("token_ids", word_indices)
            serialized = b"".join([rows.schema.serialize(), rows.serialize()])
            distinct_words = pa.ListArray.from_arrays(
                [0, len(encoded.dictionary)], encoded.dictionary
            )
            yield pa.record_batch({"words": distinct_words, "rows": [serialized]})

    return docs.mapInArrow(encode_batches, "words array<string>, rows binary")


def _expand_token_ids(
    batches: Iterator[pa.RecordBatch], decoder: Callable[[pa.Array], pa.Array] | None
) -> Iterator[pa.RecordBatch]:
    """Deserialize each batch's ``rows`` and replace every word index with that word's ``ids``."""
    for batch in batches:
        for serialized, ids in zip(batch["rows"], batch["ids"]):
            rows = pa.ipc.open_stream(serialized.as_py()).read_next_batch()
            word_indices = rows["token_ids"]
            ids_by_word = ids.values.take(word_indices.values)
            ids_by_text = pa.ListArray.from_arrays(
                ids_by_word.offsets.take(word_indices.offsets), ids_by_word.values
            )
            rows = rows.drop_columns("token_ids").append_column(
                "token_ids", ids_by_text
            )
            yield (
                rows.append_column("decoded", decoder(ids_by_text)) if decoder else rows
            )


def _with_lookup(
    df: DataFrame, output_col: str, table: Column, compute: Callable[[Column], Column]
) -> DataFrame:
    """Add ``compute(table)`` as a column.

    Subqueries are not allowed inside higher-order functions, so the subquery is aliased first. The
    alias is referenced only once, so the optimizer inlines it and the table is not copied into each
    row. The generator stops the alias from being collapsed into an earlier projection, where it
    would not be inlined.
    """
    barrier_df = df.withColumn(output_col, evaluate_once(F.lit(0)))
    return barrier_df.withColumn(output_col, table).withColumn(
        output_col, let(F.col(output_col), compute)
    )


def _create_constant_df(
    spark: SparkSession, value: object, data_type: pa.DataType
) -> DataFrame:
    """Wrap a large constant in a single-row DataFrame, since a literal would bloat every plan."""
    return spark.createDataFrame(pa.table({"value": pa.array([value], data_type)}))


def _build_rank_tables(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Build a single row of rank lookup tables for bytes, whole words and merged token pairs."""
    ranks = vocabulary.ranks
    word_buckets = [{} for _ in range(len(ranks))]
    merge_buckets = [{} for _ in range(_Fold(vocabulary.size).n_buckets)]
    for token, rank in ranks.items():
        if (word := token.decode(errors="ignore")).encode() == token:
            word_buckets[zlib.crc32(token) % len(word_buckets)][word] = rank
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                left = ranks[token[:split_at]]
                right = ranks[token[split_at:]]
                merge_buckets[(left * _STRIDE + right) % len(merge_buckets)][left] = (
                    rank << _RANK_SHIFT
                )
    tables = {
        "bytes": [ranks[bytes([b])] for b in range(256)],
        "words": word_buckets,
        "merges": merge_buckets,
    }
    return _create_constant_df(spark, tables, _RANK_TABLES)


def _hash_slot(word: Column, n_slots: int) -> Column:
    return F.hash(word).bitwiseAND(n_slots - 1)


def _build_word_dictionary(
    words_df: DataFrame, encoder: "_Fold", ranks_df: DataFrame, n_slots: int
) -> DataFrame:
    """Build one row of ``words`` and ``ids`` arrays with the most frequent word per hash slot."""
    spark = words_df.sparkSession
    counts_df = words_df.toDF("word").filter(
        F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    counts_df = counts_df.groupBy("word").count().filter("count > 1")
    top_words_df = counts_df.groupBy(
        _hash_slot(F.col("word"), n_slots).alias("id")
    ).agg(F.max_by("word", "count").alias("word"))
    encoded_df = _with_lookup(
        top_words_df,
        "ids",
        ranks_df.scalar(),
        lambda tables: encoder.word_ids(F.col("word"), tables),
    )
    slots_df = spark.range(n_slots).join(materialize(encoded_df), "id", "left")
    entries_df = slots_df.agg(
        F.sort_array(F.collect_list(F.struct("id", "word", "ids"))).alias("all")
    )
    return entries_df.selectExpr("struct(all.word AS words, all.ids AS ids)")


@dataclass(frozen=True)
class _Fold:
    """Builds the BPE merge expression for a word. ``edge`` is an unused id that pads both ends."""

    edge: int

    @property
    def n_buckets(self) -> int:
        """The bucket count. It exceeds the id count, so bucket and left id determine the right id."""
        return 2 << self.edge.bit_length()

    def word_ids(self, word: Column, tables: Column) -> Column:
        """Return the word's own id if it is a token, otherwise its ids after all BPE merges."""
        word_bytes = word.cast("binary")
        word_id = tables["words"][
            (F.crc32(word_bytes) % F.size(tables["words"])).cast("int")
        ][word]
        latin1_chars = F.split(F.decode(word_bytes, "ISO-8859-1"), "")
        byte_ids = let(
            tables["bytes"],
            lambda ids: F.transform(latin1_chars, lambda b: ids[F.ascii(b)]),
        )

        def apply_merges(merges: Column) -> Column:
            is_short = F.length(word_bytes) <= _MAX_COMMON_WORD_LENGTH
            short_case = F.when(
                is_short, self._one_by_one(byte_ids, F.length(word_bytes), merges)
            )
            return short_case.otherwise(
                self._rank_by_rank(byte_ids, F.length(word_bytes), merges)
            )

        return F.when(word_id.isNotNull(), F.array(word_id)).otherwise(
            let(tables["merges"], apply_merges)
        )

    def _merge_bits(self, left: Column, right: Column, merges: Column) -> Column:
        bucket = merges[(left * _STRIDE + right).bitwiseAND(self.n_buckets - 1)]
        return F.coalesce(bucket[left], F.lit(_NO_MERGE))

    def _one_by_one(self, ids: Column, n_steps: Column, merges: Column) -> Column:
        """Merge the leftmost lowest-ranked pair at each step, looking up only the two new pairs."""
        position_unit = 1 << _PLACE_SHIFT
        sentinel = F.array(F.lit(self.edge))

        def pack_parts(padded_ids: Column) -> Column:
            def pack_part(left: Column, position: Column) -> Column:
                return (
                    self._merge_bits(left, padded_ids[position + 1], merges)
                    + position * position_unit
                    + left
                )

            return F.transform(
                F.slice(padded_ids, 1, F.size(padded_ids) - 1), pack_part
            )

        def merge_pair(parts: Column, best: Column, position: Column) -> Column:
            prev_part = parts[position - 1]
            merged_id = _unpack_rank(best)
            next_id = _unpack_id(parts[position + 2])
            new_parts = F.array(
                self._merge_bits(_unpack_id(prev_part), merged_id, merges)
                + prev_part.bitwiseAND(_BELOW_RANK),
                self._merge_bits(merged_id, next_id, merges)
                + best.bitwiseAND(_PLACE_BITS)
                + merged_id,
            )
            tail = F.slice(parts, position + 3, _MAX_COMMON_WORD_LENGTH)
            shifted_tail = F.transform(tail, lambda part: part - position_unit)
            return F.flatten(
                F.array(F.slice(parts, 1, position - 1), new_parts, shifted_tail)
            )

        def merge_step(parts: Column, best: Column) -> Column:
            position = F.shiftright(best.bitwiseAND(_PLACE_BITS), _PLACE_SHIFT).cast(
                "int"
            )
            merged = let(position, lambda position: merge_pair(parts, best, position))
            return F.when(best < _NO_MERGE, merged).otherwise(parts)

        return F.aggregate(
            F.array_repeat(F.lit(0), n_steps - 1),
            let(F.flatten(F.array(sentinel, ids, sentinel, sentinel)), pack_parts),
            lambda parts, _: let(
                F.array_min(parts), lambda best: merge_step(parts, best)
            ),
            lambda parts: F.transform(F.slice(parts, 2, F.size(parts) - 2), _unpack_id),
        )

    def _rank_by_rank(self, ids: Column, n_steps: Column, merges: Column) -> Column:
        """Merge all occurrences of the lowest-ranked pair at once, so long runs take few steps.

        They would be merged next anyway, since a trained vocabulary ranks a token after its parts.
        """

        def build_state(ids: Column, done: bool) -> Column:
            return F.struct(ids.alias("ids"), F.lit(done).alias("done"))

        def serialize_ids(ids: Column) -> Column:
            return F.concat(
                F.lit(" "), F.array_join(ids.cast("array<string>"), "  "), F.lit(" ")
            )

        def find_best_merge(ids: Column) -> Column:
            """Return the next merge's packed rank, with its left token's index in the id bits."""
            right_ids = F.slice(ids, 2, F.size(ids))
            candidates = F.transform(
                right_ids, lambda right, i: self._merge_bits(ids[i], right, merges) + i
            )
            return F.array_min(candidates)

        def merge_all(ids: Column, best: Column) -> Column:
            pair = F.slice(ids, _unpack_id(best) + 1, 2)
            merged = F.array(_unpack_rank(best))
            replaced = F.replace(
                serialize_ids(ids), serialize_ids(pair), serialize_ids(merged)
            )
            next_state = build_state(
                F.split(F.trim(replaced), "  ").cast("array<int>"), done=False
            )
            return F.when(best < _NO_MERGE, next_state).otherwise(
                build_state(ids, done=True)
            )

        def merge_step(state: Column, _: Column) -> Column:
            next_state = let(
                find_best_merge(state["ids"]),
                lambda best: merge_all(state["ids"], best),
            )
            return F.when(state["done"], state).otherwise(next_state)

        return F.aggregate(
            F.array_repeat(F.lit(0), n_steps), build_state(ids, done=False), merge_step
        )["ids"]


def _unpack_id(part: Column) -> Column:
    return part.bitwiseAND(0xFFFFFFFF).cast("int")


def _unpack_rank(part: Column) -> Column:
    return F.shiftright(part, _RANK_SHIFT).cast("int")
