"""Tests comparing byte-level BPE in Spark expressions with tiktoken."""

import hashlib
import re

import pytest
import tiktoken

from tablewright.llm import bpe, jobs
from tests.support import assert_same_rows, get_physical_plan

# The pre-tokenization regex that the rank files were trained with.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TINY_VOCABULARY = bpe.Vocabulary(
    {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aab": 257, b"xyz": 300}
)


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file):
    return bpe.Vocabulary.read(vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def make_reference_encoding(vocabulary):
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_round_trip_with_undersized_dictionary(
    documents, odd_texts, vocabulary
):
    texts = [*odd_texts, *odd_texts, "very long " * 50_000]
    encoding = make_reference_encoding(vocabulary)
    docs_df = documents(texts).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded", "3 AS word"
    )
    assert_same_rows(
        bpe.decode(bpe.encode(docs_df, vocabulary, dictionary_slots=16), vocabulary),
        [
            (i, (text or "").encode(), 3, encoding.encode_ordinary(text or ""))
            for i, text in enumerate(texts)
        ],
    )


def test_sample_corpus_digests_match_tiktoken(
    spark, small_data, sample_texts, vocabulary
):
    encoding = make_reference_encoding(vocabulary)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(jobs.token_round_trip(spark, small_data), expected)


def test_ties_merge_leftmost_and_exact_matches_skip_merging(documents):
    texts = ["aaa", "aaaab", "a" * 41 + "b", "xyz", "xyzz"]
    encoded_df = bpe.encode(
        documents(texts), TINY_VOCABULARY, PATTERN, dictionary_slots=4
    )
    assert_same_rows(
        encoded_df,
        enumerate(map(make_reference_encoding(TINY_VOCABULARY).encode_ordinary, texts)),
    )


def test_decode_preserves_invalid_utf8_and_replaces_unknown_ids(table):
    rows = [(1, [0xC3, 256]), (2, [-1, 299, 999, None]), (3, []), (4, None)]
    decoded_df = bpe.decode(
        table("id int, token_ids array<int>", rows), TINY_VOCABULARY
    ).drop("token_ids")
    assert_same_rows(
        decoded_df, [(1, b"\xc3aa"), (2, "�".encode() * 4), (3, b""), (4, None)]
    )


def test_lookup_tables_are_not_projected_into_rows(spark, small_data):
    docs_df = (
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .distinct()
    )
    decoded_df = bpe.decode(
        bpe.encode(docs_df, TINY_VOCABULARY, PATTERN, dictionary_slots=4),
        TINY_VOCABULARY,
    )
    plan = get_physical_plan(decoded_df.filter("size(token_ids) > 1"))
    assert not re.search(r"\[id=#\d+\]\)? AS ", plan)


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
