"""Tests comparing the Jaccard join and connected components with a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import jaccard, shingles
from tablewright.llm.components import connected_components, merge_roots
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows


def words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = rng.choice(["x", "y", ""])
    return " ".join(tokens)


@pytest.fixture(scope="module")
def tangled_texts():
    """Return a corpus of deduplication edge cases.

    Covers exact duplicates, near duplicates with and without their original, a chain of
    overlapping texts and texts that share a common passage.
    """
    rng = random.Random(3)
    passage = words("common", 0, 60)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É a",
        "é a",
    ]
    texts += [words("edge", 0, 34), words("edge", 0, 44)]
    texts += [words("miss", 0, 34), words("miss", 0, 45)]
    texts += [words("a", 0, 150)] * 5
    texts += [
        mutate_text(words("a", 0, 150), rng.randint(1, 6), rng) for _ in range(150)
    ]
    texts += [
        mutate_text(words("b", 0, 120), rng.randint(2, 4), rng) for _ in range(60)
    ]
    texts += [words("drift", start, start + 60) for start in range(0, 200, 7)]
    texts += [f"{passage} {words(f'own{i}_', 0, i)}" for i in range(5, 45)]
    texts += [
        words("long", 0, 60_000),
        words("long", 100, 60_000),
        "same " * 500,
        "same " * 5,
    ]
    rng.shuffle(texts)
    return texts


def test_near_duplicate_groups_match_brute_force(
    documents, tangled_texts, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    shingle_sets = list(map(brute_force.shingles, tangled_texts))
    expected = brute_force.components(
        len(shingle_sets), brute_force.jaccard_pairs(shingle_sets)
    )
    groups_df = jaccard.find_near_duplicate_groups(documents(tangled_texts))
    assert_same_rows(
        groups_df, zip(range(len(shingle_sets)), map(len, shingle_sets), expected)
    )


def test_similar_pairs_of_distinct_sets_are_returned_once(documents, tangled_texts):
    shingle_sets = [brute_force.shingles(text, 3) for text in tangled_texts]
    canonical_ids = [
        shingle_sets.index(s) if s else i for i, s in enumerate(shingle_sets)
    ]
    edges = brute_force.jaccard_pairs(shingle_sets, "0.8")
    pairs_df, members_df = jaccard.find_similar_pairs(
        documents(tangled_texts), jaccard.SimilarityConfig(0.8, 3)
    )
    expected = [
        (a, b, j)
        for (a, b), j in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert_same_rows(pairs_df, expected)
    assert_same_rows(members_df, enumerate(canonical_ids))


def test_salting_frequent_tokens_preserves_groups(
    documents, tangled_texts, monkeypatch
):
    monkeypatch.setattr(jaccard, "_PARTNERS_PER_SALT", 2)
    shingle_sets = list(map(brute_force.shingles, tangled_texts))
    expected = brute_force.components(
        len(shingle_sets), brute_force.jaccard_pairs(shingle_sets)
    )
    groups_df = jaccard.find_near_duplicate_groups(documents(tangled_texts))
    assert_same_rows(groups_df.drop("n_shingles"), enumerate(expected))


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    left_df = spark.range(50, numPartitions=1).selectExpr(
        "id DIV 49 AS token", "id AS a"
    )
    right_df = spark.range(20_001).selectExpr("id DIV 20000 AS token", "id AS b")
    pairs_df = jaccard._salted_join(left_df, right_df, ["token"])
    task_counts_df = (
        pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [size for _, size in collect_rows(task_counts_df)]
    assert sum(sizes) == 49 * 20_000 + 1 and max(sizes) < 0.4 * sum(sizes)


def test_large_near_duplicate_group_verifies_linear_number_of_pairs(
    documents, monkeypatch
):
    rng = random.Random(5)
    verified_pairs = []
    original_verify = jaccard._verify

    def verify_spy(pairs_df, *args):
        verified_pairs.extend(collect_rows(pairs_df))
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    texts = [mutate_text(words("w", 0, 200), 2, rng) for _ in range(1_500)]
    groups_df = jaccard.find_near_duplicate_groups(documents(texts))
    assert collect_rows(groups_df.select("component_id").distinct()) == [(0,)]
    assert len(set(verified_pairs)) == len(verified_pairs) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_group_with_all_columns(table):
    text = words("w", 0, 40)
    expected = [(3, text + " more", "a", 1), (5, None, "b", 1), (6, None, None, 1)]
    expected += [(None, "alone", "c", 1), (4, "another text under a used id", "d", 1)]
    duplicates = [
        (4, text, "e", 1),
        (None, text, "f", 1),
        expected[0],
        expected[1],
        (3, text + " more", "z", 1),
    ]
    docs_df = table(
        "doc_id long, text string, row_key string, row int", duplicates + expected
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df, expected)


def test_frequent_shingle_does_not_skew_buckets():
    texts = [f"{words('common', 0, 5)} own{i}" for i in range(4_000)]
    (batch,) = shingles._partition_shingles(
        [pa.record_batch({"text": texts})], width=5, buckets=20
    )
    sizes = [len(payload) for payload in batch["shingles"].to_pylist()]
    assert sum(sizes) == 8 * 2 * len(texts) and max(sizes) < 1.3 * np.mean(sizes)


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(0, 150), min_size=1), st.sets(st.integers(0, 150), min_size=1)
)
def test_suffix_bound_never_underestimates_overlap(left, right):
    bound = jaccard.compute_suffix_bound(
        np.array(sorted(left)), np.array(sorted(right))
    )
    assert len(left & right) <= bound <= min(len(left), len(right))


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = random.Random(7)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(100, 299)),
        (400, 400),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2
    expected = brute_force.components(401, edges)
    actual_df = connected_components(table("x long, y long", edges))
    assert_same_rows(
        actual_df, [(node, root) for node, root in enumerate(expected) if node != root]
    )
    assert merge_roots(np.arange(401), *np.array(edges).T).tolist() == expected


def test_similarity_config_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        jaccard.SimilarityConfig(threshold=0)
