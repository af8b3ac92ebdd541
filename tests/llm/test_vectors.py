"""Tests for the kNN join and embedding deduplication against brute-force all-pairs results."""

import numpy as np
import pytest

from tablewright.llm import jobs, neighbours
from tablewright.llm.vector_dedup import Tile, find_near_duplicate_vectors
from tests.llm import brute_force
from tests.support import INF, NAN, assert_same_rows

LONG_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
LABELLED_VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(n_vectors, width, n_clusters, cluster_std, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, width))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[
        rng.integers(n_clusters, size=n_vectors)
    ] + cluster_std * rng.normal(size=(n_vectors, width))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_pruning_reduces_replication_without_losing_neighbours(table):
    rows = list(
        enumerate(
            np.floor(4096 * make_clustered_vectors(2_000, 6, 20, 0.02))
            .astype(int)
            .tolist()
        )
    )
    queries_df = table(LONG_VECTOR_SCHEMA, rows[::10])
    candidates_df = table(LONG_VECTOR_SCHEMA, rows)
    _, routed_df, _ = neighbours.assign_to_tiles(
        queries_df, candidates_df, k=5, tile_rows=40
    )
    group_sizes = (
        routed_df.select("group", "vec_id")
        .distinct()
        .groupBy("group")
        .count()
        .toPandas()
    )
    assert len(group_sizes) >= 5 and group_sizes["count"].mean() < 0.5 * len(rows)
    assert_same_rows(
        neighbours.knn_join(queries_df, candidates_df, 5, 40),
        brute_force_top_k(rows[::10], rows, 5),
    )


def test_knn_join_handles_unequal_norms_ties_and_skew(table):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-3, 4, (400, 3)) * rng.integers(1, 9, (400, 1))).tolist()
    rows = list(enumerate([[0, 0, 0], *vectors, *[[9, 9, 1]] * 200]))
    actual_df = neighbours.knn_join(
        table(LONG_VECTOR_SCHEMA, rows[::7]),
        table(LONG_VECTOR_SCHEMA, rows),
        10,
        tile_rows=64,
    )
    assert_same_rows(actual_df, brute_force_top_k(rows[::7], rows, 10))


def test_knn_join_handles_edge_case_rows_and_fewer_than_k_candidates(table):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 7.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [NAN, 1.0]),
        (8, [INF, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = table("vec_id long, embedding array<double>", valid_rows + invalid_rows)
    df = df.selectExpr("*", "0 AS cell", "0 AS score")
    assert_same_rows(
        neighbours.knn_join(df, df, 10), brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_integer_scores_are_exact_beyond_double_precision(table):
    rows = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3]), (3, [2**62, 0])]
    assert_same_rows(
        neighbours.knn_join(
            table(LONG_VECTOR_SCHEMA, rows[:1]), table(LONG_VECTOR_SCHEMA, rows), 3
        ),
        [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 3), (0, 3, 1, 2**60 + 2)],
    )


def test_nearest_embeddings_drops_null_and_nan_vectors_before_quantizing(
    spark, table, tmp_path
):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [NAN, 1.0]),
        (2, [3e38, 0.0]),
        (3, [0.5, 0.5]),
        (100, None),
    ]
    embeddings_df = table("vec_id long, embedding array<float>", rows)
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 3, 1023 * 512)]
    assert_same_rows(jobs.nearest_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("tile_rows", [60, 8192])
def test_near_duplicates_match_brute_force(table, tile_rows):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(600, 12, 8, 0.055) * rng.uniform(0.1, 9, (600, 1))
    duplicates = [vectors[0]] * 150
    near_duplicates = make_clustered_vectors(150, 12, 1, 0.005, 3)
    vectors = np.vstack([vectors, vectors[:20], duplicates, near_duplicates])
    labels = rng.choice(3, len(vectors), p=[0.7, 0.2, 0.1])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    groups = brute_force.components(len(unit_vectors), np.argwhere(adjacency).tolist())

    df = table(
        LABELLED_VECTOR_SCHEMA,
        zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()),
    )
    expected = [
        (i, int(adjacency[i].sum()) - 1, group, i == group)
        for i, group in enumerate(groups)
    ]
    assert_same_rows(find_near_duplicate_vectors(df, tile_rows=tile_rows), expected)


def test_zero_and_invalid_vectors_have_no_near_duplicates(table):
    degenerate_vectors = [
        [0.0, 0.0],
        [0.0, 0.0],
        [],
        None,
        [None, 1.0],
        [NAN, 1.0],
        [INF, 1.0],
        [INF, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(degenerate_vectors)]
    rows += [(8, [1.0, 0.0], None), (9, [1.0, 0.0], None), (10, [1.0, 0.0], 2)]
    rows += [
        (12, [1e300, 0.0], 1),
        (12, [1e300, 0.0], 1),
        (11, [1e-300], 1),
        (None, [2.0, 0.1], 1),
    ]
    actual_df = find_near_duplicate_vectors(
        table(LABELLED_VECTOR_SCHEMA, rows).selectExpr("*", "0 AS node", "0 AS kept")
    )
    expected_duplicates = [
        (vec_id, 3, 11, vec_id == 11) for vec_id in (11, 12, 12, None)
    ]
    assert_same_rows(
        actual_df, [(i, 0, i, True) for i in range(11)] + expected_duplicates
    )


def test_cosine_similarity_threshold_is_inclusive_and_exact():
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(2, 2))).Q
    tile = Tile.of(np.array([[5.0, 0], [4, 3], [4, -3.00000000001]]), basis)
    left, right = tile.links(np.arange(3), np.arange(3), threshold=0.8)
    assert (left.tolist(), right.tolist()) == ([0], [1])
