"""Exact top-k maximum inner product search, implemented as a kNN join over Voronoi cells.

Follows Lu, Shen, Chen and Ooi (2012). Queries and data are assigned to their nearest pivot.
Per-cell statistics bound the distance to a query's k-th neighbour, so a data row is replicated only
to the groups of query cells for which it is a candidate. Groups are processed in tiles of bounded
size. How clustered the vectors are affects pruning efficiency, but not the result.

Inner product search is reduced to nearest neighbour search by mapping the data onto a sphere with
one extra dimension (Bachrach et al., 2014). This transform is only used to route rows: scores are
computed from the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.llm.embeddings import as_matrix, is_finite
from tablewright.llm.staging import materialize
from tablewright.sources import local

# Caps the size of the collected cell statistics and of the broadcast routes (quadratic in this).
_MAX_PIVOTS = 512
_QUERIES_PER_CHUNK = 128
_ROUNDING_TOLERANCE = 1e-6
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Maps vectors to unit vectors, so that a larger inner product means a smaller distance."""

    width: int
    largest_norm: float

    def lift_data(self, vectors: pa.Array) -> np.ndarray:
        scaled = as_matrix(vectors, self.width) / (self.largest_norm or 1)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def lift_queries(self, vectors: pa.Array) -> np.ndarray:
        """Pad and normalize queries. Zero vectors stay at the origin, equidistant from all data."""
        padded = as_matrix(vectors, self.width + 1)
        norms = np.linalg.norm(padded, axis=1, keepdims=True)
        return padded / np.where(norms > 0, norms, 1)


def knn_join(
    queries: DataFrame, data: DataFrame, k: int, tile_rows: int = 8192
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` inner products of each query.

    Both inputs require ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by
    the smaller id, and a query never matches its own id. Rows with a null id or a null or
    non-finite vector are dropped. Neither input is deduplicated. If there are fewer than ``k``
    candidates, all are returned. Empty input produces an empty result.

    Integer vectors get exact long scores, which saturate on overflow; others get double scores.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    ]
    is_integral = all(isinstance(dtype, IntegralType) for dtype in element_types)
    routed_queries, routed_data, width = assign_to_tiles(queries, data, k, tile_rows)
    tile_keys = ["group", "query_block", "data_block"]
    top_k_per_tile = (
        routed_queries.groupBy(tile_keys)
        .cogroup(routed_data.groupBy(tile_keys))
        .applyInArrow(
            lambda left, right: _compute_tile_top_k(left, right, k, width, is_integral),
            f"row_no long, query_id long, vec_id long, score {'long' if is_integral else 'double'}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
    )
    ranked = top_k_per_tile.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def assign_to_tiles(
    queries: DataFrame, data: DataFrame, k: int, tile_rows: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return queries and data replicated to the tiles that need them, and the vector dimension."""
    spark = data.sparkSession
    queries = _filter_valid_vectors(queries)
    data = _filter_valid_vectors(data)
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    n_rows, width, max_norm = data.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    transform = _UnitSphereTransform(width or 0, max_norm)
    queries = queries.withColumn("embedding", F.slice("embedding", 1, transform.width))

    pivots = _sample_pivots(data, n_rows, transform)
    queries = materialize(_with_cells(queries, transform.lift_queries, pivots))
    data = materialize(_with_cells(data, transform.lift_data, pivots))

    pivot_dists = _compute_distances(pivots, pivots)
    n_queries, query_radii = _compute_cell_stats(queries, len(pivots))
    n_data, data_radii = _compute_cell_stats(data, len(pivots))
    search_radii = query_radii + _kth_distance_from_pivots(data, pivot_dists, k)
    # By the triangle inequality, a query cell can prune rows closer than this to their own pivot.
    lower_bounds = (
        pivot_dists - (query_radii + search_radii)[:, None] - _ROUNDING_TOLERANCE
    )

    query_routes, data_routes = [], []
    for group, cells in enumerate(_group_cells(n_queries, pivot_dists, tile_rows)):
        min_distances = lower_bounds[cells].min(axis=0)
        data_cells = np.flatnonzero((n_data > 0) & (min_distances <= data_radii))
        n_blocks = ceil(n_queries[cells].sum() / tile_rows), ceil(
            n_data[data_cells].sum() / tile_rows
        )
        if len(data_cells):
            query_routes += [(cell, 0.0, group, *n_blocks) for cell in cells]
            data_routes += [
                (cell, min_distances[cell], group, *n_blocks) for cell in data_cells
            ]

    def replicate_rows(
        df: DataFrame, routes: list[tuple], side: str, other_side: str
    ) -> DataFrame:
        schema = "cell int, least double, group int, query_blocks int, data_blocks int"
        routed = df.join(F.broadcast(local.from_rows(spark, routes, schema)), "cell")
        block_columns = {
            f"{side}_block": F.pmod(F.hash("row_no"), F.col(f"{side}_blocks")),
            f"{other_side}_block": F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
            ),
        }
        tiled = routed.filter("distance >= least").withColumns(block_columns)
        return tiled.select(
            "group", "query_block", "data_block", "row_no", "vec_id", "embedding"
        )

    return (
        replicate_rows(queries, query_routes, "query", "data"),
        replicate_rows(data, data_routes, "data", "query"),
        transform.width,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return df.filter(F.isnotnull("vec_id") & is_finite("embedding"))


def _sample_pivots(
    data: DataFrame, n_rows: int, transform: _UnitSphereTransform
) -> np.ndarray:
    """Sample about ``sqrt(n_rows)`` pivots from the data, so that dense regions get small cells."""
    n_pivots = min(_MAX_PIVOTS, ceil(sqrt(n_rows)))
    sampled = data.sample(min(2 * n_pivots / max(n_rows, 1), 1.0), seed=0)
    vectors = (
        sampled.orderBy(F.xxhash64("vec_id")).limit(n_pivots).toArrow()["embedding"]
    )
    return (
        transform.lift_data(vectors)
        if len(vectors)
        else np.zeros((1, transform.width + 1))
    )


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_dists = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def _with_cells(df: DataFrame, transform_fn, pivots: np.ndarray) -> DataFrame:
    """Add each row's nearest pivot as ``cell``, the ``distance`` to it, and a unique ``row_no``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _compute_distances(transform_fn(batch["embedding"]), pivots)
            batch = batch.append_column(
                "cell", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield batch.append_column("distance", pa.array(distances.min(axis=1)))

    assigned = df.mapInArrow(
        assign_cells, f"{df.schema.toDDL()}, cell int, distance double"
    )
    return assigned.withColumn("row_no", F.monotonically_increasing_id())


def _compute_cell_stats(df: DataFrame, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius (maximum distance to the pivot) of each cell."""
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _kth_distance_from_pivots(
    data: DataFrame, pivot_dists: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius per pivot that covers k + 1 distinct ids, since one may be a self-match."""
    by_id = data.groupBy("vec_id").agg(
        F.min(F.struct("distance", "cell")).alias("nearest")
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    closest = (
        by_id.select("nearest.*").withColumn("place", rank).filter(f"place <= {k + 1}")
    )
    summary = closest.toArrow()
    if summary.num_rows <= k:
        return np.full(len(pivot_dists), np.inf)
    cells = summary["cell"].to_numpy()
    distances = summary["distance"].to_numpy()
    return np.array(
        [np.partition(dist_row[cells] + distances, k)[k] for dist_row in pivot_dists]
    )


def _group_cells(
    n_queries: np.ndarray, pivot_dists: np.ndarray, tile_rows: int
) -> Iterator[np.ndarray]:
    """Group nearby query cells up to ``tile_rows`` rows. An oversized cell gets its own group."""
    remaining = np.flatnonzero(n_queries)
    while len(remaining):
        seed_cell = remaining[n_queries[remaining].argmax()]
        remaining = remaining[
            np.argsort(pivot_dists[seed_cell, remaining], kind="stable")
        ]
        group_size = max(1, (n_queries[remaining].cumsum() <= tile_rows).sum())
        yield remaining[:group_size]
        remaining = remaining[group_size:]


def _compute_tile_top_k(
    queries: pa.Table, data: pa.Table, k: int, width: int, is_integral: bool
) -> pa.Table:
    """Return the top ``k`` data rows for each query in a tile."""
    data = data.sort_by("vec_id")
    to_matrix = partial(
        as_matrix, width=width, dtype=np.int64 if is_integral else np.float64
    )
    left = to_matrix(queries["embedding"])
    right = to_matrix(data["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    k = min(k, len(right))
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0, left.dtype))]
    for start in range(0, len(left) if k else 0, _QUERIES_PER_CHUNK):
        chunk = slice(start, start + _QUERIES_PER_CHUNK)
        scores = (
            _compute_integer_inner_products(left[chunk], right)
            if is_integral
            else left[chunk] @ right.T
        )
        is_self_match = query_ids[chunk, None] == data_ids
        scores[is_self_match] = -_MAX_LONG - 1 if is_integral else -np.inf
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        is_higher = scores > kth_score
        is_tied = scores == kth_score
        is_tied &= is_tied.cumsum(axis=1) <= k - is_higher.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero((is_higher | is_tied) & ~is_self_match)
        results.append((rows + start, columns, scores[rows, columns]))
    rows, columns, scores = map(np.concatenate, zip(*results))
    return pa.table(
        {
            "row_no": queries["row_no"].take(rows),
            "query_id": query_ids[rows],
            "vec_id": data_ids[columns],
            "score": scores,
        }
    )


def _compute_integer_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Doubles are much faster, and exact for sums below 2^53."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    float_products = left_float @ right_float.T
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**53
    ):
        return float_products.astype(np.int64)
    saturated = np.where(float_products > 0, _MAX_LONG, -_MAX_LONG)
    return np.where(np.abs(float_products) < 2.0**63, left @ right.T, saturated)
