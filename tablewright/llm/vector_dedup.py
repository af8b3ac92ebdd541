"""Group near-duplicate embeddings using an exact, tiled cosine similarity search.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates most of
it in the leading dimensions. Dot products are accumulated over those dimensions first. The rest can
contribute at most the product of the two suffix norms (Cauchy-Schwarz), so a pair is pruned once
its upper bound falls below the threshold.

Each label's vectors are partitioned into tiles along the first axis, and only nearby tiles are
compared. A task loads two tiles and returns a link count and a local component root per vector,
never the pairs themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components, merge_roots
from tablewright.llm.embeddings import as_matrix, is_finite
from tablewright.llm.staging import materialize

_SLAB_WIDTH = 1 / 128
_ROWS_PER_CHUNK = 128
_ROUNDING_TOLERANCE = 1e-9

# Cumulative fractions of the dimensions at which the pruning bound is checked.
_STAGES = (0, 1 / 4, 1 / 2, 1)


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 8192
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two rows are linked if they have the same non-null label and their double-precision cosine
    similarity is at least ``threshold``. ``component_id`` is the smallest ID in a row's connected
    component, and rows with that ID are marked ``kept``. Null, zero and non-finite vectors have no
    links. Every row is counted separately, even with a null or duplicate ID, so duplicate rows link
    to each other. Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must lie in [-1, 1]")
    is_valid = F.isnotnull("label") & is_finite("embedding")
    is_valid &= F.exists("embedding", lambda x: x != 0)
    fingerprint = F.array(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (0, 1))
    )
    input_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", "label")
    valid_df = input_df.filter(is_valid).withColumn("fingerprint", fingerprint)
    distinct_df = materialize(
        valid_df.groupBy("fingerprint", "label")
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components_df = materialize(
        _summarise_components(
            distinct_df,
            materialize(_compare_vectors(distinct_df, threshold, tile_rows)),
        )
    )
    assigned_df = valid_df.join(components_df, "fingerprint").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = input_df.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    return assigned_df.union(invalid_df).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


@dataclass(frozen=True)
class Tile:
    """Vectors rotated onto the principal axes, with suffix norms for each pruning stage."""

    original: np.ndarray
    rotated: np.ndarray
    stages: list[slice]
    suffix_norms: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> "Tile":
        """Build a tile from row vectors. The columns of ``axes`` form an orthonormal basis."""
        rotated = _normalize_vectors(vectors) @ axes
        boundaries = sorted({ceil(fraction * len(axes)) for fraction in _STAGES})
        stages = [slice(start, end) for start, end in pairwise(boundaries)]
        norms = [np.linalg.norm(rotated[:, dims.stop :], axis=1) for dims in stages]
        return cls(_rescale_vectors(vectors), rotated, stages, norms)

    def links(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs with row < column and cosine similarity >= ``threshold``."""
        candidates = rows[:, None] < columns
        dot_products = np.zeros(candidates.shape)
        for dims, suffix_norm in zip(self.stages, self.suffix_norms):
            dot_products += self.rotated[rows, dims] @ self.rotated[columns, dims].T
            candidates &= (
                dot_products + np.outer(suffix_norm[rows], suffix_norm[columns])
                >= threshold - _ROUNDING_TOLERANCE
            )
            row_mask, column_mask = candidates.any(axis=1), candidates.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            dot_products, candidates = (
                matrix[np.ix_(row_mask, column_mask)]
                for matrix in (dot_products, candidates)
            )
        i, j = np.nonzero(candidates)
        left = rows[i]
        right = columns[j]
        is_linked = dot_products[i, j] >= threshold + _ROUNDING_TOLERANCE
        # Recheck borderline pairs on the original vectors, since rotation adds rounding error.
        a = self.original[left[~is_linked]]
        b = self.original[right[~is_linked]]
        norms = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        is_linked[~is_linked] = (a * b).sum(axis=1) / norms >= threshold
        return left[is_linked], right[is_linked]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _compute_search_radius(threshold: float) -> float:
    """Return the maximum distance between two linked unit vectors along any axis."""
    return sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)


def _compute_principal_axes(distinct_df: DataFrame) -> np.ndarray:
    """Return eigenvectors of the unit vectors' second-moment matrix, by descending eigenvalue."""
    n_dims = distinct_df.agg(F.max(F.size("embedding"))).first()[0] or 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_dims, n_dims))
        for batch in batches:
            unit_vectors = _normalize_vectors(as_matrix(batch["embedding"], n_dims))
            total += unit_vectors.T @ unit_vectors
        cells = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": cells, "moment": total.flat[cells]})

    partial_sums = distinct_df.select("embedding").mapInArrow(
        accumulate_moments, "cell long, moment double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    matrix = np.zeros((n_dims, n_dims))
    matrix.flat[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()


def _compare_vectors(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return ``(node, n_links, root)`` for each vector and tile pair in which it has links."""
    axes = _compute_principal_axes(distinct_df)

    @F.arrow_udf("int")
    def assign_slab(vectors: pa.Array) -> pa.Array:
        projection = _normalize_vectors(as_matrix(vectors, len(axes))) @ axes[:, 0]
        return pa.array(np.floor(projection / _SLAB_WIDTH).astype(np.int32))

    binned_df = materialize(
        distinct_df.drop("fingerprint", "first_id").withColumn(
            "slab", assign_slab("embedding")
        )
    )
    return (
        _build_tile_pairs(
            binned_df, ceil(_compute_search_radius(threshold) / _SLAB_WIDTH), tile_rows
        )
        .groupBy("label", "low_tile", "high_tile")
        .applyInArrow(
            lambda tiles: _compare_tiles(tiles, axes, threshold),
            "node long, n_links long, root long",
        )
    )


def _build_tile_pairs(
    binned_df: DataFrame, slab_radius: int, tile_rows: int
) -> DataFrame:
    """Replicate each vector for every same-label tile within ``slab_radius`` slabs of its own slab.

    A slab is a fixed-width bin along the first principal axis. Tiles are derived from the row
    counts per slab, and a label has at most a few hundred slabs. Positions within a slab are
    assigned by hash, so a skewed slab is split across several tiles.
    """
    label_window = Window.partitionBy("label").orderBy("slab")
    radius_window = label_window.rangeBetween(-slab_radius, slab_radius)
    slabs_df = (
        binned_df.groupBy("label", "slab")
        .count()
        .withColumn("start", F.sum("count").over(label_window) - F.col("count"))
        .withColumn("first", F.min("start").over(radius_window))
        .withColumn("last", F.max(F.expr("start + count - 1")).over(radius_window))
    )
    replicated_df = binned_df.join(materialize(slabs_df), ["label", "slab"]).selectExpr(
        *binned_df.columns,
        f"(start + pmod(xxhash64(node), count)) DIV {tile_rows} AS tile",
        f"explode(sequence(first DIV {tile_rows}, last DIV {tile_rows})) AS other",
    )
    return replicated_df.selectExpr(
        "* EXCEPT (slab, other)",
        "least(tile, other) AS low_tile",
        "greatest(tile, other) AS high_tile",
    )


def _compare_tiles(table: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Compare the low tile with the high tile in row chunks. The two may be the same tile."""
    vectors = as_matrix(table["embedding"], len(axes))
    order = np.lexsort(
        (_normalize_vectors(vectors) @ axes[:, 0], table["tile"].to_numpy())
    )
    nodes, copies, tiles = (
        table[name].to_numpy()[order] for name in ("node", "copies", "tile")
    )
    combined_tile = Tile.of(vectors[order], axes)
    low, high = (
        np.flatnonzero(tiles == table[n][0].as_py()) for n in ("low_tile", "high_tile")
    )

    projection = combined_tile.rotated[:, 0]
    radius = _compute_search_radius(threshold)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(low), _ROWS_PER_CHUNK):
        rows = low[start : start + _ROWS_PER_CHUNK]
        in_range = (projection >= projection[rows[0]] - radius) & (
            projection <= projection[rows[-1]] + radius
        )
        left, right = combined_tile.links(
            rows, high[in_range[high] & (high > rows[0])], threshold
        )
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = merge_roots(roots, left, right)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _summarise_components(
    distinct_df: DataFrame, comparisons_df: DataFrame
) -> DataFrame:
    """Return ``(fingerprint, n_links, component_id)`` for each distinct vector."""
    link_counts_df = comparisons_df.groupBy("node").agg(
        F.sum("n_links").alias("n_links")
    )
    nodes_df = materialize(
        distinct_df.join(link_counts_df, "node", "left")
        .join(
            connected_components(comparisons_df.select("node", "root")), "node", "left"
        )
        .selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    component_ids_df = materialize(
        nodes_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return nodes_df.join(component_ids_df, "component").select(
        "fingerprint", "n_links", "component_id"
    )
