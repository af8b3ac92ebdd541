"""Means and cross-products of a set of columns, computed in one pass.

Correlations, linear fits and their errors can all be derived from these moments. Their size depends
only on the number of columns, and they are mergeable, so they can be combined on the map side,
per group and across streaming batches.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.literals import array, number, quote
from tablewright.functions.numeric import all_finite, as_double, double_array
from tablewright.functions.statistics import build_agg_columns

# Use one SQL aggregate per pair up to this many columns, and a matrix product per batch above it.
_MAX_SQL_COLUMNS = 8

_SCHEMA = """n bigint, mean array<double>, scatter array<double>,
    low array<double>, high array<double>"""


@dataclass(frozen=True)
class Moments:
    """Row count, means, ranges and ``scatter``, the summed products of deviations from the mean."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        """Return the moments of an empty dataset with ``width`` columns."""
        infinite = np.full(width, np.inf)
        return cls(0, np.zeros(width), np.zeros((width, width)), infinite, -infinite)

    @classmethod
    def of_matrix(cls, rows: np.ndarray) -> "Moments":
        """Compute the moments of a matrix, skipping rows with non-finite values."""
        rows = rows[np.isfinite(rows).all(axis=1)]
        if not len(rows):
            return cls.empty(rows.shape[1])
        mean = rows.mean(axis=0)
        deviations = rows - mean
        return cls(
            len(rows),
            mean,
            deviations.T @ deviations,
            rows.min(axis=0),
            rows.max(axis=0),
        )

    @classmethod
    def from_row(cls, row: Mapping) -> "Moments":
        """Unpack a ``moments_per_group`` row, which stores the scatter matrix's upper triangle."""
        width = len(row["mean"])
        if not row["n"]:
            return cls.empty(width)
        scatter = np.zeros((width, width))
        upper_indices = np.triu_indices(width)
        scatter[upper_indices] = scatter.T[upper_indices] = row["scatter"]
        mean, low, high = (np.array(row[name]) for name in ("mean", "low", "high"))
        return cls(row["n"], mean, scatter, low, high)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the columns with at least two distinct values."""
        return self.low < self.high

    def merge(self, other: "Moments") -> "Moments":
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def moments_per_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments per group over the rows in which all ``columns`` are finite.

    Intended for a few columns; also supports streaming. Returns the ``by`` columns followed by the
    fields of ``Moments``, so their names must not collide. Read the rows with ``Moments.from_row``.
    """
    values = [as_double(column) for column in columns]
    pairs = combinations_with_replacement(values, 2)
    agg_exprs = {
        "n": "count(*)",
        "mean": array(f"avg({value})" for value in values),
        "scatter": array(f"count(*) * covar_pop({a}, {b})" for a, b in pairs),
        "low": array(f"min({value})" for value in values),
        "high": array(f"max({value})" for value in values),
    }
    return (
        df.where(all_finite(columns))
        .groupBy(*map(quote, by))
        .agg(*build_agg_columns(agg_exprs))
    )


def pooled_moments(
    group_moments: DataFrame, weight: str, near: Sequence[float]
) -> Moments:
    """Merge the rows of ``moments_per_group``, weighting each group's mean by ``weight``.

    Weighting by ``n`` gives the moments of all rows. Means are centred on ``near``, any point
    within the data's range, to avoid losing precision to a large common offset.
    """
    deltas = [f"(mean[{i}] - {number(value)})" for i, value in enumerate(near)]
    pairs = enumerate(combinations_with_replacement(deltas, 2))
    agg_exprs = {
        "n": f"sum({weight})",
        "mean": array(f"sum({weight} * {delta}) / sum({weight})" for delta in deltas),
        "scatter": array(
            f"sum(scatter[{k}] + {weight} * {a} * {b})" for k, (a, b) in pairs
        ),
        "low": array(f"min(low[{i}])" for i in range(len(near))),
        "high": array(f"max(high[{i}])" for i in range(len(near))),
    }
    shifted = Moments.from_row(group_moments.agg(*build_agg_columns(agg_exprs)).first())
    correction = shifted.n * np.outer(shifted.mean, shifted.mean)
    return replace(
        shifted, mean=shifted.mean + near, scatter=shifted.scatter - correction
    )


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments for any number of ``columns``, over the rows in which all are finite."""
    width = len(columns)
    if width <= _MAX_SQL_COLUMNS:
        return Moments.from_row(moments_per_group(df, columns).first())

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        flat_arrays = (
            batch.column(0).flatten().to_numpy(zero_copy_only=False)
            for batch in batches
        )
        yield _to_record_batch(
            _merge_moments(
                (Moments.of_matrix(v.reshape(-1, width)) for v in flat_arrays), width
            )
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(_merge_moments(_from_record_batches(batches), width))

    # Each input partition yields one matrix. An intermediate stage merges them, so the number
    # collected to the driver depends on cluster size rather than table size.
    num_merge_tasks = math.isqrt(df.sparkSession.sparkContext.defaultParallelism)
    partials = df.selectExpr(f"{double_array(columns)} AS values").mapInArrow(
        aggregate_partition, _SCHEMA
    )
    merged = partials.repartition(num_merge_tasks).mapInArrow(merge_partials, _SCHEMA)
    return _merge_moments(_from_record_batches(merged.toArrow().to_batches()), width)


def _merge_moments(partials: Iterable[Moments], width: int) -> Moments:
    return reduce(Moments.merge, partials, Moments.empty(width))


def _to_record_batch(moments: Moments) -> pa.RecordBatch:
    fields = vars(moments) | {
        "scatter": moments.scatter[np.triu_indices_from(moments.scatter)]
    }
    return pa.record_batch({name: [value] for name, value in fields.items()})


def _from_record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for batch in batches:
        yield from map(Moments.from_row, batch.to_pandas().to_dict("records"))
