"""Versioned output tables that are replaced atomically and never overwritten in place.

A stored table is a directory of numbered Parquet versions: ``v00000001``, ``v00000002``, ...
Readers see the latest committed full version plus any later upserts. A job that fails mid-write
therefore leaves the previous snapshot readable. Each table supports one writer at a time.

A store expires the superseded versions that it wrote itself, so a running stream uses bounded
storage. It never deletes the few versions left by each earlier run.
"""

import logging
import re
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.literals import quote
from tablewright.session import run_concurrently
from tablewright.sources import files, scratch

_log = logging.getLogger(__name__)

# A version holds the full table, one upsert delta, or all deltas since the last full version.
_WHOLE = ""
_CHANGES = "-changes"
_ALL_CHANGES = "-all-changes"
_VERSION_PATTERN = re.compile(f"v([0-9]{{8}})({_WHOLE}|{_CHANGES}|{_ALL_CHANGES})")
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_STREAM_METADATA_DIR = "_spark_metadata"

# Metadata entry on an upserted table's key column, listing the columns that determine the latest row.
_LATEST_BY = "latest_by"
_MAX_PARTS = 16

# Number of snapshots retained per table for readers that started before the latest write.
_RETAINED_SNAPSHOTS = 3

Reports = Mapping[str, Callable[[], DataFrame]]


class Store:
    """Versioned tables in an output directory, by default a temporary one deleted on exit."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder) if folder else scratch.temporary_folder(spark, "output")
        )
        self._written = defaultdict(set)
        self._states = defaultdict(partial(deque, maxlen=_RETAINED_SNAPSHOTS))

    def location(self, name: str) -> str:
        """Return the directory of the named table."""
        return files.join_path(self.folder, name)

    def section(self, name: str) -> "Store":
        """Return a store rooted at the named subdirectory."""
        return Store(self.spark, self.location(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table."""
        return self.spark.read.schema(df.schema).parquet(self._write(name, df, _WHOLE))

    def replace_all(self, reports: Reports) -> dict[str, DataFrame]:
        """Build and store independent tables concurrently."""

        def write_report(name: str) -> DataFrame:
            return self.replace(name, reports[name]())

        return run_concurrently(
            self.spark, {name: partial(write_report, name) for name in reports}
        )

    def upsert(
        self, name: str, changes: DataFrame, key: str, order: Sequence[str]
    ) -> None:
        """Insert new keys and update rows for which ``changes`` has greater ``order`` values.

        Upserts are idempotent, and late, older rows never overwrite newer ones. Each upsert writes
        only its own rows as a delta. The table is rewritten once the deltas are as large as the
        full version; until then, they are compacted into one delta when there are too many.
        """
        parts = self.parts(name)
        sizes = [files.size_in_bytes(self.spark, part) for part in parts]
        if not parts or sum(sizes[:-1]) >= sizes[-1]:
            version_type, n_compacted = _WHOLE, len(parts)
        elif len(parts) >= _MAX_PARTS:
            version_type = _ALL_CHANGES
            n_compacted = len(parts) - 1
        else:
            version_type, n_compacted = _CHANGES, 0
        if n_compacted:
            changes = self.spark.read.parquet(*parts[:n_compacted]).unionByName(changes)
        latest = _latest_per_key(changes, key, order).withMetadata(
            key, {_LATEST_BY: list(order)}
        )
        self._write(name, latest, version_type, builds_on=parts[n_compacted:])

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table written by replace, upsert or a streaming append."""
        if files.exists(
            self.spark, files.join_path(self.location(name), _STREAM_METADATA_DIR)
        ):
            return self.spark.read.parquet(self.location(name))
        parts = self.parts(name)
        if not parts:
            raise FileNotFoundError(f"no complete table at {self.location(name)}")
        df = self.spark.read.parquet(*parts)
        for field in df.schema:
            if order := field.metadata.get(_LATEST_BY):
                df = df.withMetadata(field.name, {})
                return _latest_per_key(df, field.name, order) if len(parts) > 1 else df
        return df

    def read_or_create(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and storing it first if it does not exist."""
        return self.read(name) if self.parts(name) else self.replace(name, build())

    def parts(self, name: str) -> list[str]:
        """List the current snapshot's directories, newest first: deltas, then the full version."""
        parts = []
        accepted_types = (_WHOLE, _CHANGES, _ALL_CHANGES)
        for version in reversed(self._versions(name)):
            version_dir = files.join_path(self.location(name), version[0])
            version_type = version[2]
            if version_type in accepted_types and files.exists(
                self.spark, files.join_path(version_dir, "_SUCCESS")
            ):
                parts.append(version_dir)
                if version_type == _WHOLE:
                    break
                if version_type == _ALL_CHANGES:
                    accepted_types = (_WHOLE,)
        return parts

    def next_version(self, name: str) -> str:
        """Return the next unused version path under ``name``; also used for non-table outputs."""
        version_number = 1 + max(
            (int(version[1]) for version in self._versions(name)), default=0
        )
        return files.join_path(self.location(name), f"v{version_number:08d}")

    def _versions(self, name: str) -> list[re.Match]:
        names = files.list_names(self.spark, self.location(name))
        return [match for match in map(_VERSION_PATTERN.fullmatch, names) if match]

    def _write(
        self, name: str, df: DataFrame, version_type: str, builds_on: Sequence[str] = ()
    ) -> str:
        version_dir = self.next_version(name) + version_type
        output_df = df.coalesce(1) if df.isLocal() else df
        output_df.write.mode("errorifexists").option(
            _SUCCESS_MARKER_KEY, "true"
        ).parquet(version_dir)
        _log.info("stored %s", version_dir)

        self._written[name].add(version_dir)
        self._states[name].append({version_dir, *builds_on})
        for expired_dir in self._written[name].difference(*self._states[name]):
            files.delete_folder(self.spark, expired_dir)
            self._written[name].remove(expired_dir)
        return version_dir


def _latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``, using map-side aggregation to limit key skew."""
    latest = F.max_by(F.struct("*"), F.struct(*map(quote, order))).alias("_latest")
    return df.groupBy(quote(key)).agg(latest).select("_latest.*")
