"""Append-only, versioned job output with atomic commits, which makes jobs safe to rerun.

Each run writes its tables to ``<root>/<table>/version=N`` and then creates a commit marker. Readers use only
committed versions, so they never see a partial run. Nothing is overwritten or deleted: an interrupted run leaves an
uncommitted version that readers ignore, and the last committed version remains current.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsegrid.session import CODEGEN_SETTINGS, scoped_settings
from pulsegrid.sources.filesystem import Folder
from pulsegrid.sources.tables import scan

MAX_ROWS_PER_FILE = 4_000_000

_COMMIT_MARKER_DIR = "_versions"

# File creation has a high fixed overhead, so even a small write should use all cores.
PARTITIONED_WRITE_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}

# Skip the checksum sidecar files Hadoop writes on mounted file systems; Parquet pages have their own checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def cluster_by_keys(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Rebalance by key and sort within partitions before writing. Skewed keys are split across tasks as needed."""
    return df.hint("rebalance", *keys).sortWithinPartitions(*keys, *sort_columns)


def spatial_order() -> list[Column]:
    """Return sort keys (latitude band, longitude) that let box queries skip most Parquet pages using statistics."""
    return [F.floor(F.col("latitude") * 4), F.col("longitude")]


class Dataset:
    """Related tables under one root that are committed together. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def history(self) -> Iterator[tuple[int, str]]:
        """Yield the number and label of each committed version, newest first. Markers are read lazily."""
        for version in range(self._last_started(), 0, -1):
            if self.folder.exists(f"{_COMMIT_MARKER_DIR}/{version}.committed"):
                yield version, self.folder.read(
                    f"{_COMMIT_MARKER_DIR}/{version}.started"
                )

    def exists(self) -> bool:
        return any(self.history())

    def latest(self) -> int:
        for version, _ in self.history():
            return version
        raise FileNotFoundError(f"No complete version under {self.folder.uri}.")

    @contextmanager
    def new_version(self, label: str = "run") -> Iterator[int]:
        """Reserve the next version number and commit it if the block exits without an error."""
        base_commit = next(self.history(), None)
        version = self._last_started() + 1
        self.folder.create(f"{_COMMIT_MARKER_DIR}/{version}.started", label)
        yield version
        if next(self.history(), None) != base_commit:
            raise RuntimeError(
                f"Another job changed {self.folder.uri} meanwhile; run this one again."
            )
        self.folder.create(f"{_COMMIT_MARKER_DIR}/{version}.committed")

    def path(self, table: str, version: int) -> str:
        return f"{self.folder.uri}/{table}/version={version}"

    def write(
        self,
        table: str,
        version: int,
        df: DataFrame,
        partition_keys: Sequence[str] = (),
        hidden_keys: Sequence[str] = (),
    ) -> None:
        """Write one table of a version, optionally Hive-partitioned. ``hidden_keys`` are omitted from the read schema."""
        writer = df.write.options(
            maxRecordsPerFile=MAX_ROWS_PER_FILE, **_NO_CHECKSUM_FILES
        ).partitionBy(*partition_keys)
        with scoped_settings(
            df.sparkSession,
            PARTITIONED_WRITE_SETTINGS if partition_keys else CODEGEN_SETTINGS,
        ):
            writer.parquet(self.path(table, version))
        self.declare(table, version, df.drop(*hidden_keys).schema)

    def save(self, label: str = "run", **tables: DataFrame) -> Dataset:
        """Write the given tables unpartitioned and commit them as a new version."""
        with self.new_version(label) as version:
            for name, df in tables.items():
                self.write(name, version, df)
        return self

    def declare(self, table: str, version: int, schema: StructType) -> None:
        """Save a table's schema to preserve partition key types and keep empty tables readable."""
        self.folder.create(_schema_file(table, version), schema.json())

    def has(self, table: str) -> bool:
        """Return whether the latest version contains the table."""
        return self.folder.exists(_schema_file(table, self.latest()))

    def schema(self, table: str, version: int) -> StructType:
        return StructType.fromJson(
            json.loads(self.folder.read(_schema_file(table, version)))
        )

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """Read a table as written by the given version, defaulting to the latest."""
        version = version or self.latest()
        return scan(self.spark, self.schema(table, version), self.path(table, version))

    def read_history(self, table: str) -> DataFrame:
        """Read the union of all committed versions of an unpartitioned table, such as a quarantine table."""
        markers = set(self.folder.names(_COMMIT_MARKER_DIR))
        written_versions = (
            name.removeprefix("version=") for name in self.folder.names(table)
        )
        versions = sorted(
            (
                int(version)
                for version in written_versions
                if f"{version}.committed" in markers
            ),
            reverse=True,
        )
        if not versions:
            raise FileNotFoundError(f"No table {table!r} under {self.folder.uri}.")
        paths = (self.path(table, version) for version in versions)
        return scan(self.spark, self.schema(table, versions[0]), *paths)

    def _last_started(self) -> int:
        """Find the last started version by exponential search, which relies on version numbers being contiguous."""

        def is_unused(version: int) -> bool:
            return not self.folder.exists(f"{_COMMIT_MARKER_DIR}/{version}.started")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )


def _schema_file(table: str, version: int) -> str:
    return f"{table}/version={version}/_schema.json"
