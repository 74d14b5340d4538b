"""A Spark data source that queries hosted Parquet files in place over HTTPS or any S3 endpoint.

No directory listing is needed: each file's URL is the base URL plus the ``dir`` of its index entry. Each file, or
split of a large file, is one input partition. Its task fetches the footer, prunes row groups using the pushed
filters, and fetches only the column chunks in the scan's schema from the remaining row groups.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid.functions.grid import TILE_KEYS
from pulsegrid.sources import schemas
from pulsegrid.sources.parquet_files import write_partitions
from pulsegrid.sources.remote import Remote
from pulsegrid.sources.row_groups import (
    ROWS_PER_TASK,
    RangedParquet,
    RowGroupScan,
    Zone,
    build_zone_maps,
)
from pulsegrid.sources.tables import MAX_PATHS_PER_READ
from pulsegrid.sources.tree import with_partition_keys, with_tile_extent
from pulsegrid.staging import with_optimization_barrier, materialize_as_parquet

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

_INDEX_SCHEMA = "dir string, lon smallint, lat smallint, year smallint, n_points long, size_bytes long"


@dataclass(frozen=True)
class HostedTree:
    """Hosted files partitioned by 5-degree tile and year. Can be used in place of a store for reads."""

    remote: Remote
    entries: DataFrame
    schema: StructType
    condition: Column | None = None

    keys = list(TILE_KEYS)

    @classmethod
    def of(
        cls, host: str | Remote, index_df: DataFrame, schema: str = schemas.SHOTS
    ) -> HostedTree:
        """Build from an index of ``dir``, tile keys and ``n_points``. Optional ``size_bytes`` saves a request per file."""
        remote = (
            host if isinstance(host, Remote) else Remote.of(index_df.sparkSession, host)
        )
        valid_df = (
            index_df.where("status = 'ok'")
            if "status" in index_df.columns
            else index_df
        )
        size = F.col("size_bytes") if "size_bytes" in index_df.columns else F.lit(None)
        keys = (F.col(key).cast("smallint") for key in TILE_KEYS)
        entries_df = valid_df.select(
            "dir", *keys, "n_points", size.cast("long").alias("size_bytes")
        )
        return cls(
            remote, entries_df.dropDuplicates(["dir"]), with_partition_keys(schema)
        )

    @classmethod
    def open(
        cls, spark: SparkSession, host: str | Remote, schema: str = schemas.SHOTS
    ) -> HostedTree:
        """Open a hosted tree using the tile index published alongside its data files."""
        remote = host if isinstance(host, Remote) else Remote.of(spark, host)
        return cls.of(
            remote, fetch_table(spark, remote, "index", _INDEX_SCHEMA), schema
        )

    def index(self) -> DataFrame:
        return with_tile_extent(self.entries)

    def narrowed(
        self, columns: Iterable[str], condition: Column | None = None
    ) -> HostedTree:
        """Return a copy that prunes reads to ``columns`` plus the tile keys and pushes down ``condition``."""
        required_columns = {*columns, *TILE_KEYS}
        return replace(
            self,
            schema=StructType(
                [field for field in self.schema if field.name in required_columns]
            ),
            condition=condition,
        )

    def read(self, entries_df: DataFrame | None = None) -> DataFrame:
        """Read the files for the given index entries (all by default), including their partition keys."""
        files_df = self.entries if entries_df is None else entries_df
        return scan_hosted(
            self.remote, files_df, self.schema, self.condition, self.keys
        )

    def read_partitions(self, partitions_df: DataFrame) -> DataFrame:
        return self.read(self.entries.join(partitions_df, self.keys, "left_semi"))


def publish_table(df: DataFrame, root_uri: str, name: str) -> None:
    """Write a metadata table as a single file at a well-known path, so clients can find it without a listing."""
    write_partitions(df.repartition(1), F.lit(f"_host/{name}"), df.columns, root_uri)


def fetch_table(
    spark: SparkSession, remote: Remote, name: str, schema: str
) -> DataFrame:
    """Fetch a published metadata table on the executors and materialize it as Parquet."""
    file_df = spark.range(1, numPartitions=1).select(
        F.lit(f"_host/{name}/part-00000.parquet").alias("dir")
    )
    return materialize_as_parquet(
        RowGroupScan(
            build_zone_maps(file_df, remote), remote, StructType.fromDDL(schema)
        ).read()
    )


def scan_hosted(
    remote: Remote,
    files: DataFrame,
    schema: StructType,
    condition: Column | None = None,
    partition_keys: Sequence[str] = (),
) -> DataFrame:
    """Lazily scan hosted files for rows matching ``condition``.

    ``files`` must provide ``dir``, ``n_points``, ``size_bytes`` and each file's values for ``partition_keys``.
    Enables filter pushdown for Python data sources unless the session already configures it. Only ``condition`` is
    pushed down, never filters added later: Spark 4.1 keeps one set of pushed filters per loaded source and would
    apply it to every query on the result.

    If there are too many files to plan partitions on the driver, falls back to a row group scan without pushdown.
    """
    spark = files.sparkSession
    if spark.conf.get(PUSHDOWN_SETTING, None) is None:
        spark.conf.set(PUSHDOWN_SETTING, "true")
    files = files.select("dir", "size_bytes", "n_points", *partition_keys)
    entries = files.limit(MAX_PATHS_PER_READ + 1).collect()
    if len(entries) > MAX_PATHS_PER_READ:
        df = RowGroupScan(
            build_zone_maps(files.distinct(), remote), remote, schema, partition_keys
        ).read()
    else:
        file_specs = [
            [*entry[:3], dict(zip(partition_keys, entry[3:]))]
            for entry in dict.fromkeys(entries)
        ]
        df = (
            spark.read.format(_register_data_source(spark, remote))
            .schema(schema)
            .option("files", json.dumps(file_specs))
            .load()
        )
    return with_optimization_barrier(df if condition is None else df.where(condition))


def _register_data_source(spark: SparkSession, remote: Remote) -> str:
    """Register a data source for one host. Credentials are captured in the closure, keeping them out of plans and options."""
    reader_class = (
        _FilterPushdownReader
        if spark.conf.get(PUSHDOWN_SETTING) == "true"
        else _HostedReader
    )
    format_name = f"hosted_parquet_{hashlib.sha256(cloudpickle.dumps((remote, reader_class))).hexdigest()[:12]}"

    class HostedParquet(api.DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def reader(self, schema: StructType) -> api.DataSourceReader:
            return reader_class(remote, json.loads(self.options["files"]), schema)

    spark.dataSource.register(HostedParquet)
    return format_name


@dataclass
class _RowGroupPartition(api.InputPartition):
    """An input partition covering every ``step``-th row group of a file, starting at index ``first``."""

    name: str
    size: int | None
    constants: dict[str, Any]
    first: int
    step: int


class _HostedReader(api.DataSourceReader):
    def __init__(self, remote: Remote, files: list[list], schema: StructType):
        self._remote = remote
        self._files = files
        self._schema = to_arrow_schema(schema)
        self._ranges: dict[str, tuple[float, float]] = {}

    def partitions(self) -> list[_RowGroupPartition]:
        splits = []
        for name, size, n_rows, partition_values in self._files:
            if all(
                self._may_match(key, Zone(value, value))
                for key, value in partition_values.items()
                if value is not None
            ):
                n_splits = max(1, math.ceil((n_rows or 0) / ROWS_PER_TASK))
                splits += [
                    _RowGroupPartition(name, size, partition_values, offset, n_splits)
                    for offset in range(n_splits)
                ]
        return splits

    def read(self, partition: _RowGroupPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        parquet_file = RangedParquet(self._remote, partition.name, partition.size)
        data_filter_columns = self._ranges.keys() - partition.constants.keys()
        for row_group in parquet_file.groups[partition.first :: partition.step]:
            if all(
                self._may_match(column, parquet_file.zone(row_group, column))
                for column in data_filter_columns
            ):
                yield from parquet_file.read(
                    row_group, self._schema, partition.constants
                )

    def _may_match(self, column: str, zone: Zone | None) -> bool:
        """Return whether a zone may contain values in the column's filter range.

        Spark orders NaN above all numbers, so a range with no upper bound matches any zone that may contain NaN.
        """
        if zone is None or column not in self._ranges:
            return True
        low, high = self._ranges[column]
        return (
            zone.low <= high
            and low <= zone.high
            or zone.may_hide_nan
            and high == math.inf
        )


class _FilterPushdownReader(_HostedReader):
    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Narrow each numeric column's range. Ranges only prune row groups, so Spark still applies every filter."""
        for predicate in filters:
            if bounds := _bounds(predicate):
                column = ".".join(predicate.attribute)
                low, high = self._ranges.get(column, bounds)
                self._ranges[column] = max(low, bounds[0]), min(high, bounds[1])
        return filters


def _bounds(predicate: api.Filter) -> tuple[float, float] | None:
    """Return inclusive bounds on the values matching a numeric predicate, or None for other predicates."""
    values = (
        predicate.value
        if isinstance(predicate, api.In)
        else [getattr(predicate, "value", None)]
    )
    if not values or not all(
        type(value) in (int, float) and math.isfinite(value) for value in values
    ):
        return None
    lower_bound_types = (api.GreaterThan, api.GreaterThanOrEqual)
    upper_bound_types = (api.LessThan, api.LessThanOrEqual)
    return (
        -math.inf if isinstance(predicate, upper_bound_types) else min(values),
        math.inf if isinstance(predicate, lower_bound_types) else max(values),
    )
