"""Partitioned Parquet tables with an index of their partition directories.

The index maps each partition to the versions that hold its rows. Queries prune the index and list only the
matching directories. The cost of an update is proportional to the change: it appends new rows, marks replaced rows
in deletion vectors, and adds the changed entries to the index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pulsegrid.fields import PUBLISHED_FIELDS, Fields
from pulsegrid.functions.geometry import Box, extent, in_box
from pulsegrid.functions.grid import is_valid_position
from pulsegrid.functions.measures import masked
from pulsegrid.functions.names import partition_path
from pulsegrid.functions.time import shot_time
from pulsegrid.layout import YEARLY_TILES, Layout
from pulsegrid.operators.filters import Columns, resolve_columns, union_selections
from pulsegrid.operators.sparse_join import sparse_join
from pulsegrid.operators.tiles import (
    build_tile_index,
    points_in_tiles,
    aggregate_tile_index,
)
from pulsegrid.session import scoped_settings
from pulsegrid.sources.dataset import (
    PARTITIONED_WRITE_SETTINGS,
    Dataset,
    cluster_by_keys,
    spatial_order,
)
from pulsegrid.sources.deletions import (
    ROW_ADDRESS_COLUMNS,
    build_deletion_vectors,
    with_row_addresses,
    apply_deletion_vectors,
)
from pulsegrid.sources.hosted import HostedTree
from pulsegrid.sources.index_log import IndexLog
from pulsegrid.sources.parquet_files import write_and_read_back
from pulsegrid.sources.tables import MAX_PATHS_PER_READ, scan
from pulsegrid.sources.tree import TileTree
from pulsegrid.staging import collect_bounded, materialize, materialize_with_metrics

SideTable = DataFrame | Callable[[DataFrame], DataFrame]

# Lookup values are grouped into at most this many ranges, which are checked against each directory's span.
SEARCH_RANGES = 64

_FOLDER_KEY_COLUMNS = ["version", "dir"]


class IndexedTable:
    """A table stored in ``<root>/data/version=N/<key>=<value>/...`` and indexed in ``<root>/index/version=N``.

    Write methods accept side tables, such as a quarantine or a report, as keyword arguments and commit them
    together with the data. A side table may also be a function that is applied to the written rows.

    Each index entry records its directory's ``span``: the minimum of one column and the maximum of another. By
    default this is its shot number range.
    """

    _summed: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        sort_order: Sequence[Column | str] = (),
        span: tuple[str, str] = ("shotnumber", "shotnumber"),
    ):
        self.dataset = Dataset(spark, root)
        self.keys = list(keys)
        self.log = IndexLog(
            self.dataset,
            [*_FOLDER_KEY_COLUMNS, "vectors"],
            defaults=_deletion_defaults(),
        )
        self._order, self._span = sort_order, span

    def exists(self) -> bool:
        return self.dataset.exists()

    def index(self) -> DataFrame:
        """Return one entry per active directory, with its partition keys, ``version``, ``dir`` and statistics.

        ``n_deleted`` counts its deleted rows, and ``vectors`` is the version holding their deletion vectors (0 if
        none). Counts and sums exclude deleted rows. Spans and bounds still include them until compaction.
        """
        return self.log.read()

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the rows of the given index entries (default: all). Directories without deletes use a plain scan."""
        return self._read_addressed(self.index() if entries is None else entries).drop(
            *ROW_ADDRESS_COLUMNS
        )

    def read_partitions(self, partitions: DataFrame) -> DataFrame:
        """Read the rows whose partition keys appear in ``partitions``. Missing partitions return no rows."""
        return self.read(self._entries_of(partitions))

    def overlapping(self, df: DataFrame) -> DataFrame:
        """Return the materialized index entries whose span overlaps that of ``df`` in the same partition."""
        spans = df.groupBy(*self.keys).agg(*self._span_bounds("new"))
        overlaps = (
            self.index()
            .join(spans, self.keys)
            .where("span_start <= new_end AND span_end >= new_start")
        )
        return materialize(overlaps.drop("new_start", "new_end"))

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose span column matches ``lookup_df``, with the row addresses that ``amend`` requires.

        Directories are pruned by the ranges of the lookup values, and those ranges are pushed down to the scan.
        """
        (column,) = set(self._span)
        ranges = _ranges(lookup_df, column)
        index_filter = " OR ".join(
            [
                "false",
                *(
                    f"span_start <= {upper} AND span_end >= {lower}"
                    for lower, upper in ranges
                ),
            ]
        )
        row_filter = " OR ".join(
            [
                "false",
                *(f"{column} BETWEEN {lower} AND {upper}" for lower, upper in ranges),
            ]
        )
        candidates = self._read_addressed(self.index().where(index_filter)).where(
            row_filter
        )
        return sparse_join(candidates, lookup_df.select(column), [column], "left_semi")

    def publish(
        self, df: DataFrame, label: str = "publish", **side_tables: SideTable
    ) -> None:
        """Overwrite the table with ``df``."""
        with self.dataset.new_version(label) as version:
            self.log.checkpoint(version, self._write(version, df, side_tables))

    def append(
        self, df: DataFrame, label: str = "append", **side_tables: SideTable
    ) -> None:
        self._exchange(None, df, label, side_tables)

    def replace(
        self,
        partitions: DataFrame,
        df: DataFrame,
        label: str = "replace",
        **side_tables: SideTable,
    ) -> None:
        """Overwrite the given partitions with ``df``. Any of them that receives no rows is dropped."""
        self._exchange(
            self._entries_of(partitions) if self.exists() else None,
            df,
            label,
            side_tables,
        )

    def absorb(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str = "absorb",
    ) -> None:
        """Rewrite the directories that overlap ``df`` by applying ``merge_fn`` to the union of their rows and ``df``.

        No other directory is read or written, even within the same partitions.
        """
        entries = self.overlapping(df) if self.exists() else None
        self._exchange(
            entries,
            merge_fn(df if entries is None else df.unionByName(self.read(entries))),
            label,
            {},
        )

    def amend(
        self,
        deletes: DataFrame,
        inserts: DataFrame | None,
        label: str = "amend",
        **side_tables: SideTable,
    ) -> None:
        """Delete rows returned by ``find`` and append new rows in a single version, without rewriting any file.

        Columns missing from the new rows are null. A directory with no remaining rows is dropped from the table.
        """
        if not self.log.has_chain():
            self.reindex()
        dataset = self.dataset
        totals = self._totals(deletes)
        dir_keys = {"version": _stored_version(), "dir": partition_path(self.keys)}
        deletes = deletes.withColumns(dir_keys)
        empty_df = self._scan([]).drop(*ROW_ADDRESS_COLUMNS)
        deleted_totals = deletes.groupBy(*_FOLDER_KEY_COLUMNS).agg(
            *(total.alias(f"lost_{name}") for name, total in totals.items())
        )
        old_entries, metrics = materialize_with_metrics(
            self.index().join(deleted_totals, _FOLDER_KEY_COLUMNS),
            vectors=F.collect_set("vectors"),
        )

        with dataset.new_version(label) as version:
            remaining_totals = {
                name: F.col(name) - F.col(f"lost_{name}") for name in totals
            }
            deletion_columns = {
                "n_deleted": F.expr("n_deleted + lost_n_points"),
                "vectors": F.lit(version),
            }
            updated_entries = old_entries.withColumns(
                remaining_totals | deletion_columns
            ).where("n_points > 0")
            vectors = build_deletion_vectors(
                deletes,
                self._vectors(old_entries, metrics["vectors"]),
                *_FOLDER_KEY_COLUMNS,
            )
            dataset.write(
                "deletions", version, vectors.withColumn("vectors", F.lit(version))
            )
            new_entries = self._write(
                version,
                empty_df if inserts is None else union_selections(empty_df, inserts),
                side_tables,
            )
            self.log.change(
                version,
                new_entries.union(updated_entries.select(*new_entries.columns)),
                old_entries.select(*new_entries.columns),
            )

    def delete(
        self, condition: Column, entries: DataFrame | None = None, label: str = "delete"
    ) -> None:
        """Delete the rows matching ``condition`` from the given index entries (default: all), using ``amend``."""
        deletes = self._read_addressed(
            self.index() if entries is None else entries
        ).where(condition)
        required_columns = [
            name
            for name in deletes.columns
            if name in (*self.keys, *self._summed, *ROW_ADDRESS_COLUMNS)
        ]
        self.amend(materialize(deletes.select(required_columns)), None, label)

    def reindex(self) -> None:
        """Recompute the index entry of every active directory. Reads only the indexed columns and writes no data.

        Spans and bounds shrink to exclude deleted rows. A table whose index has no log chain must be reindexed once
        before an update; updates do this automatically.
        """
        dataset, entries = self.dataset, self.index()
        stats = self._describe(_stored_version(), self._read_addressed(entries))
        new_entries = stats.drop(*_deletion_defaults()).join(
            entries.select(*_FOLDER_KEY_COLUMNS, *_deletion_defaults()),
            _FOLDER_KEY_COLUMNS,
        )
        with dataset.new_version("reindex") as version:
            self.log.checkpoint(version, new_entries.select(*stats.columns))
            dataset.declare("data", version, dataset.schema("data", dataset.latest()))

    def _totals(self, df: DataFrame) -> dict[str, Column]:
        """Return the additive directory statistics, from which the totals of deleted rows can be subtracted."""
        return {"n_points": F.count("*")}

    def _bounds(self) -> list[Column]:
        return []

    def _span_bounds(self, prefix: str) -> list[Column]:
        return [
            F.expr(f"min({self._span[0]}) AS {prefix}_start"),
            F.expr(f"max({self._span[1]}) AS {prefix}_end"),
        ]

    def _entries_of(self, partitions: DataFrame) -> DataFrame:
        requested = partitions.selectExpr(
            *(f"{key} AS wanted_{key}" for key in self.keys)
        )
        return self.index().join(
            requested,
            F.expr(" AND ".join(f"{key} <=> wanted_{key}" for key in self.keys)),
            "semi",
        )

    def _read_addressed(self, entries: DataFrame) -> DataFrame:
        directories = collect_bounded(
            entries.select(*_FOLDER_KEY_COLUMNS, "vectors"),
            MAX_PATHS_PER_READ,
            "folders in one read",
        )
        df = self._scan(directory for directory in directories if not directory.vectors)
        vectors = self._vectors(
            entries, {directory.vectors for directory in directories}
        )
        if vectors is None:
            return df
        return df.union(
            apply_deletion_vectors(
                self._scan(directory for directory in directories if directory.vectors),
                vectors,
            )
        )

    def _scan(self, directories: Iterable[Row]) -> DataFrame:
        dataset = self.dataset
        paths = sorted(
            {
                f"{dataset.path('data', directory.version)}/{directory.dir}"
                for directory in directories
            }
        )
        schema = dataset.schema("data", dataset.latest())
        df = scan(dataset.spark, schema, *paths, base_path=f"{dataset.folder.uri}/data")
        return with_row_addresses(df, depth=len(self.keys) + 2)

    def _vectors(self, entries: DataFrame, versions: Iterable[int]) -> DataFrame | None:
        """Read the current deletion vectors for ``entries`` from ``versions``, or return None if there are none."""
        dataset, versions = self.dataset, sorted(filter(None, versions))
        if not versions:
            return None
        paths = (dataset.path("deletions", version) for version in versions)
        vectors = scan(dataset.spark, dataset.schema("deletions", versions[0]), *paths)
        return vectors.join(entries, [*_FOLDER_KEY_COLUMNS, "vectors"], "left_semi")

    def _exchange(
        self,
        entries: DataFrame | None,
        df: DataFrame,
        label: str,
        side_tables: dict[str, SideTable],
    ) -> None:
        """Remove the given index entries and append ``df`` in a single version."""
        if not self.exists():
            self.publish(df, label, **side_tables)
            return
        if not self.log.has_chain():
            self.reindex()
            entries = (
                None
                if entries is None
                else self.index().join(entries, _FOLDER_KEY_COLUMNS, "left_semi")
            )
        with self.dataset.new_version(label) as version:
            self.log.change(version, self._write(version, df, side_tables), entries)

    def _write(
        self, version: int, df: DataFrame, side_tables: dict[str, SideTable]
    ) -> DataFrame:
        """Write a version's data and side tables, and return the index entries for its directories."""
        dataset = self.dataset
        dataset.write(
            "data", version, cluster_by_keys(df, self.keys, self._order), self.keys
        )
        written_df = dataset.read("data", version)
        for name, table in side_tables.items():
            dataset.write(
                name, version, table(written_df) if callable(table) else table
            )
        return self._describe(version, written_df)

    def _describe(self, version: int | Column, written_df: DataFrame) -> DataFrame:
        totals = (total.alias(name) for name, total in self._totals(written_df).items())
        by_directory = written_df.groupBy(*self.keys, F.lit(version).alias("_version"))
        entries = by_directory.agg(*totals, *self._bounds(), *self._span_bounds("span"))
        dir_keys = {"version": F.col("_version"), "dir": partition_path(self.keys)}
        return entries.withColumns(dir_keys | _deletion_defaults()).drop("_version")


class PointStore(IndexedTable):
    """An indexed table of shots, partitioned according to ``layout`` (default: 5-degree tiles by year).

    The index records each directory's row count, time range and bounding box of valid positions. For encoded shots
    it also records ``rh95_sum``, the sum of the heights that are not missing according to ``fields``.
    """

    _summed = ("rh95",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = YEARLY_TILES,
        fields: Fields = PUBLISHED_FIELDS,
    ):
        super().__init__(spark, root, layout.keys, spatial_order())
        self.layout, self._fields = layout, fields

    def publish_in_one_pass(
        self, df: DataFrame, label: str = "publish", **side_tables: DataFrame
    ) -> None:
        """Like ``publish``, for layouts with too many partitions for the driver to commit and list one by one.

        Each task writes its files to their final location and reads back the columns needed for the index.
        """
        dataset = self.dataset
        data_columns = df.drop(*self.keys).columns
        partition_values = F.str_to_map("folder", F.lit("/"), F.lit("="))
        partition_columns = {
            key: partition_values[key].try_cast(df.schema[key].dataType)
            for key in self.keys
        }
        indexed_columns = [
            name
            for name in data_columns
            if name in ("shotnumber", "delta_time", "longitude", "latitude", "rh95")
        ]
        with dataset.new_version(label) as version, scoped_settings(
            dataset.spark, PARTITIONED_WRITE_SETTINGS
        ):
            clustered_df = cluster_by_keys(df, self.keys, self._order)
            written_df = write_and_read_back(
                clustered_df,
                partition_path(self.keys),
                data_columns,
                dataset.path("data", version),
                indexed_columns,
            )
            self.log.checkpoint(
                version,
                self._describe(version, written_df.withColumns(partition_columns)),
            )
            dataset.declare("data", version, df.schema)
            for name, table in side_tables.items():
                dataset.write(name, version, table)

    def scan_partition(self, **partition_spec: object) -> DataFrame:
        """Read one tile, tile-year or tile-month, e.g. ``scan_partition(tile="002W_07N", year=2020)``."""
        entries = self.index()
        for key, value in partition_spec.items():
            entries = entries.where(F.col(key) == value)
        return self.read(entries)

    def _totals(self, df: DataFrame) -> dict[str, Column]:
        height_sum = F.coalesce(
            F.sum(masked("rh95", self._fields.get("rh95"))), F.lit(0)
        )
        return super()._totals(df) | (
            {"rh95_sum": height_sum} if ("rh95", "smallint") in df.dtypes else {}
        )

    def _bounds(self) -> list[Column]:
        return point_bounds()


# Input to a selection: a store or tree, whose index enables partition pruning, or any DataFrame of shots.
Source = PointStore | TileTree | HostedTree | DataFrame


def read_all(source: Source) -> DataFrame:
    return source if isinstance(source, DataFrame) else source.read()


def narrowed(
    source: Source, box: Box | None, columns: Columns = "all", *extra_columns: str
) -> Source:
    """Push the bounding box filter and projection down to a hosted source. The optimizer handles other sources."""
    if not isinstance(source, HostedTree):
        return source
    required_columns = [
        *resolve_columns(source.schema.names, columns),
        "longitude",
        "latitude",
        *extra_columns,
    ]
    return source.narrowed(required_columns, box and F.expr(in_box(box)))


def read_tiles(source: Source, tiles: DataFrame) -> DataFrame:
    """Read the given tile-years from a tiled source without opening any other partition."""
    return (
        points_in_tiles(source, tiles)
        if isinstance(source, DataFrame)
        else source.read_partitions(tiles)
    )


def tile_index(source: Source) -> DataFrame:
    """Return ``n_points`` for each tile-year of a tiled source."""
    # Materialize first, or the optimizer would push tile filters below the aggregation and evaluate them per point.
    return (
        materialize(build_tile_index(source))
        if isinstance(source, DataFrame)
        else aggregate_tile_index(source.index())
    )


def entry_path(dataset: Dataset) -> Column:
    """Return the full directory path of an index entry, aliased as ``path``."""
    return F.format_string(
        "%s/data/version=%d/%s", F.lit(dataset.folder.uri), "version", "dir"
    ).alias("path")


def point_statistics() -> list[Column]:
    """Return aggregates for a group of shots: row count, time range and bounding box of valid positions."""
    return [F.count("*").alias("n_points"), *point_bounds()]


def point_bounds() -> list[Column]:
    has_position = is_valid_position()
    return [
        shot_time(F.min("delta_time")).alias("start_time"),
        shot_time(F.max("delta_time")).alias("end_time"),
        *extent(
            F.when(has_position, F.col("longitude")),
            F.when(has_position, F.col("latitude")),
        ),
    ]


def _deletion_defaults() -> dict[str, Column]:
    return {"n_deleted": F.lit(0).cast("long"), "vectors": F.lit(0)}


def _stored_version() -> Column:
    """Extract the table version from the file path in a row's address."""
    return F.regexp_extract("_file", "[0-9]+", 0).cast("int")


def _ranges(df: DataFrame, column: str) -> list[Row]:
    """Split ``column`` into ``SEARCH_RANGES`` equal-width buckets and return the min and max of each non-empty one."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        return []
    bucket = F.floor(
        (F.col(column).cast("double") - float(min_value))
        * (SEARCH_RANGES / (max_value - min_value + 1))
    )
    by_bucket = df.dropna(subset=column).groupBy(bucket.alias("step"))
    return by_bucket.agg(F.min(column), F.max(column)).drop("step").collect()
