"""Benchmark candidate partition layouts by writing each one and timing the query workload against it.

One job writes all layouts, and a second runs every probe against every layout. Its tasks list directories, load
files and filter rows, timing each step within the task. A probe's duration is the sum of its steps across all
tasks, which represents single-core time excluding scheduling delay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from time import perf_counter

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.geometry import Box, is_valid_radius
from pulsegrid.functions.grid import TILE_KEYS
from pulsegrid.functions.time import EPOCH_SECONDS
from pulsegrid.operators.filters import filter_half_open
from pulsegrid.operators.layout_costs import (
    PARTITION,
    Layouts,
    assign_partitions,
    layout_ids,
    probe_cells,
)
from pulsegrid.sources.dataset import Dataset, cluster_by_keys
from pulsegrid.sources.filesystem import Location
from pulsegrid.sources.parquet_files import write_partitions
from pulsegrid.staging import materialize, spread

_QUERY_KEY = ["layout_id", "probe_id"]
_COUNT_COLUMNS = ("partitions_read", "rows_read", "rows_kept")
_LISTING_RESULT_TYPE = pa.struct(
    {
        "files": pa.list_(pa.string()),
        "partitions_read": pa.int64(),
        "extract_seconds": pa.float64(),
    }
)
_READ_METRICS_SCHEMA = "layout_id long, probe_id long, rows_read long, rows_kept long, extract_seconds double, refine_seconds double"


def benchmark_layouts(
    points: DataFrame, layouts: Layouts, probes: DataFrame, region: Box, out_dir: str
) -> DataFrame:
    """Write a region in every layout, run all probes against each, and report the median seconds per layout.

    *Extract* lists the partitions selected by the layout's keys and loads all their columns. *Refine* applies the
    exact radius and time range filters to the loaded rows. Per-probe metrics are written to the ``timings`` table.
    """
    dataset = Dataset(points.sparkSession, out_dir)
    probes = probes.where(is_valid_radius("radius_deg"))
    with dataset.new_version("benchmark") as version:
        root = Location.of(dataset.spark, dataset.path("layouts", version))
        _write_layouts(
            filter_half_open(points, region).drop(*TILE_KEYS), layouts, root.uri
        )
        listings = materialize(_list_probe_files(probes, layouts, root))
        step_metrics = (
            _read(listings, probes, root)
            .unionByName(listings.drop("files"), allowMissingColumns=True)
            .fillna(0)
        )
        sums = (
            F.sum(name).alias(name) for name in step_metrics.drop(*_QUERY_KEY).columns
        )
        dataset.write("timings", version, step_metrics.groupBy(*_QUERY_KEY).agg(*sums))

    extract_seconds = F.col("extract_seconds")
    refine_seconds = F.col("refine_seconds")
    layout_metrics = (
        dataset.read("timings")
        .groupBy("layout_id")
        .agg(
            F.count("*").alias("n_probes"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            F.median(extract_seconds).alias("median_extract_seconds"),
            F.median(refine_seconds).alias("median_refine_seconds"),
            F.median(extract_seconds + refine_seconds).alias("median_total_seconds"),
        )
    )
    return (
        layout_ids(dataset.spark, layouts)
        .join(layout_metrics, "layout_id", "left")
        .fillna(0, ["n_probes", *_COUNT_COLUMNS])
    )


def _write_layouts(points: DataFrame, layouts: Layouts, root: str) -> None:
    """Write the points in each layout. Partition paths use cell indexes instead of corners to support any cell size."""
    tile_path, grid_path = (
        F.format_string(pattern, "cell_y", "cell_x")
        for pattern in ("tile=%d_%d", "row=%d/column=%d")
    )
    partition_dir = F.format_string(
        "%d/%s/period=%d",
        "layout_id",
        F.when(F.col("named"), tile_path).otherwise(grid_path),
        "period",
    )
    write_partitions(
        cluster_by_keys(assign_partitions(points, layouts), PARTITION),
        partition_dir,
        points.columns,
        root,
    )


def _list_probe_files(
    probes: DataFrame, layouts: Layouts, location: Location
) -> DataFrame:
    """Run a timed file listing for each layout, probe and grid row.

    Named tiles are accessed directly by path, while grid cells are discovered by listing their row directory.
    """

    def list_files(rows: pa.Array) -> pa.Array:
        fs, root = location.open()
        return pa.array(
            [
                _list_grid_row_files(fs, f"{root}/{row['layout_id']}", row)
                for row in rows.to_pylist()
            ],
            _LISTING_RESULT_TYPE,
        )

    cells = probe_cells(probes, layouts).where("read")
    grid_rows = cells.groupBy(
        *_QUERY_KEY, "named", "cell_y", "first_period", "last_period"
    )
    grid_rows = spread(
        grid_rows.agg(
            F.min("cell_x").alias("first_x"), F.max("cell_x").alias("last_x")
        ),
        *_QUERY_KEY,
        "cell_y",
    )
    listing = F.arrow_udf(
        list_files, "files array<string>, partitions_read long, extract_seconds double"
    )(F.struct("*"))
    file_paths = F.transform("found.files", lambda path: F.concat("layout_id", path))
    return grid_rows.withColumn("found", listing).select(
        *_QUERY_KEY,
        file_paths.alias("files"),
        "found.partitions_read",
        "found.extract_seconds",
    )


def _list_grid_row_files(
    fs: pafs.FileSystem, root: str, row: dict
) -> tuple[list[str], int, float]:
    def list_children(directories: Iterable[str]) -> list[str]:
        listings = (
            fs.get_file_info(pafs.FileSelector(directory, allow_not_found=True))
            for directory in directories
        )
        return [info.path for info in chain.from_iterable(listings)]

    def filter_by_key_range(
        directories: list[str], min_key: int, max_key: int
    ) -> list[str]:
        return [
            directory
            for directory in directories
            if min_key <= int(directory.rpartition("=")[2]) <= max_key
        ]

    start_time = perf_counter()
    if row["named"]:
        cell_dirs = [
            f"{root}/tile={row['cell_y']}_{x}"
            for x in range(row["first_x"], row["last_x"] + 1)
        ]
    else:
        cell_dirs = filter_by_key_range(
            list_children([f"{root}/row={row['cell_y']}"]),
            row["first_x"],
            row["last_x"],
        )
    partitions = filter_by_key_range(
        list_children(cell_dirs), row["first_period"], row["last_period"]
    )
    return (
        [path.removeprefix(root) for path in list_children(partitions)],
        len(partitions),
        perf_counter() - start_time,
    )


def _read(listings: DataFrame, probes: DataFrame, location: Location) -> DataFrame:
    """Run a timed read of every file listed for each probe."""

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = location.open()
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist(
                [_benchmark_file_read(fs, root, row) for row in batch.to_pylist()]
            )

    offsets = {
        bound: F.unix_micros(bound) / 1e6 - EPOCH_SECONDS
        for bound in ("start_ts", "end_ts")
    }
    probe_files = listings.select(*_QUERY_KEY, "files").join(
        probes.withColumns(offsets), "probe_id"
    )
    read_requests = probe_files.withColumn("path", F.explode("files")).drop("files")
    return spread(read_requests, "probe_id", "path").mapInArrow(
        read_files, _READ_METRICS_SCHEMA
    )


def _benchmark_file_read(fs: pafs.FileSystem, root: str, probe: dict) -> dict:
    rows_read = rows_kept = 0
    refine_seconds, start_time = 0.0, perf_counter()
    with pq.ParquetFile(f"{root}/{probe['path']}", filesystem=fs) as file:
        for batch in file.iter_batches(use_threads=False):
            refine_start = perf_counter()
            x, y, seconds = (
                batch[name].to_numpy()
                for name in ("longitude", "latitude", "delta_time")
            )
            within_radius = (x - probe["lon"]) ** 2 + (y - probe["lat"]) ** 2 <= probe[
                "radius_deg"
            ] ** 2
            rows_read += len(batch)
            rows_kept += len(
                batch.filter(
                    within_radius
                    & (seconds > probe["start_ts"])
                    & (seconds < probe["end_ts"])
                )
            )
            refine_seconds += perf_counter() - refine_start
    seconds = {
        "extract_seconds": perf_counter() - start_time - refine_seconds,
        "refine_seconds": refine_seconds,
    }
    return (
        {name: probe[name] for name in _QUERY_KEY}
        | {"rows_read": rows_read, "rows_kept": rows_kept}
        | seconds
    )
