"""Export bounding-box subsets and whole tiles, for a single region or a table of areas.

The source is either a tiled ``PointStore``, ``TileTree`` or ``HostedTree``, pruned to the required files, or any
DataFrame of points with the tile keys. Use ``mirror.mirror_tiles`` to copy tiles without decoding them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import row_digest
from pulsegrid.functions.grid import TILE_KEYS
from pulsegrid.functions.names import export_name
from pulsegrid.functions.time import MISSION_YEARS
from pulsegrid.operators.areas import parse_areas
from pulsegrid.operators.filters import Columns, resolve_columns, union_selections
from pulsegrid.operators.subsets import area_subsets, bbox_query
from pulsegrid.operators.tiles import (
    CONFIRMATION_THRESHOLD_POINTS,
    MAX_TILE_YEARS,
    tile_query,
    tiles_by_geometry,
    aggregate_tile_index,
)
from pulsegrid.region import Region
from pulsegrid.sources.dataset import Dataset, cluster_by_keys, spatial_order
from pulsegrid.sources.store import (
    PointStore,
    Source,
    entry_path,
    narrowed,
    read_tiles,
    tile_index,
)
from pulsegrid.staging import collect_bounded, materialize

# A whole-tile export commits after roughly this many points, which bounds the work lost to an interruption.
POINTS_PER_COMMIT = 5_000_000_000

TileYear = tuple[int, int, int]


class ConfirmationRequired(RuntimeError):
    """Raised when a whole-tile export exceeds the size limit without confirmation."""


def export_subset(
    source: Source,
    region: Region,
    out_dir: str,
    years: Iterable[int] = MISSION_YEARS,
    columns: Columns = "reduced",
) -> DataFrame:
    """Export the undecoded rows in a region's envelope from the tiles it intersects, and return the exported table."""
    years = list(years)
    source = narrowed(source, region.envelope, columns)
    points = (
        source
        if isinstance(source, DataFrame)
        else source.read(tile_query(source.index(), region, years))
    )
    return write_export(bbox_query(points, region, years, "all"), out_dir, columns)


def write_export(
    points: DataFrame, out_dir: str, columns: Columns = "all"
) -> DataFrame:
    """Write the selected columns as a new export version, partitioned by tile-year."""
    selected_columns = resolve_columns(points.columns, columns)
    hidden_keys = [key for key in TILE_KEYS if key not in selected_columns]
    dataset = Dataset(points.sparkSession, out_dir)
    with dataset.new_version("export") as version:
        rows = cluster_by_keys(points, TILE_KEYS, spatial_order()).select(
            *selected_columns, *hidden_keys
        )
        dataset.write("data", version, rows, TILE_KEYS, hidden_keys)
    return dataset.read("data")


def scan_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read any type of export as a single DataFrame."""
    store = PointStore(spark, folder)
    return store.read() if store.dataset.has("index") else store.dataset.read("data")


def scan_exports(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Union exports with different schemas, adding an ``origin`` column with each row's key in ``folders``."""
    exports = (
        scan_export(spark, path).select(F.lit(name).alias("origin"), "*")
        for name, path in folders.items()
    )
    return union_selections(*exports)


def export_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the directories from which any Parquet reader can load exactly the export's current rows."""
    dataset = Dataset(spark, folder)
    if not dataset.has("index"):
        return [dataset.path("data", dataset.latest())]
    entries = PointStore(spark, folder).index().select(entry_path(dataset), "n_deleted")
    deleted_counts_by_path = dict(
        collect_bounded(entries, MAX_TILE_YEARS, "tile-years")
    )
    if any(deleted_counts_by_path.values()):
        raise ValueError(
            f"Other readers would see the deleted rows of {folder}; compact it first."
        )
    return sorted(deleted_counts_by_path)


def export_selection(
    source: Source,
    selection: DataFrame,
    out_dir: str,
    confirmed: bool = False,
    limit: int = CONFIRMATION_THRESHOLD_POINTS,
    points_per_commit: int = POINTS_PER_COMMIT,
) -> DataFrame:
    """Sync ``out_dir`` to exactly the tile-years in ``selection``, a DataFrame of the source's index rows.

    Exports above ``limit`` points write nothing unless ``confirmed``. Tile-years that were already exported
    with identical rows are skipped, so rerunning resumes an interrupted export.

    Returns one row per tile-year in this or the previous export, with its ``action``: added, replaced, kept or
    dropped. Unless dropped, it also has the ``n_points`` read back and the ``path`` of its Parquet files.
    """
    spark = selection.sparkSession
    keys = list(TILE_KEYS)
    if isinstance(source, DataFrame):
        requested_counts = _collect_tile_year_counts(selection.dropDuplicates(keys))
    else:
        requested_counts = _collect_tile_year_counts(
            source.index().join(selection, keys, "left_semi")
        )
    total = sum(requested_counts.values())
    if total > limit and not confirmed:
        raise ConfirmationRequired(
            f"The {len(requested_counts)} selected tile-years hold {total:,} points; confirm to export."
        )

    export = PointStore(spark, out_dir)
    existing_counts = (
        _collect_tile_year_counts(export.index()) if export.exists() else {}
    )
    unchanged = _find_unchanged_tile_years(
        source, export, requested_counts.keys() & existing_counts.keys()
    )
    dropped = existing_counts.keys() - requested_counts.keys()
    if dropped or unchanged != requested_counts.keys() or not export.exists():
        for batch in _batch_tile_years(
            {
                key: size
                for key, size in requested_counts.items()
                if key not in unchanged
            },
            points_per_commit,
        ):
            rows = read_tiles(source, _create_key_df(spark, batch))
            export.replace(_create_key_df(spark, [*batch, *dropped]), rows, "export")

    actions = {
        key: "replaced" if key in existing_counts else "added"
        for key in requested_counts
    }
    actions |= dict.fromkeys(unchanged, "kept") | dict.fromkeys(dropped, "dropped")
    current_index = export.index().select(*keys, "n_points", entry_path(export.dataset))
    return _create_key_df(
        spark, actions, action=pa.array(actions.values(), pa.string())
    ).join(current_index, keys, "left")


def export_tiles(
    source: Source,
    region: Region,
    out_dir: str,
    years: Iterable[int] = MISSION_YEARS,
    confirmed: bool = False,
    limit: int = CONFIRMATION_THRESHOLD_POINTS,
    points_per_commit: int = POINTS_PER_COMMIT,
) -> DataFrame:
    """Export the tile-years that intersect a region using ``export_selection``, and return their point counts."""
    source = (
        source.where(region.near_tile()) if isinstance(source, DataFrame) else source
    )
    report = export_selection(
        source,
        tile_query(tile_index(source), region, years),
        out_dir,
        confirmed,
        limit,
        points_per_commit,
    )
    # The unpartitioned window holds only one row per tile-year.
    total = F.sum("n_points").over(Window.partitionBy())
    return report.where("action != 'dropped'").select(
        *TILE_KEYS,
        export_name("tile", TILE_KEYS).alias("export_name"),
        "n_points",
        total.alias("total_points"),
        (total > limit).alias("needs_confirmation"),
    )


def export_area_subsets(
    source: Source, areas: DataFrame, out_dir: str, columns: Columns = "reduced"
) -> DataFrame:
    """Export all areas' bounding-box subsets in one pass, and summarize the written rows by area and tile-year.

    The ``data`` table holds the subsets, sorted by ``area_id`` to enable data skipping when reading one area.
    The ``rejected`` table holds the invalid areas and their rejection reasons.
    """
    keys = ["area_id", *TILE_KEYS]
    parsed = materialize(parse_areas(areas))
    is_valid = F.col("status") == "ok"
    selection = materialize(
        tiles_by_geometry(tile_index(source), parsed.where(is_valid))
    )
    points = read_tiles(narrowed(source, None, columns, "shotnumber"), selection)
    selected_columns = dict.fromkeys(
        ["area_id", *resolve_columns(points.columns, columns), "shotnumber", *TILE_KEYS]
    )
    dataset = Dataset(areas.sparkSession, out_dir).save(
        "export",
        data=cluster_by_keys(
            area_subsets(points, selection).select(*selected_columns),
            ["area_id"],
            TILE_KEYS,
        ),
        rejected=parsed.where(~is_valid).select(
            *areas.columns, F.col("status").alias("reason")
        ),
    )
    written_stats = (
        dataset.read("data")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_points"),
            F.min("shotnumber").alias("min_shotnumber"),
            F.max("shotnumber").alias("max_shotnumber"),
        )
    )
    return (
        selection.select(*keys)
        .join(written_stats, keys, "left")
        .fillna({"n_points": 0})
    )


def _collect_tile_year_counts(index: DataFrame) -> dict[TileYear, int]:
    rows = collect_bounded(aggregate_tile_index(index), MAX_TILE_YEARS, "tile-years")
    return {tuple(keys): n_points for *keys, n_points in rows}


def _create_key_df(
    spark: SparkSession, tile_years: Collection[TileYear], **extra_columns: pa.Array
) -> DataFrame:
    keys = {
        name: pa.array([key[i] for key in tile_years], pa.int16())
        for i, name in enumerate(TILE_KEYS)
    }
    return spark.createDataFrame(pa.table(keys | extra_columns))


def _find_unchanged_tile_years(
    source: Source, export: PointStore, candidates: set[TileYear]
) -> set[TileYear]:
    """Return the tile-years whose rows are identical in the source and the export. Only digests are shuffled."""
    if not candidates:
        return set()
    tiles = _create_key_df(export.dataset.spark, candidates)
    source_df, export_df = read_tiles(source, tiles), export.read_partitions(tiles)
    if source_df.dtypes != export_df.dtypes:
        return set()
    source_df, export_df = (
        df.groupBy(*TILE_KEYS).agg(F.sum(row_digest(df.columns)))
        for df in (source_df, export_df)
    )
    return set(map(tuple, source_df.intersect(export_df).select(*TILE_KEYS).collect()))


def _batch_tile_years(
    sizes: dict[TileYear, int], size_per_batch: int
) -> list[list[TileYear]]:
    batches, remaining_capacity = [[]], size_per_batch
    for key, size in sorted(sizes.items()):
        if remaining_capacity <= 0:
            batches.append([])
            remaining_capacity = size_per_batch
        batches[-1].append(key)
        remaining_capacity -= size
    return batches
