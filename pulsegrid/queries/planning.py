"""Read planning queries: the cells, months, tiles and row counts needed for user-defined areas and point lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.functions.geometry import BOUNDS, Box
from pulsegrid.functions.grid import CELL, TILE_KEYS
from pulsegrid.functions.sphere import box_km2
from pulsegrid.operators import cover, tiles
from pulsegrid.operators.areas import parse_areas, parse_valid_areas
from pulsegrid.sources.tables import read_table


def validate_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's validation status and, if valid, its geometry type, envelope and envelope size."""
    parsed_areas = parse_areas(read_table(spark, data_dir, "areas")).withColumn(
        "box_km2", box_km2(Box.of_columns())
    )
    return parsed_areas.select(
        "area_id", "status", "kind", "n_positions", *BOUNDS, "box_km2"
    )


def cover_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named 1-degree tiles that cover each area's envelope."""
    return cover.cover_envelope(_load_usable_areas(spark, data_dir)).select(
        "area_id", *CELL, "tile"
    )


def cover_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-, 3- and 6-degree tiles that intersect each area's exact geometry."""
    return cover.cover_exact(_load_usable_areas(spark, data_dir))


def expand_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each area's date range into one row per overlapping month."""
    return cover.expand_months(_load_usable_areas(spark, data_dir)).select(
        "area_id", "month"
    )


def time_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly layout's partition directories to read per area, using the year directory for full years."""
    return cover.time_blocks(_load_usable_areas(spark, data_dir))


def count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reading whole tiles and whole months would return for each area."""
    return cover.count_selected_rows(
        read_table(spark, data_dir, "shots"), _load_usable_areas(spark, data_dir)
    )


def build_tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shots per stored tile and year."""
    return tiles.build_tile_index(read_table(spark, data_dir, "shots"))


def tile_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count in millions and the points per square kilometre for each tile and year."""
    return tiles.tile_density(build_tile_index(spark, data_dir))


def tiles_by_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tile index rows that intersect or touch each area, limited to its requested years."""
    return tiles.tiles_by_geometry(
        build_tile_index(spark, data_dir), _load_usable_areas(spark, data_dir)
    )


def tiles_by_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tile index rows within each area's bounding box, snapped to the tile grid."""
    return tiles.tiles_by_bbox(
        build_tile_index(spark, data_dir), _load_usable_areas(spark, data_dir)
    )


def tiles_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index rows of the tiles that contain each list's sites."""
    return tiles.tiles_by_points(
        build_tile_index(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def points_in_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots in the tile-year partitions selected by any area, including each partition only once."""
    shots = read_table(spark, data_dir, "shots").select(
        "shotnumber", "delta_time", "rh95", *TILE_KEYS
    )
    return tiles.points_in_tiles(shots, tiles_by_geometry(spark, data_dir))


def estimate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's whole-tile download size and flag downloads over ten million points."""
    return tiles.estimate_volume(
        build_tile_index(spark, data_dir), _load_usable_areas(spark, data_dir)
    )


def _load_usable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_areas(read_table(spark, data_dir, "areas"))
