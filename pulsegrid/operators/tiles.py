"""The tile index (one row per 5-degree tile and year) and index-only queries against it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import any_of
from pulsegrid.functions.geometry import (
    BOUNDS,
    Box,
    boxes_intersect,
    extent,
    is_valid_radius,
    min_squared_distance,
    intersects_box,
)
from pulsegrid.functions.grid import (
    TILE_BOX,
    TILE_DEGREES,
    TILE_KEYS,
    cell_corner,
    matches_partition_keys,
    index_sql,
    is_valid_position,
    tile_keys,
)
from pulsegrid.functions.names import partition_path
from pulsegrid.functions.sphere import box_km2
from pulsegrid.functions.time import MISSION_YEARS
from pulsegrid.operators.areas import IS_POLYGON, year_filter_sql
from pulsegrid.operators.cells import explode_cells
from pulsegrid.operators.filters import filter_years
from pulsegrid.region import Region
from pulsegrid.staging import collect_bounded, prepare_join_side

# Whole-tile downloads above this point count require confirmation.
CONFIRMATION_THRESHOLD_POINTS = 10_000_000

# The global grid has 73 by 37 tiles. This limit allows for 100 years of data.
MAX_TILE_YEARS = 73 * 37 * 100


def build_tile_index(points: DataFrame) -> DataFrame:
    """Count rows per stored tile and year."""
    return points.groupBy(*TILE_KEYS).agg(F.count("*").alias("n_points"))


def aggregate_tile_index(entries: DataFrame) -> DataFrame:
    """Build the tile index from a store's index, where appends create multiple entries per tile-year."""
    return entries.groupBy(*TILE_KEYS).agg(F.sum("n_points").alias("n_points"))


def describe_tiles(index: DataFrame, base_url: str) -> DataFrame:
    """Add the partition directory, URL and tile bounds to each index row."""
    partition_dir = F.concat(F.lit("/"), partition_path(TILE_KEYS))
    return index.select(
        *TILE_KEYS,
        partition_dir.alias("dir"),
        F.concat(F.lit(base_url), partition_dir).alias("url"),
        "n_points",
        *(bound.cast("int").alias(name) for name, bound in TILE_BOX.named().items()),
    )


def tile_density(index: DataFrame) -> DataFrame:
    """Compute overview map metrics: point count in millions and points per square kilometre."""
    return index.withColumn("tile_km2", box_km2(TILE_BOX)).select(
        "year",
        "lon",
        "lat",
        (F.col("n_points") / 1e6).alias("million_points"),
        "tile_km2",
        F.try_divide("n_points", "tile_km2").alias("points_per_km2"),
    )


def count_key_mismatches(points: DataFrame) -> DataFrame:
    """Count rows whose partition keys do not match their position or time, grouped by stored and expected keys.

    Rows with an invalid position are ignored.
    """
    expected_keys = tile_keys()
    mismatched = points.where(
        is_valid_position()
        & any_of(F.col(key) != value for key, value in expected_keys.items())
    )
    grouped = mismatched.groupBy(
        *TILE_KEYS,
        *(value.alias(f"true_{key}") for key, value in expected_keys.items()),
    )
    return grouped.agg(
        F.count("*").alias("n_moved"), F.min("shotnumber").alias("min_shotnumber")
    )


def recompute_partition_keys(points: DataFrame) -> DataFrame:
    """Recompute partition keys from position and time. Rows with an invalid position keep their existing keys."""
    has_valid_position = is_valid_position()
    return points.withColumns(
        {
            key: F.when(has_valid_position, value).otherwise(F.col(key))
            for key, value in tile_keys().items()
        }
    )


def tile_query(
    df: DataFrame, region: Region, years: Iterable[int] = MISSION_YEARS
) -> DataFrame:
    """Filter index rows or points to the given years and the stored tiles that the region touches."""
    return filter_years(df, years).where(region.selects_tile(df.sparkSession))


def points_in_tiles(points: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the points stored in the given tiles or tile-years. Duplicate keys do not duplicate points.

    The distinct keys, bounded by the number of possible tile-years, are collected into a filter that prunes
    partitions and row groups.
    """
    keys = [key for key in TILE_KEYS if key in tiles.columns]
    return points.where(
        matches_partition_keys(
            keys,
            collect_bounded(
                tiles.select(keys).dropna().distinct(), MAX_TILE_YEARS, "keys"
            ),
        )
    )


def tiles_by_geometry(index: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the index rows whose tile intersects or touches each area's exact geometry, for the area's years."""
    return _explode_tile_years(
        _join_tiles(index, areas, _touches_tile(), "inner")
    ).select("area_id", *TILE_KEYS, "n_points", *BOUNDS)


def tiles_by_bbox(index: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the index rows within each area's grid-snapped bounding box, for the area's years."""
    west, south, east, north = map(cell_corner, BOUNDS)
    in_snapped_bbox = F.col("lon").between(west, east) & F.col("lat").between(
        south, north
    )
    return _explode_tile_years(
        _join_tiles(index, areas, in_snapped_bbox, "inner")
    ).select("area_id", *TILE_KEYS, "n_points")


def tiles_by_radius(
    index: DataFrame, sites: DataFrame, years: Iterable[int] = MISSION_YEARS
) -> DataFrame:
    """Return the index rows whose tile is within ``radius_deg`` of each site with a valid position and radius."""
    circles = sites.where(is_valid_position("lon", "lat")).where(
        is_valid_radius("radius_deg")
    )
    circles = circles.selectExpr("site_id", "lon AS x", "lat AS y", "radius_deg")
    index_bbox = Box(
        *(bound or 0 for bound in index.agg(*extent("lon", "lat")).first())
    )
    search_bbox = Box.around("x", "y", "radius_deg").clamped_into(index_bbox)
    circles = circles.withColumns(
        {**search_bbox.named(), "years": F.lit(list(years)).cast("array<smallint>")}
    )
    within_radius = F.expr(
        f"{min_squared_distance(TILE_BOX, 'x', 'y')} <= radius_deg * radius_deg"
    )
    return _explode_tile_years(
        _join_tiles(index, circles, within_radius, "inner")
    ).select("site_id", *TILE_KEYS, "n_points")


def estimate_volume(
    index: DataFrame, areas: DataFrame, limit: int = CONFIRMATION_THRESHOLD_POINTS
) -> DataFrame:
    """Estimate the size of each area's whole-tile download and flag those that require confirmation."""
    requested_tile_years = F.expr(
        f"filter(tile_years, entry -> {year_filter_sql('entry.year')})"
    )
    selected = _join_tiles(index, areas, _touches_tile(), "left").select(
        "area_id", F.inline_outer(requested_tile_years)
    )
    total_points = F.coalesce(F.sum("n_points"), F.lit(0))
    return selected.groupBy("area_id").agg(
        F.count("year").alias("n_tiles"),
        total_points.alias("n_points"),
        (total_points / 1e6).alias("million_points"),
        (total_points > limit).alias("needs_confirmation"),
    )


def list_tiles(sites: DataFrame) -> DataFrame:
    """Count sites with a valid position per point list and tile (``n_sites``), and add each list's bounding box."""
    positions = sites.where(is_valid_position("lon", "lat")).select(
        "list_id", F.col("lon").alias("x"), F.col("lat").alias("y")
    )
    corners = (
        cell_corner("x").cast("smallint").alias("lon"),
        cell_corner("y").cast("smallint").alias("lat"),
    )
    per_tile = positions.groupBy("list_id", *corners).agg(
        F.count("*").alias("n_sites"), *extent("x", "y")
    )
    # Window partition size is bounded by the global tile count, regardless of how many sites a list has.
    list_window = Window.partitionBy("list_id")
    bound_aggs = zip(BOUNDS, (F.min, F.min, F.max, F.max))
    return per_tile.withColumns(
        {name: agg_func(name).over(list_window) for name, agg_func in bound_aggs}
    )


def tiles_by_points(
    index: DataFrame, sites: DataFrame, years: Iterable[int] = MISSION_YEARS
) -> DataFrame:
    """Return the index rows for the tiles containing each list's points. The tiles need not be adjacent."""
    matched_tiles = list_tiles(sites).join(filter_years(index, years), ["lon", "lat"])
    return matched_tiles.select("list_id", *TILE_KEYS, "n_points", "n_sites", *BOUNDS)


def _touches_tile() -> Column:
    return F.expr(
        f"{boxes_intersect(TILE_BOX, Box.of_columns())} AND {intersects_box('parts', IS_POLYGON, TILE_BOX)}"
    )


def _join_tiles(
    index: DataFrame, areas: DataFrame, condition: Column, how: str
) -> DataFrame:
    """Join areas to tiles near their bounding box, evaluating the condition per tile rather than per tile-year."""
    tiles = index.groupBy("lon", "lat").agg(
        F.collect_list(F.struct("year", "n_points")).alias("tile_years")
    )
    search_bbox = Box(
        f"xmin - {TILE_DEGREES}", f"ymin - {TILE_DEGREES}", "xmax", "ymax"
    )
    same_cell = F.expr(
        f"{index_sql('lon', TILE_DEGREES)} = cell_x AND {index_sql('lat', TILE_DEGREES)} = cell_y"
    )
    return explode_cells(areas, search_bbox, TILE_DEGREES).join(
        prepare_join_side(tiles), same_cell & condition, how
    )


def _explode_tile_years(area_tiles: DataFrame) -> DataFrame:
    return area_tiles.select("*", F.inline("tile_years")).where(year_filter_sql())
