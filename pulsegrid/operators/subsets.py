"""Bounding box subsets: select tiles by a request's geometry, then filter rows by its envelope."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.geometry import BOUNDS, Box, in_box
from pulsegrid.functions.grid import TILE_BOX
from pulsegrid.functions.time import MISSION_YEARS
from pulsegrid.operators.cell_join import CellIndex, cover_boxes
from pulsegrid.operators.filters import (
    Columns,
    filter_bbox,
    filter_years,
    select_columns,
)
from pulsegrid.operators.tiles import list_tiles, points_in_tiles, tile_query
from pulsegrid.region import Region
from pulsegrid.staging import materialize


def bbox_query(
    points: DataFrame,
    region: Region,
    years: Iterable[int] = MISSION_YEARS,
    columns: Columns = "reduced",
) -> DataFrame:
    """Return the rows in a region's envelope from the tiles it intersects, using one pruned scan and no shuffle."""
    return select_columns(
        tile_query(filter_bbox(points, region.envelope), region, years), columns
    )


def area_subsets(points: DataFrame, tile_years: DataFrame) -> DataFrame:
    """Return the bounding box subsets of all areas at once, given their tile-years from ``tiles_by_geometry``."""
    requests = tile_years.groupBy("area_id", "lon", "lat", *BOUNDS).agg(
        F.collect_list("year").alias("years")
    )
    return _join_requests(points, requests)


def point_list_query(
    points: DataFrame, sites: DataFrame, years: Iterable[int] = MISSION_YEARS
) -> DataFrame:
    """Return the shots in each point list's bounding box, from the tiles that contain its sites."""
    years = list(years)
    requests = (
        list_tiles(sites)
        .drop("n_sites")
        .withColumn("years", F.lit(years).cast("array<smallint>"))
    )
    requests = materialize(requests)
    return _join_requests(
        points_in_tiles(filter_years(points, years), requests), requests
    )


def _join_requests(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Join points to requests that each specify a stored tile, its ``years`` and a bounding box.

    A row may be stored in a tile that doesn't contain its position, so both the box and the position are clamped
    to the tile for the cell lookup. A position inside the box stays inside the clamped box, and even a very large
    box covers only the cells of one tile.
    """
    box = Box.of_columns()
    cells = cover_boxes(requests, box.clamped_into(TILE_BOX))
    index = CellIndex(
        cells.withColumnsRenamed({"lon": "wanted_lon", "lat": "wanted_lat"})
    )
    join_condition = F.expr(
        f"lon = wanted_lon AND lat = wanted_lat AND {in_box(box)} AND array_contains(years, year)"
    )
    pairs = index.join(
        points, join_condition, *TILE_BOX.nearest_to("longitude", "latitude")
    )
    return pairs.drop("wanted_lon", "wanted_lat", "years", *BOUNDS)
