"""Explode rows into the grid cells that their bounding boxes overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulsegrid.functions.columns import Sql
from pulsegrid.functions.geometry import TOLERANCE, Box, edges_in_band
from pulsegrid.functions.grid import cell_box, cells_between
from pulsegrid.staging import with_column_evaluated_once


def explode_cells(
    df: DataFrame, box: Box, width: Sql, height: Sql | None = None
) -> DataFrame:
    """Explode each row into one row per cell, from the box's south-west cell to its north-east cell."""
    bands = df.withColumn("cell_y", cells_between(box.ymin, box.ymax, height or width))
    return bands.withColumn("cell_x", cells_between(box.xmin, box.xmax, width))


def explode_bands(areas: DataFrame, box: Box, cell_size: Sql) -> DataFrame:
    """Return one row per area and grid row, with the area's edges that intersect that grid row in ``band``.

    The cost of a geometry test against the band then depends on the nearby edges rather than the whole boundary.
    """
    band_box = cell_box(cell_size, cell_size).widened(TOLERANCE)
    bands = areas.withColumn("cell_y", cells_between(box.ymin, box.ymax, cell_size))
    return with_column_evaluated_once(
        bands, "band", edges_in_band("parts", band_box.ymin, band_box.ymax)
    )


def explode_banded_cells(areas: DataFrame, box: Box, cell_size: Sql) -> DataFrame:
    return explode_bands(areas, box, cell_size).withColumn(
        "cell_x", cells_between(box.xmin, box.xmax, cell_size)
    )
