"""Compute the cells and months that cover each area, before any points are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import integers_between, term
from pulsegrid.functions.geometry import Box, intersects_box
from pulsegrid.functions.grid import (
    CELL,
    cell_box,
    cell_columns,
    is_valid_position,
    tile_name,
)
from pulsegrid.functions.time import (
    MISSION_END,
    MISSION_START,
    month_label,
    month_number,
    shot_date,
    utc_date,
)
from pulsegrid.operators.areas import IS_POLYGON
from pulsegrid.operators.cells import explode_banded_cells, explode_cells
from pulsegrid.region import THIN_MARGIN
from pulsegrid.staging import prepare_join_side

_COVER_BOX = Box.of_columns().widened(f"IF({IS_POLYGON}, 0, {term(THIN_MARGIN)})")


def cover_envelope(areas: DataFrame, tile_size: int = 1) -> DataFrame:
    """Return one row per area and cell of its envelope, with ``cell_x``, ``cell_y`` and the ``tile`` name."""
    indexes = {axis: F.col(axis).cast("int") for axis in CELL}
    name = tile_name(f"cell_x * {tile_size}", f"cell_y * {tile_size}")
    return explode_cells(areas, _COVER_BOX, tile_size).withColumns(
        {**indexes, "tile": name}
    )


def cover_exact(areas: DataFrame, tile_sizes: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """Return the cells that intersect each area's exact geometry, for each tile size."""
    areas_with_size = areas.withColumn("size_deg", F.explode(F.lit(list(tile_sizes))))
    return (
        explode_banded_cells(areas_with_size, _COVER_BOX, "size_deg")
        .where(intersects_box("band", IS_POLYGON, cell_box("size_deg", "size_deg")))
        .selectExpr(
            "area_id",
            "size_deg",
            "int(cell_x * size_deg) AS west",
            "int(cell_y * size_deg) AS south",
        )
        .withColumn("tile", tile_name("west", "south"))
    )


def expand_months(areas: DataFrame) -> DataFrame:
    """Return one row per area and ``month`` in its date range. Null bounds default to the mission start or end."""
    months = _with_month_range(areas).withColumn(
        "month", F.explode(integers_between("first_month", "last_month"))
    )
    return months.select(
        *areas.columns,
        month_label(F.expr("month div 12"), F.expr("month % 12 + 1")).alias("month"),
    )


def time_blocks(areas: DataFrame) -> DataFrame:
    """Return the minimal set of partition directories in the monthly layout covering each area's tiles and months.

    A full calendar year collapses into its year directory, and an area without dates reads whole tiles.
    """
    months = "sequence(greatest(first_month - year * 12, 0) + 1, least(last_month - year * 12, 11) + 1)"
    blocks = (
        _with_month_range(areas)
        .where("first_month <= last_month")
        .selectExpr(
            "*",
            "explode_outer(IF(undated, NULL, sequence(first_month div 12, last_month div 12))) AS year",
        )
        .selectExpr(
            "*",
            f"explode_outer(IF(undated OR size({months}) = 12, NULL, {months})) AS month",
        )
    )
    return cover_envelope(blocks).selectExpr(
        "area_id",
        "tile",
        "IF(undated, 'all', concat_ws('-', string(year), lpad(string(month), 2, '0'))) AS block",
        "concat_ws('/', 'tile=' || tile, 'year=' || year, 'month=' || month) AS dir",
    )


def count_selected_rows(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Count the rows that reading whole 1-degree tiles and whole months would return for each area.

    Points are pre-aggregated to one count per tile and month before the join with the areas.
    """
    month = month_number(shot_date()).alias("month")
    counts = (
        points.where(is_valid_position())
        .groupBy(*cell_columns(1), month)
        .agg(F.count("*").alias("n"))
    )
    monthly_counts = counts.groupBy(*CELL).agg(
        F.collect_list(F.struct("month", "n")).alias("months")
    )
    selected_months = "coalesce(filter(months, m -> undated OR m.month >= first_month AND m.month <= last_month), array())"
    return (
        cover_envelope(_with_month_range(areas))
        .join(prepare_join_side(monthly_counts), list(CELL), "left")
        .withColumn("selected", F.expr(selected_months))
        .groupBy("area_id")
        .agg(
            F.count("*").alias("n_tiles"),
            F.expr("sum(size(selected)) AS n_tile_months"),
            F.expr("sum(aggregate(selected, 0L, (total, m) -> total + m.n)) AS n_rows"),
        )
    )


def _with_month_range(areas: DataFrame) -> DataFrame:
    return areas.withColumns(
        {
            "undated": F.expr("start_ts IS NULL AND end_ts IS NULL"),
            "first_month": month_number(
                F.coalesce(utc_date("start_ts"), F.expr(f"DATE '{MISSION_START}'"))
            ),
            "last_month": month_number(
                F.coalesce(utc_date("end_ts"), F.expr(f"DATE '{MISSION_END}'"))
            ),
        }
    )
