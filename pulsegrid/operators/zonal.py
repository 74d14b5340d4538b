"""Zonal statistics for the shots inside each polygon area."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.geometry import (
    BOUNDS,
    TOLERANCE,
    Box,
    contains,
    extent,
    boundary_intersects_box,
)
from pulsegrid.functions.grid import CELL, cell_box, cell_columns, is_valid_position
from pulsegrid.functions.measures import is_quality_shot, masked, get_scale
from pulsegrid.functions.time import shot_year
from pulsegrid.operators.areas import IS_POLYGON, year_filter_sql
from pulsegrid.operators.cells import explode_banded_cells
from pulsegrid.operators.polygons import PolygonIndex, points_in_areas
from pulsegrid.staging import prepare_join_side, materialize, with_column_evaluated_once

# Sample points for estimating how much of a boundary cell's bounding box lies inside a polygon.
# Coordinates are fractions of the box's width and height.
_SAMPLE_POINTS_SQL = "array(array(.1D, .3D), array(.3D, .9D), array(.5D, .5D), array(.7D, .1D), array(.9D, .7D))"


def zonal_statistics(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute canopy height and cover statistics for the quality shots in each polygon area and its time window.

    The median is exact. Its aggregation state is a count per stored height, so it doesn't grow with the shot count.
    """
    polygons = materialize(areas.where(IS_POLYGON))
    height_scale = get_scale("rh95")
    statistics = (
        points_in_areas(points.where(is_quality_shot()), polygons)
        .groupBy("area_id")
        .agg(
            F.count("*").alias("n_shots"),
            (F.avg("rh95") * height_scale).alias("mean_rh95"),
            (F.percentile("rh95", 0.5) * height_scale).alias("median_rh95"),
            (F.max("rh95") * height_scale).alias("max_rh95"),
            (F.avg(masked("cover")) * get_scale("cover")).alias("mean_cover"),
        )
    )
    return (
        polygons.select("area_id")
        .join(statistics, "area_id", "left")
        .fillna({"n_shots": 0})
    )


def yearly_change(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute mean canopy height per polygon area and year, and the change from the previous observed year."""
    shots = points.where(is_quality_shot()).withColumn("year", shot_year())
    yearly_stats = (
        PolygonIndex(areas, ["years"])
        .join(shots, F.expr(year_filter_sql()))
        .groupBy("area_id", "year")
        .agg(
            F.count("*").alias("n_shots"),
            (F.avg("rh95") * get_scale("rh95")).alias("mean_rh95"),
        )
    )
    area_window = Window.partitionBy("area_id").orderBy("year")
    change = F.col("mean_rh95") - F.lag("mean_rh95").over(area_window)
    return yearly_stats.withColumns(
        {"previous_year": F.lag("year").over(area_window), "rh95_change": change}
    )


def estimate_counts(
    points: DataFrame, areas: DataFrame, size: float = 0.1
) -> DataFrame:
    """Estimate each polygon area's shot count, with guaranteed bounds and no per-shot point-in-polygon tests.

    Shots are aggregated to a count and bounding box per cell. A box fully inside an area counts toward both
    bounds. A box that intersects the area's boundary counts toward the upper bound only.
    """
    cell_stats = (
        points.where(is_valid_position())
        .groupBy(*cell_columns(size))
        .agg(F.count("*").alias("n"), *extent())
    )
    box = Box.of_columns()
    cell_stats = cell_stats.withColumns(box.clamped_into(cell_box(size, size)).named())
    area_cells = explode_banded_cells(
        areas.where(IS_POLYGON), box.widened(TOLERANCE), size
    ).drop(*BOUNDS)

    contains_box = f"{contains('array(part)', box.xmin, box.ymin)} AND NOT {boundary_intersects_box('array(part)', box)}"
    contains_sample = contains(
        "band", "xmin + (xmax - xmin) * trial[0]", "ymin + (ymax - ymin) * trial[1]"
    )
    fraction_inside = f"size(filter({_SAMPLE_POINTS_SQL}, trial -> {contains_sample})) / size({_SAMPLE_POINTS_SQL})"
    counts_sql = f"""CASE
        WHEN n IS NULL THEN array(0, 0, 0)
        WHEN exists(band, part -> {contains_box}) THEN array(n, n, n)
        WHEN {boundary_intersects_box("band", box.widened(TOLERANCE / 2))} THEN array(0, bigint(rint(n * {fraction_inside})), n)
        ELSE array(0, 0, 0) END"""
    cell_counts = with_column_evaluated_once(
        area_cells.join(prepare_join_side(cell_stats), list(CELL), "left"),
        "counts",
        counts_sql,
    )
    output_cols = ("low_bound", "estimate", "high_bound")
    return cell_counts.groupBy("area_id").agg(
        *(F.expr(f"sum(counts[{i}]) AS {name}") for i, name in enumerate(output_cols))
    )
