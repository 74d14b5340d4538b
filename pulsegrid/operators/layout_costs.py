"""Compare the read costs of candidate partition layouts for a workload of radius and time-range queries.

No layout is written. A single scan counts the shots per partition for all layouts, and the workload is joined to
those counts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.geometry import (
    TOLERANCE,
    Box,
    in_box,
    min_squared_distance,
    merged_extent,
)
from pulsegrid.functions.grid import CELL, cell_box, cell_index, is_valid_position
from pulsegrid.functions.time import month_number, shot_date, utc_date
from pulsegrid.layout import Layout, time_partition
from pulsegrid.operators.cells import explode_cells
from pulsegrid.operators.proximity import points_in_probes
from pulsegrid.staging import collect_bounded, prepare_join_side, materialize

MAX_LAYOUTS = 1000
PARTITION = ("layout_id", *CELL, "period")

Layouts = Mapping[int, Layout]

_QUERY_KEY = ["layout_id", "probe_id"]
_IS_FINITE_SQL = "abs(lon) + abs(lat) + abs(radius_deg) < double('infinity')"
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def load_layouts(table: DataFrame) -> Layouts:
    """Load the candidate layouts keyed by id, skipping those without a positive cell size."""
    rows = collect_bounded(table, MAX_LAYOUTS, "candidate layouts")
    return {
        row.layout_id: Layout(row.key_kind, row.cell_lon, row.cell_lat, row.time_grain)
        for row in sorted(rows)
        if row.cell_lon > 0 and row.cell_lat > 0
    }


def assign_partitions(points: DataFrame, layouts: Layouts) -> DataFrame:
    """Replicate points with valid positions per layout, adding the layout's settings and partition (cell, period)."""
    shots = points.where(is_valid_position()).withColumn(
        "month", month_number(shot_date())
    )
    cell_indexes = {
        "cell_x": cell_index("longitude", "cell_lon"),
        "cell_y": cell_index("latitude", "cell_lat"),
    }
    period = time_partition(F.col("month"), F.col("period_months"))
    return shots.select("*", _explode_layouts(layouts)).withColumns(
        {**cell_indexes, "period": period}
    )


def partition_counts(points: DataFrame, layouts: Layouts) -> DataFrame:
    """Return ``n_rows`` for every non-empty partition of every layout."""
    shots = assign_partitions(
        points.select("longitude", "latitude", "delta_time"), layouts
    )
    return shots.groupBy(*PARTITION).agg(F.count("*").alias("n_rows"))


def probe_cells(probes: DataFrame, layouts: Layouts) -> DataFrame:
    """Return one row per layout, probe and cell of the probe's envelope, with the periods of its time range.

    ``touched`` is true if the probe's disc intersects the cell. ``read`` is true if the layout would read the cell:
    named tiles are listed individually, while numeric keys are filtered by range.
    """
    min_distance_sq = min_squared_distance(
        cell_box("cell_lon", "cell_lat"), "lon", "lat"
    )
    intersects_cell = F.expr(
        f"radius_deg >= 0 AND {min_distance_sq} <= radius_deg * radius_deg"
    )
    first_period, last_period = (
        time_partition(month_number(utc_date(bound)), F.col("period_months"))
        for bound in ("start_ts", "end_ts")
    )
    queries = probes.where(_IS_FINITE_SQL).select("*", _explode_layouts(layouts))
    return explode_cells(
        queries,
        Box("lon", "lat", "lon", "lat").widened("radius_deg"),
        "cell_lon",
        "cell_lat",
    ).select(
        *_QUERY_KEY,
        *CELL,
        "named",
        first_period.alias("first_period"),
        last_period.alias("last_period"),
        intersects_cell.alias("touched"),
        (intersects_cell | ~F.col("named")).alias("read"),
    )


def partitions_read(partitions: DataFrame, cells: DataFrame) -> DataFrame:
    """Join partitions to the probes that read them. ``cells`` is the output of ``probe_cells``."""
    joined = partitions.join(
        prepare_join_side(cells.where("read")), ["layout_id", *CELL]
    )
    return joined.where(
        F.col("period").between(F.col("first_period"), F.col("last_period"))
    )


def partition_sizes(points: DataFrame, layouts: Layouts) -> DataFrame:
    """Compute the partition count and partition skew statistics for each layout."""
    quantiles = F.percentile("n_rows", [0.5, 0.95])
    size_stats = (
        partition_counts(points, layouts)
        .groupBy("layout_id")
        .agg(
            F.count("*").alias("n_partitions"),
            F.min("n_rows").alias("min_rows"),
            quantiles[0].alias("median_rows"),
            quantiles[1].alias("p95_rows"),
            F.max("n_rows").alias("max_rows"),
            (F.max("n_rows") / F.sum("n_rows")).alias("largest_share"),
        )
    )
    return (
        layout_ids(points.sparkSession, layouts)
        .join(size_stats, "layout_id", "left")
        .fillna({"n_partitions": 0})
    )


def compute_selectivity(
    points: DataFrame, probes: DataFrame, layouts: Layouts
) -> DataFrame:
    """Compare the cells, partitions and rows read with the rows matched, for each layout and probe."""
    cells = probe_cells(probes, layouts)
    candidates = _filter_to_workload_bounds(points, probes, layouts)
    cell_counts = cells.groupBy(*_QUERY_KEY).agg(
        F.count("*").alias("cells_envelope"),
        F.count_if("touched").alias("cells_touched"),
    )
    match_counts = (
        points_in_probes(candidates, probes)
        .groupBy("probe_id")
        .agg(F.count("*").alias("rows_kept"))
    )
    return (
        _build_query_keys(probes, layouts)
        .join(cell_counts, _QUERY_KEY, "left")
        .join(
            _compute_read_costs(partition_counts(candidates, layouts), cells),
            _QUERY_KEY,
            "left",
        )
        .join(match_counts, "probe_id", "left")
        .select(
            *_QUERY_KEY,
            "cells_envelope",
            "cells_touched",
            "partitions_read",
            "rows_read",
            "rows_kept",
        )
        .fillna(0)
    )


def rank_layouts(points: DataFrame, probes: DataFrame, layouts: Layouts) -> DataFrame:
    """Rank layouts by median rows read per probe, then by median partitions read, and report quartiles of both."""
    partitions = materialize(partition_counts(points, layouts))
    costs = (
        _build_query_keys(probes, layouts)
        .join(
            _compute_read_costs(partitions, probe_cells(probes, layouts)),
            _QUERY_KEY,
            "left",
        )
        .fillna(0)
    )
    quartiles = costs.groupBy("layout_id").agg(
        *(
            F.percentile(f"{metric}_read", quantile).alias(f"{metric}_{label}")
            for metric in ("rows", "partitions")
            for label, quantile in _QUARTILES.items()
        )
    )
    # An unpartitioned window is safe here because there is only one row per layout.
    cost_window = Window.orderBy("rows_median", "partitions_median", "layout_id")
    return (
        layout_ids(points.sparkSession, layouts)
        .join(
            partitions.groupBy("layout_id").agg(F.count("*").alias("n_partitions")),
            "layout_id",
            "left",
        )
        .join(quartiles, "layout_id", "left")
        .fillna({"n_partitions": 0})
        .withColumn("cost_rank", F.row_number().over(cost_window))
    )


def _explode_layouts(layouts: Layouts) -> Column:
    """Return a generator column that emits one row per layout with that layout's settings."""
    settings = [
        {
            "layout_id": layout_id,
            "named": layout.key_kind == "named",
            "cell_lon": layout.cell_lon,
            "cell_lat": layout.cell_lat,
            "period_months": layout.period_months,
        }
        for layout_id, layout in layouts.items()
    ]
    fields = "layout_id: bigint, named: boolean, cell_lon: double, cell_lat: double, period_months: int"
    return F.inline(
        F.from_json(F.lit(json.dumps(settings)), f"array<struct<{fields}>>")
    )


def layout_ids(spark: SparkSession, layouts: Layouts) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(_explode_layouts(layouts)).select("layout_id")


def _build_query_keys(probes: DataFrame, layouts: Layouts) -> DataFrame:
    return probes.select("probe_id", _explode_layouts(layouts)).select(*_QUERY_KEY)


def _compute_read_costs(partitions: DataFrame, cells: DataFrame) -> DataFrame:
    reads = partitions_read(partitions, cells).groupBy(*_QUERY_KEY)
    return reads.agg(
        F.count("*").alias("partitions_read"), F.sum("n_rows").alias("rows_read")
    )


def _filter_to_workload_bounds(
    points: DataFrame, probes: DataFrame, layouts: Layouts
) -> DataFrame:
    """Restrict the scan to a bounding box containing every cell that any probe can read."""
    probe_box = Box.around("lon", "lat", "abs(radius_deg)")
    workload_box = Box(
        *probes.where(_IS_FINITE_SQL)
        .withColumns(probe_box.named())
        .agg(*merged_extent())
        .first()
    )
    if workload_box.xmin is None:
        return points.limit(0)
    max_cell_size = max(
        (max(layout.cell_lon, layout.cell_lat) for layout in layouts.values()),
        default=0.0,
    )
    return points.where(in_box(workload_box.widened(max_cell_size + TOLERANCE)))
