"""Spatiotemporal queries against a store in any layout, an externally written tree, or a plain DataFrame.

Partitions are pruned using the bounding box and time range recorded in the store's index, so results don't
depend on the layout or on rows being in the correct partition. Only external trees are assumed to be
partitioned correctly.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsegrid.functions.geometry import WORLD, Box, boxes_intersect, is_valid_radius
from pulsegrid.functions.time import (
    MISSION_END,
    MISSION_START,
    Instant,
    as_utc,
    month_start,
)
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.operators.cover import time_blocks
from pulsegrid.operators.filters import (
    Columns,
    filter_half_open,
    filter_time_range,
    select_columns,
)
from pulsegrid.operators.items import search_items
from pulsegrid.operators.polygons import clip_polygon
from pulsegrid.operators.proximity import points_in_probes
from pulsegrid.operators.values import rescale_fixed
from pulsegrid.region import Region
from pulsegrid.sources.monthly_tree import MonthlyTree
from pulsegrid.sources.store import Source, narrowed

log = logging.getLogger(__name__)


class SelectionSummary(NamedTuple):
    """Row count and schema of a query result."""

    n_rows: int
    schema: StructType


def retrieve(
    source: Source | MonthlyTree,
    region: Region,
    start: Instant | None = None,
    end: Instant | None = None,
    columns: Columns = "all",
) -> DataFrame:
    """Return all rows in the 1-degree tiles and months that overlap the region's envelope and the date range.

    Rows are not clipped, and are decoded the same way as the monthly edition. If one date is omitted, it defaults
    to the mission start or end; if both are omitted, no time filter is applied.
    """
    if isinstance(source, MonthlyTree):
        return _retrieve_blocks(
            source, time_blocks(_build_area_df(source, region, start, end)), columns
        )[1].drop("n_areas")
    west, south, east, north = map(math.floor, region.cover_box)
    tile_bounds = Box(west, south, east + 1, north + 1)
    range_start = range_end = None
    if start is not None or end is not None:
        range_start = month_start(start or MISSION_START)
        range_end = month_start(end or MISSION_END, 1)
    points = filter_half_open(
        _read_overlapping_partitions(
            source, tile_bounds, range_start, range_end, columns
        ),
        tile_bounds,
    )
    points = filter_time_range(
        filter_time_range(points, start=range_start, inclusive=True), end=range_end
    )
    return rescale_fixed(select_columns(points, columns))


def retrieve_areas(
    tree: MonthlyTree, areas: DataFrame, columns: Columns = "all"
) -> tuple[SelectionSummary, DataFrame]:
    """Run ``retrieve`` for a table of areas, returning a summary and the lazily evaluated result.

    The row count comes from the file footers, so no rows are scanned. A row that matches several valid areas is
    read and returned once, with the number of matching areas in ``n_areas``.
    """
    return _retrieve_blocks(tree, time_blocks(parse_valid_areas(areas)), columns)


def describe_selection(df: DataFrame) -> SelectionSummary:
    """Log and return a selection's row count and schema. Only its filter columns are read."""
    return _log_selection(SelectionSummary(df.count(), df.schema))


def select_polygon(
    source: Source,
    region: Region,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Return only the shots inside the polygon with ``start < time < end``."""
    return clip_polygon(
        filter_time_range(
            _read_overlapping_partitions(source, region.envelope, start, end),
            start,
            end,
        ),
        region,
    )


def select_discs(source: Source, probes: DataFrame) -> DataFrame:
    """Return the shots within each probe's radius and time range, tagged with ``probe_id``, in a single pass."""
    if not isinstance(source, DataFrame):
        clamped_bbox = Box.around("lon", "lat", "radius_deg").clamped_into(WORLD)
        boxes = probes.where(is_valid_radius("radius_deg")).withColumns(
            {"area_id": F.col("probe_id"), **clamped_bbox.named()}
        )
        source = source.read(
            search_items(source.index(), boxes).drop("area_id").distinct()
        )
    return points_in_probes(source, probes)


def _log_selection(summary: SelectionSummary) -> SelectionSummary:
    log.info(
        "The selection has %d rows of %s", summary.n_rows, summary.schema.simpleString()
    )
    return summary


def _retrieve_blocks(
    tree: MonthlyTree, blocks: DataFrame, columns: Columns
) -> tuple[SelectionSummary, DataFrame]:
    scan = tree.select(blocks, columns)
    decoded_df = rescale_fixed(scan.read())
    return _log_selection(SelectionSummary(scan.n_rows, decoded_df.schema)), decoded_df


def _build_area_df(
    tree: MonthlyTree, region: Region, start: Instant | None, end: Instant | None
) -> DataFrame:
    start_ts, end_ts = (
        F.lit(bound and as_utc(bound)).cast("timestamp") for bound in (start, end)
    )
    area_columns = {
        "kind": F.lit(region.kind),
        "start_ts": start_ts,
        "end_ts": end_ts,
        **region.envelope.named(),
    }
    return (
        tree.spark.range(1, numPartitions=1).toDF("area_id").withColumns(area_columns)
    )


def _read_overlapping_partitions(
    source: Source,
    bbox: Box,
    start: Instant | None,
    end: Instant | None,
    columns: Columns = "all",
) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    entries = source.index().where(boxes_intersect(Box.of_columns(), bbox))
    if start is not None:
        entries = entries.where(F.col("end_time") >= as_utc(start))
    if end is not None:
        entries = entries.where(F.col("start_time") <= as_utc(end))
    return narrowed(source, bbox, columns, "delta_time").read(entries)
