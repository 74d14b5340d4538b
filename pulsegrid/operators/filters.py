"""Row filters and column selection. Predicates use stored values and keys so they push down to the Parquet scan."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.fields import REDUCED_COLUMNS
from pulsegrid.functions.columns import ColumnOrName
from pulsegrid.functions.geometry import Box, in_box
from pulsegrid.functions.grid import TILE_KEYS, parse_tile_name
from pulsegrid.functions.time import EPOCH, Instant, as_utc, month_start
from pulsegrid.layout import ALL_KEYS, MONTHLY_TILES, YEARLY_TILES, Layout

Columns = str | Sequence[str]


def resolve_columns(available: Sequence[str], columns: Columns) -> list[str]:
    """Expand ``all`` or ``*``, ``reduced``, names, and ranges like ``beamname:night_flag`` to a list of names.

    For layouts without 5-degree tiles, the layout's partition keys replace the tile keys in the reduced set.
    """
    available, reduced = list(available), REDUCED_COLUMNS
    if "lon" not in available:
        reduced = [name for name in reduced if name not in TILE_KEYS] + [
            key for key in available if key in ALL_KEYS
        ]
    presets = {"all": available, "*": available, "reduced": reduced}
    selected = []
    for entry in [columns] if isinstance(columns, str) else columns:
        names = presets.get(entry) or entry.split(":", 1)
        unknown = [name for name in names if name not in available]
        if unknown:
            raise ValueError(f"Unknown columns: {', '.join(unknown)}.")
        if ":" in entry:
            first, last = sorted(map(available.index, names))
            names = available[first : last + 1]
        selected.extend(names)
    if not selected:
        raise ValueError("Select at least one column.")
    return list(dict.fromkeys(selected))


def select_columns(points: DataFrame, columns: Columns = "reduced") -> DataFrame:
    return points.select(*resolve_columns(points.columns, columns))


def filter_bbox(points: DataFrame, box: Box, edges: bool = True) -> DataFrame:
    """Filter points to a bounding box. ``edges=False`` excludes points on the boundary."""
    inside = points.where(in_box(box))
    if edges:
        return inside
    return inside.where(
        ~F.col("longitude").isin(box.xmin, box.xmax)
        & ~F.col("latitude").isin(box.ymin, box.ymax)
    )


def filter_half_open(points: DataFrame, box: Box) -> DataFrame:
    """Filter points to a box, excluding its east and north edges so that adjacent boxes share no points."""
    return points.where(in_box(box)).where(
        (F.col("longitude") < box.xmax) & (F.col("latitude") < box.ymax)
    )


def filter_years(df: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter rows to the given year partitions, which need not be consecutive."""
    return df.where(F.col("year").isin(list(years)))


def filter_tile_ids(
    points: DataFrame, tiles: Iterable[str], layout: Layout = MONTHLY_TILES
) -> DataFrame:
    """Filter points by tile name, and by tile bounds to prune the scan when ``tile`` is not a partition column."""
    tiles = list(tiles)
    corners = filter(None, map(parse_tile_name, tiles))
    box_predicates = (
        in_box(Box(x, y, x + layout.cell_lon, y + layout.cell_lat)) for x, y in corners
    )
    return points.where(F.col("tile").isin(tiles)).where(
        " OR ".join(["false", *box_predicates])
    )


def filter_cell_range(
    df: DataFrame, box: Box, layout: Layout = YEARLY_TILES
) -> DataFrame:
    """Filter rows to the cell partitions between the box's corners, snapped to the grid."""
    axes = zip(
        layout.stored_corner(),
        layout.key_steps,
        (layout.cell_lon, layout.cell_lat),
        box[:2],
        box[2:],
    )
    for key, step, size, low, high in axes:
        df = df.where(
            (key >= math.floor(low / size) * step)
            & (key < (math.floor(high / size) + 1) * step)
        )
    return df


def filter_month_range(
    points: DataFrame, start: Instant, end: Instant, layout: Layout = MONTHLY_TILES
) -> DataFrame:
    """Filter points to the month or year partitions from ``start`` to ``end``, inclusive.

    Month keys derive from shot times, so times are filtered too, which prunes when month is not a partition column.
    """
    if layout.period_months is None:
        return points
    start, end = as_utc(start), as_utc(end)
    points = points.where(F.col("year").between(start.year, end.year))
    if layout.time_grain == "year":
        return points
    points = points.where(
        layout.stored_period().between(
            *(bound.year * 12 + bound.month - 1 for bound in (start, end))
        )
    )
    return filter_time_range(
        filter_time_range(points, month_start(start), inclusive=True),
        end=month_start(end, 1),
    )


def filter_time_range(
    points: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Filter shots to ``start < time < end``, including both bounds if ``inclusive``. Either bound is optional."""
    seconds = F.col("delta_time")
    if start is not None:
        offset = (as_utc(start) - EPOCH).total_seconds()
        points = points.where(
            seconds >= math.ceil(offset) if inclusive else seconds > math.floor(offset)
        )
    if end is not None:
        offset = (as_utc(end) - EPOCH).total_seconds()
        points = points.where(
            seconds <= math.floor(offset) if inclusive else seconds < math.ceil(offset)
        )
    return points


def preview(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int = 6
) -> DataFrame:
    """Return the first ``limit`` rows in sort order, numbered in ``row_no``. Each task emits only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def union_selections(*selections: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), selections
    )
