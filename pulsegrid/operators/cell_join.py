"""Grid-cell equi-join used by all spatial joins.

Each region is assigned a grid level based on its size, from 1 degree down to about 200 metres, and replicated to
the few cells it overlaps. Each point is joined on its cell key at every level in use. A point has one cell per
level and a region has one level, so each pair matches at most once and no deduplication is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import Sql, term
from pulsegrid.functions.geometry import BOUNDS, WORLD, Box, in_box
from pulsegrid.functions.grid import (
    CELL,
    PACKED_AXIS_BITS,
    cell_box,
    index_sql,
    is_valid_position,
    packed_sql,
)
from pulsegrid.operators.cells import explode_cells
from pulsegrid.operators.salting import find_skewed_keys, salted_join
from pulsegrid.operators.sparse_join import split_by_keys
from pulsegrid.staging import (
    fits_broadcast,
    materialize_with_metrics,
    estimate_hash_table_bytes,
)

# Cell sizes in degrees. They are powers of two, so that indexes and cell edges are exact in doubles.
_BITS_PER_LEVEL = 3
GRID_SIZES = tuple(2.0 ** (-_BITS_PER_LEVEL * level) for level in range(4))
CELLS_ACROSS = 3

_GRID_SIZE_SQL = f"1D / shiftleft(1, {_BITS_PER_LEVEL} * level)"
_LEVEL_SHIFT = 2 * PACKED_AXIS_BITS
_POSITION_COLUMNS = ("longitude", "latitude")


def choose_grid(
    regions: DataFrame, box: Box, cells_across: Sql = CELLS_ACROSS
) -> DataFrame:
    """Add the ``level`` and ``grid_size`` of the finest grid where the box spans at most ``cells_across`` cell widths."""
    west, south, east, north = map(term, box)
    span = f"greatest({east} - {west}, {north} - {south})"
    level = " + ".join(
        f"int({span} <= {term(size)} * {term(cells_across)})" for size in GRID_SIZES[1:]
    )
    return regions.selectExpr("*", f"{level} AS level").selectExpr(
        "*", f"{_GRID_SIZE_SQL} AS grid_size"
    )


def cover_boxes(regions: DataFrame, box: Box) -> DataFrame:
    """Return one row per region and cell overlapped by its bounding box, as input for ``CellIndex``."""
    return explode_cells(
        choose_grid(regions, box), box.clamped_into(WORLD), "grid_size"
    )


class CellIndex:
    """Spatial index of regions by grid cell, materialized once as ``cells`` with a size estimate per level.

    The levels with the least data are broadcast, as many as fit together, so points are not shuffled for them. The
    rest use a sort-merge join on the cell key, with skewed cells salted. Before that shuffle, Bloom filters drop points
    in cells with no region and regions in cells with no point. The overall bounding box is pushed down to the scan.
    """

    def __init__(self, cells: DataFrame):
        """``cells`` must have ``level``, ``cell_x``, ``cell_y`` and any columns needed by join conditions or output."""
        cells = cells.drop("grid_size")
        bounds = {
            name: F.expr(f"{name[1:]}({edge})")
            for name, edge in zip(BOUNDS, cell_box(_GRID_SIZE_SQL, _GRID_SIZE_SQL))
        }
        size_metrics = {
            f"bytes_{level}": estimate_hash_table_bytes(cells, f"level = {level}")
            for level in range(len(GRID_SIZES))
        }
        self.cells, metrics = materialize_with_metrics(cells, **size_metrics, **bounds)
        self._extent = Box(*(metrics[name] or 0.0 for name in BOUNDS))

        bytes_by_level = {
            level: metrics[name]
            for level, name in enumerate(size_metrics)
            if metrics[name]
        } or {0: 0}
        levels = sorted(bytes_by_level, key=bytes_by_level.get)
        n_broadcast = sum(
            fits_broadcast(cells, total)
            for total in accumulate(map(bytes_by_level.get, levels))
        )
        self._broadcast_levels = levels[:n_broadcast]
        self._merged_levels = levels[n_broadcast:]
        if self._merged_levels:
            occupied_cells = (
                self._regions(self._merged_levels).select("grid_cell").distinct()
            )
            self._occupied, occupancy_metrics = materialize_with_metrics(
                occupied_cells, n_cells=F.count("*")
            )
            self._n_occupied = occupancy_metrics["n_cells"]

    @property
    def is_broadcast(self) -> bool:
        return not self._merged_levels

    def join(
        self,
        points: DataFrame,
        condition: Column,
        x: str = "longitude",
        y: str = "latitude",
    ) -> DataFrame:
        """Join points with valid positions to the regions that cover ``x``, ``y`` and satisfy ``condition``."""
        candidates = points.where(is_valid_position()).where(in_box(self._extent, x, y))
        strategies = (self._look_up, self._broadcast_levels), (
            self._merge,
            self._merged_levels,
        )
        results = (
            join_fn(_explode_cell_keys(candidates, levels, x, y), levels, condition)
            for join_fn, levels in strategies
            if levels
        )
        return reduce(DataFrame.union, results)

    def thin(self, points: DataFrame, condition: Column) -> DataFrame:
        """Anti-join points with valid positions against the broadcast levels on ``condition``, without a shuffle."""
        unmatched = points.where(is_valid_position())
        for level in self._broadcast_levels:
            probes = unmatched.withColumn(
                "grid_cell", F.expr(_point_key_sql(level, *_POSITION_COLUMNS))
            )
            unmatched = self._look_up(probes, [level], condition, "left_anti")
        return unmatched

    def _regions(self, levels: Sequence[int]) -> DataFrame:
        cells = self.cells.where(F.col("level").isin(*levels))
        return cells.withColumn("grid_cell", F.expr(_key("level", *CELL))).drop(
            "level", *CELL
        )

    def _look_up(
        self,
        probes: DataFrame,
        levels: Sequence[int],
        condition: Column,
        how: str = "inner",
    ) -> DataFrame:
        cells = F.broadcast(
            self._regions(levels).withColumnRenamed("grid_cell", "region_cell")
        )
        return probes.join(
            cells, F.expr("grid_cell = region_cell") & condition, how
        ).drop("grid_cell", "region_cell")

    def _merge(
        self, probes: DataFrame, levels: Sequence[int], condition: Column
    ) -> DataFrame:
        cells = self._regions(levels)
        probes, _ = split_by_keys(probes, self._occupied, self._n_occupied)
        if probes.isStreaming:
            # Streaming points cannot be counted up front, so estimate their skew from the region distribution.
            skewed_keys = find_skewed_keys(cells, cells, "grid_cell")
        else:
            probe_counts, metrics = materialize_with_metrics(
                probes.groupBy("grid_cell").count(), n_cells=F.count("*")
            )
            cells, _ = split_by_keys(
                cells, probe_counts.select("grid_cell"), metrics["n_cells"]
            )
            skewed_keys = find_skewed_keys(
                probe_counts, cells, "grid_cell", weight="count"
            )
        salt = F.xxhash64(*_POSITION_COLUMNS, F.spark_partition_id())
        return salted_join(
            probes, cells, "grid_cell", skewed_keys, salt, condition, "inner"
        ).drop("grid_cell")


def _explode_cell_keys(
    points: DataFrame, levels: Sequence[int], x: str, y: str
) -> DataFrame:
    keys = ", ".join(_point_key_sql(level, x, y) for level in levels)
    return points.selectExpr("*", f"explode(array({keys})) AS grid_cell")


def _key(level: object, cell_x: str, cell_y: str) -> str:
    return f"shiftleft(bigint({level}), {_LEVEL_SHIFT}) | {packed_sql(cell_x, cell_y)}"


def _point_key_sql(level: int, x: str, y: str) -> str:
    return _key(level, index_sql(x, GRID_SIZES[level]), index_sql(y, GRID_SIZES[level]))
