"""Adaptive spatial partitioning: dense regions get small partitions and empty regions get none."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import term
from pulsegrid.functions.grid import CELL, TILE_DEGREES, cell_columns, is_valid_position
from pulsegrid.staging import prepare_join_side, materialize_with_metrics

DEPTHS_PER_SCAN = 4
QUANTILES = 200

_AXES = ("longitude", "latitude")


def build_quadtree(
    points: DataFrame,
    min_shots: int = 50,
    target_cells: int = 2000,
    max_depth: int = 12,
) -> DataFrame:
    """Subdivide 5-degree tiles while a cell holds more than both ``min_shots`` and ``1 / target_cells`` of all shots.

    Fewer than ``target_cells`` cells can exceed that capacity at any depth. Each scan counts only the descendants
    of those cells, several levels at a time, so the shuffle stays small regardless of table size.
    """
    valid_points = points.where(is_valid_position()).select(*_AXES)
    capacity = max(min_shots, valid_points.count() / target_cells)
    depth, n_shots = F.col("depth"), F.col("n_shots")
    should_split = (n_shots > capacity) & (depth < max_depth)
    sibling_window = Window.partitionBy(
        "depth", *(F.shiftright(axis, 1) for axis in CELL)
    )

    leaves, dense_cells, start_depth = None, None, 0
    while True:
        end_depth = min(max(start_depth - 1, 0) + DEPTHS_PER_SCAN, max_depth)
        shots = valid_points.select(*cell_columns(TILE_DEGREES / 2**end_depth))
        if dense_cells is not None:
            is_descendant = [
                F.shiftright(axis, end_depth - start_depth + 1)
                == F.col(f"crowded_{axis}")
                for axis in CELL
            ]
            shots = shots.join(
                prepare_join_side(dense_cells), is_descendant, "left_semi"
            )
        nodes = (
            shots.groupBy(*CELL)
            .count()
            .withColumn(
                "depth", F.explode(F.sequence(F.lit(start_depth), F.lit(end_depth)))
            )
            .groupBy(
                "depth",
                *(
                    F.expr(f"shiftright({axis}, {end_depth} - depth)").alias(axis)
                    for axis in CELL
                ),
            )
            .agg(F.sum("count").alias("n_shots"))
            .withColumn(
                "reached",
                (depth == 0) | (F.sum(n_shots).over(sibling_window) > capacity),
            )
            .where("reached")
        )
        needs_next_scan = should_split & (depth == end_depth)
        nodes, metrics = materialize_with_metrics(
            nodes, unfinished=F.count_if(needs_next_scan)
        )
        leaves = (
            nodes.where(~should_split)
            if leaves is None
            else leaves.union(nodes.where(~should_split))
        )
        if not metrics["unfinished"]:
            return leaves.select(
                "depth",
                *CELL,
                (TILE_DEGREES / F.pow(2.0, depth)).alias("size_deg"),
                "n_shots",
            )
        dense_cells = nodes.where(needs_next_scan).selectExpr(
            *(f"{axis} AS crowded_{axis}" for axis in CELL)
        )
        start_depth = end_depth + 1


def assign_balanced_chunks(points: DataFrame, n_chunks: int = 32) -> DataFrame:
    """Assign each valid point a ``chunk_id``, so that chunks have similar sizes and disjoint bounding boxes.

    Regions are split along their longer axis until there are enough, as in a k-d tree. Each level takes its split
    values from quantile sketches of all points, in one scan of two columns. Assigning a point to its chunk then
    takes only a few comparisons.
    """
    valid_points = points.where(is_valid_position())
    probabilities = ", ".join(term(i / QUANTILES) for i in range(QUANTILES + 1))
    quantiles = [
        F.expr(f"percentile_approx({axis}, array({probabilities})) AS {axis}")
        for axis in _AXES
    ]

    splits: dict[range, str] = {}
    for _ in range((n_chunks - 1).bit_length()):
        for region in (
            valid_points.groupBy(
                F.expr(f"{_chunk_range_sql(range(n_chunks), splits)} AS ids")
            )
            .agg(*quantiles)
            .collect()
        ):
            ids, axis = range(*region.ids), max(
                _AXES, key=lambda name: region[name][-1] - region[name][0]
            )
            if len(ids) > 1:
                splits[ids] = (
                    f"{axis} <= {term(_find_split_value(region[axis], len(ids) // 2 / len(ids)))}"
                )
    return valid_points.withColumn(
        "chunk_id", F.expr(f"{_chunk_range_sql(range(n_chunks), splits)}[0]")
    )


def _find_split_value(quantiles: list[float], fraction: float) -> float:
    """Return the value whose CDF is closest to ``fraction``. With many ties, the best even split may not be the median."""
    return min(
        quantiles,
        key=lambda value: abs(
            (bisect_right(quantiles, value) - 0.5) / len(quantiles) - fraction
        ),
    )


def _chunk_range_sql(ids: range, splits: dict[range, str]) -> str:
    """Build SQL that applies the split predicates to a point and returns the start and stop of its chunk id range."""
    if ids not in splits:
        return f"array({ids.start}, {ids.stop})"
    mid = len(ids) // 2
    return f"IF({splits[ids]}, {_chunk_range_sql(ids[:mid], splits)}, {_chunk_range_sql(ids[mid:], splits)})"
