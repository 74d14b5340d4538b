"""Exact k-nearest-neighbour search, using branch and bound over a pyramid of cell counts.

The cost of joining every site to all shots within the search distance would scale with the peak shot density.
Instead, the search descends from 1-degree cells to 200-metre cells. At each level, cells known to contain enough
shots give each site an upper bound on distance, and cells beyond it are pruned. Only then are shots read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.columns import term
from pulsegrid.functions.geometry import (
    BOUNDS,
    Box,
    extent,
    max_squared_distance,
    min_squared_distance,
    merged_extent,
    squared_distance,
)
from pulsegrid.functions.grid import CELL, is_valid_position, packed_cell, packed_sql
from pulsegrid.operators.cell_join import GRID_SIZES
from pulsegrid.operators.cells import explode_cells
from pulsegrid.operators.filters import union_selections
from pulsegrid.operators.salting import broadcast_or_salted_join
from pulsegrid.staging import materialize, spread

_SITE_COLUMNS = ("site_id", "site_x", "site_y")


def nearest_shots(
    points: DataFrame, sites: DataFrame, k: int = 5, max_distance: float = 1.0
) -> DataFrame:
    """Return the ``k`` nearest shots within ``max_distance`` planar degrees of each site with a valid position."""
    shots = points.where(is_valid_position()).select(
        "shotnumber",
        "delta_time",
        "longitude",
        "latitude",
        packed_cell(GRID_SIZES[-1]).alias("cell"),
    )
    valid_sites = sites.where(is_valid_position("lon", "lat")).selectExpr(
        "site_id", "lon AS site_x", "lat AS site_y"
    )
    levels = _build_cell_pyramid(shots)
    distance_bounds = _init_distance_bounds(valid_sites, levels, k, max_distance)
    frontier = explode_cells(
        distance_bounds, Box.around("site_x", "site_y", "sqrt(cap)"), GRID_SIZES[0]
    )
    frontier = frontier.selectExpr(
        *_SITE_COLUMNS, f"{packed_sql(*CELL)} AS cell", "cap"
    )
    for cell_size, nodes in zip(GRID_SIZES, levels):
        frontier = materialize(_expand_frontier(frontier, nodes, cell_size, k))
    salt = F.struct("shotnumber", F.spark_partition_id())

    # However many shots share a position, only the first k can appear in the result.
    position_window = Window.partitionBy("longitude", "latitude").orderBy(
        "shotnumber", "delta_time"
    )
    frontier_shots = broadcast_or_salted_join(
        shots, frontier.select("cell").distinct(), "cell", salt, how="left_semi"
    )
    candidates = frontier_shots.withColumn(
        "place", F.row_number().over(position_window)
    ).where(F.col("place") <= k)
    distance_window = Window.partitionBy("site_id").orderBy(
        "squared_distance", "shotnumber", "delta_time"
    )
    return (
        broadcast_or_salted_join(materialize(candidates), frontier, "cell", salt)
        .withColumn(
            "squared_distance",
            F.expr(squared_distance("longitude", "latitude", "site_x", "site_y")),
        )
        .where("squared_distance <= cap")
        .withColumn("neighbour", F.row_number().over(distance_window))
        .where(F.col("neighbour") <= k)
        .select(
            "site_id",
            "neighbour",
            "shotnumber",
            "delta_time",
            F.sqrt("squared_distance").alias("distance_deg"),
        )
    )


def _build_cell_pyramid(shots: DataFrame) -> list[DataFrame]:
    """Return the shot count and minimum bounding box of each non-empty cell, per level from coarse to fine.

    ``cell`` holds the parent cell's key, or the cell's own key at the coarsest level.
    """
    nodes = materialize(
        shots.groupBy("cell").agg(F.count("*").alias("n"), *extent()).drop("cell")
    )
    levels = []
    for parent_size in reversed(GRID_SIZES[:-1]):
        levels.append(
            nodes.select(
                "n", *BOUNDS, packed_cell(parent_size, "xmin", "ymin").alias("cell")
            )
        )
        nodes = levels[-1].groupBy("cell").agg(F.sum("n").alias("n"), *merged_extent())
    return [nodes, *reversed(levels)]


def _init_distance_bounds(
    sites: DataFrame, levels: list[DataFrame], k: int, max_distance: float
) -> DataFrame:
    """Bound each site's squared distance using the cells containing it, which prunes most work in dense regions."""
    site_cell = packed_cell("own_size", "site_x", "site_y")
    nodes = union_selections(
        *(
            level.withColumn("size", F.lit(size))
            for size, level in zip(GRID_SIZES, levels)
        )
    )
    dense_nodes = nodes.where(F.col("n") >= k).withColumn(
        "cell", packed_cell("size", "xmin", "ymin")
    )
    upper_bound = max_squared_distance(Box.of_columns(), "site_x", "site_y")
    site_cells = sites.withColumn(
        "own_size", F.explode(F.lit(list(GRID_SIZES)))
    ).withColumn("cell", site_cell)
    return (
        broadcast_or_salted_join(
            site_cells, dense_nodes, "cell", F.col("site_id"), "size = own_size", "left"
        )
        .transform(spread, "site_id")
        .groupBy(*_SITE_COLUMNS)
        .agg(F.expr(f"least({term(max_distance**2)}, min({upper_bound})) AS cap"))
    )


def _expand_frontier(
    frontier: DataFrame, nodes: DataFrame, cell_size: float, k: int
) -> DataFrame:
    """Expand each site's cells to their children, tighten the squared distance bound ``cap``, and prune beyond it."""
    box = Box.of_columns()
    return (
        broadcast_or_salted_join(frontier, nodes, "cell", F.col("site_id"))
        .withColumn("cell", packed_cell(cell_size, "xmin", "ymin"))
        .selectExpr(
            "*",
            f"{min_squared_distance(box, 'site_x', 'site_y')} AS nearest",
            f"{max_squared_distance(box, 'site_x', 'site_y')} AS farthest",
        )
        .where("nearest <= cap")
        .selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY site_id ORDER BY farthest) >= {k} AS enough",
        )
        .withColumn(
            "cap",
            F.expr(
                "least(cap, min(IF(enough, farthest, NULL)) OVER (PARTITION BY site_id))"
            ),
        )
        .where("nearest <= cap")
        .select(*_SITE_COLUMNS, "cell", "cap")
    )
