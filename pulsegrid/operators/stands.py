"""Forest stand detection: contiguous patches of forested cells and dense clusters of tall shots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import term
from pulsegrid.functions.geometry import (
    TOLERANCE,
    Box,
    extent,
    max_squared_distance,
    min_squared_distance,
    squared_distance,
)
from pulsegrid.functions.grid import (
    PACKED_AXIS_BITS,
    is_valid_position,
    packed_cell,
    unpack_cell,
)
from pulsegrid.functions.measures import is_quality_shot, masked, get_scale
from pulsegrid.operators.cell_join import CellIndex, cover_boxes
from pulsegrid.operators.components import label_components
from pulsegrid.staging import prepare_join_side, materialize

POINTS_PER_BUCKET = 512

_POSITION_COLUMNS = ["longitude", "latitude"]
_FORWARD_NEIGHBOUR_OFFSETS = [
    (dx << PACKED_AXIS_BITS) + dy for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
]


def find_forest_patches(
    points: DataFrame, cell_size: float = 0.01, min_cover: int = 3000
) -> DataFrame:
    """Find 8-connected patches of cells whose mean stored cover is at least ``min_cover``.

    Each patch is identified by its minimum cell, ordered by ``cell_x`` and then ``cell_y``.
    """
    forest_cells = materialize(
        points.where(is_valid_position() & masked("cover").isNotNull())
        .groupBy(packed_cell(cell_size).alias("cell"))
        .agg(F.count("*").alias("n"), F.sum("cover").alias("total_cover"))
        .where(F.col("total_cover") >= F.col("n") * min_cover)
    )
    offsets = forest_cells.select(
        F.col("cell").alias("a"),
        F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("step"),
    )
    edges = offsets.withColumn("b", F.col("a") + F.col("step")).join(
        forest_cells.select(F.col("cell").alias("b")), "b", "left_semi"
    )
    return (
        label_components(forest_cells, edges)
        .groupBy(*unpack_cell("component"))
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n").alias("n_shots"),
            (F.sum("total_cover") / F.sum("n") * get_scale("cover")).alias(
                "mean_cover"
            ),
        )
    )


def cluster_tall_shots(
    points: DataFrame,
    min_height: int = 12000,
    radius: float = 0.002,
    min_neighbours: int = 4,
) -> DataFrame:
    """Cluster the distinct positions of quality shots whose stored ``rh95`` is at least ``min_height``."""
    return cluster_dbscan(
        points.where(is_quality_shot() & (F.col("rh95") >= min_height)),
        radius,
        min_neighbours,
    )


def cluster_dbscan(points: DataFrame, radius: float, min_neighbours: int) -> DataFrame:
    """Run exact DBSCAN (Ester et al., 1996) on distinct positions, classifying each as core, border or noise.

    Cells are small enough that all points in a cell are neighbours. Clusters are therefore connected components
    of cells, and point pairs are never materialized. Each cluster is labelled by its minimum core point, and a
    border point takes the minimum label among its neighbouring core points.
    """
    positions = points.where(is_valid_position()).select(*_POSITION_COLUMNS).distinct()
    positions = materialize(positions.withColumn("cell", packed_cell(radius / 1.5)))
    neighbour_counts = materialize(_count_neighbours(positions, radius))
    is_core = F.col("n_neighbours") >= min_neighbours
    core_points = neighbour_counts.where(is_core)

    # Core points only need the edge between the two cells, and only in one direction.
    core_neighbours = _find_neighbours(
        neighbour_counts, core_points, radius, ~is_core | F.expr("cell < bundle_cell")
    )
    border_columns = (
        F.when(~is_core, F.col(name)).alias(name) for name in _POSITION_COLUMNS
    )
    adjacency = materialize(
        core_neighbours.select(*border_columns, "cell", "bundle_cell").distinct()
    )
    edges = adjacency.where("longitude IS NULL").selectExpr(
        "cell AS a", "bundle_cell AS b"
    )

    cells = core_points.groupBy("cell").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("least")
    )
    cells = materialize(label_components(cells, edges))
    labels = cells.join(
        cells.groupBy("component").agg(F.min("least").alias("name")), "component"
    )
    point_cells = core_points.select(*_POSITION_COLUMNS, "cell").union(
        adjacency.dropna().select(*_POSITION_COLUMNS, "bundle_cell")
    )
    assignments = (
        point_cells.join(labels, "cell")
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min("name").alias("name"))
    )
    return neighbour_counts.join(assignments, _POSITION_COLUMNS, "left").select(
        *_POSITION_COLUMNS,
        "n_neighbours",
        F.when(is_core, "core")
        .when(F.col("name").isNotNull(), "border")
        .otherwise("noise")
        .alias("role"),
        F.col("name.longitude").alias("cluster_lon"),
        F.col("name.latitude").alias("cluster_lat"),
    )


def _count_neighbours(positions: DataFrame, radius: float) -> DataFrame:
    neighbours = _find_neighbours(positions, positions, radius, F.lit(True))
    return neighbours.groupBy(*_POSITION_COLUMNS, "cell").agg(
        F.sum("n_found").alias("n_neighbours")
    )


def _find_neighbours(
    points: DataFrame, candidates: DataFrame, radius: float, condition: Column
) -> DataFrame:
    """Join points to candidates within ``radius``. Each row represents ``n_found`` neighbours in ``bundle_cell``.

    A bucket entirely within the radius yields one row and is not exploded, avoiding pairwise comparisons in
    dense clusters.
    """
    box = Box.of_columns()
    radius_sq = term(radius * radius)
    box_intersects_radius = F.expr(
        f"{min_squared_distance(box, *_POSITION_COLUMNS)} <= {radius_sq}"
    )
    box_within_radius = (
        f"{max_squared_distance(box, *_POSITION_COLUMNS)} <= {radius_sq}"
    )
    return (
        _build_bucket_index(candidates, radius)
        .join(points, condition & box_intersects_radius)
        .selectExpr("*", f"IF({box_within_radius}, size(members), 1) AS n_found")
        .selectExpr(
            "*", f"explode_outer(IF({box_within_radius}, NULL, members)) AS member"
        )
        .where(
            f"member IS NULL OR {squared_distance('member.longitude', 'member.latitude', *_POSITION_COLUMNS)} <= {radius_sq}"
        )
    )


def _build_bucket_index(positions: DataFrame, radius: float) -> CellIndex:
    """Index each cell's points as buckets with bounding boxes. Dense cells are split into several buckets."""
    n_buckets = F.ceil(F.count("*") / POINTS_PER_BUCKET).alias("splits")
    dense_cells = positions.groupBy("cell").agg(n_buckets).where("splits > 1")
    bucket_id = F.pmod(F.xxhash64(*_POSITION_COLUMNS), F.col("splits"))
    buckets = (
        positions.join(prepare_join_side(dense_cells), "cell", "left")
        .groupBy(F.col("cell").alias("bundle_cell"), bucket_id.alias("split"))
        .agg(F.collect_list(F.struct(*_POSITION_COLUMNS)).alias("members"), *extent())
    )
    return CellIndex(
        cover_boxes(buckets.drop("split"), Box.of_columns().widened(radius + TOLERANCE))
    )
