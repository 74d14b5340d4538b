"""Distance joins: shots within a radius, along lines, and on the same footprint."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import term
from pulsegrid.functions.geometry import (
    TOLERANCE,
    Box,
    Edge,
    boxes_intersect,
    in_box,
    is_valid_radius,
    squared_distance,
)
from pulsegrid.functions.grid import (
    cell_box,
    cell_index,
    cells_between,
    is_valid_position,
)
from pulsegrid.functions.measures import is_quality_shot, get_scale
from pulsegrid.functions.sphere import (
    EARTH_RADIUS_M,
    cartesian_metres,
    great_circle_metres,
)
from pulsegrid.functions.time import DAY_SECONDS, EPOCH_SECONDS, in_window, shot_time
from pulsegrid.operators.cell_join import CellIndex, cover_boxes
from pulsegrid.operators.salting import broadcast_or_salted_join
from pulsegrid.staging import materialize, with_column_evaluated_once


def points_in_discs(
    points: DataFrame, discs: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Join points to the discs that contain them, boundary included, and add the planar ``squared_distance``.

    ``discs`` must have ``lon``, ``lat`` and ``radius_deg``. Its other columns are passed through.
    """
    valid_discs = discs.where(is_valid_radius("radius_deg")).withColumnsRenamed(
        {"lon": "disc_x", "lat": "disc_y"}
    )
    index = CellIndex(
        cover_boxes(valid_discs, Box.around("disc_x", "disc_y", "radius_deg"))
    )
    distance_sq = F.expr(squared_distance("longitude", "latitude", "disc_x", "disc_y"))
    within_radius = distance_sq <= F.expr("radius_deg * radius_deg")
    pairs = index.join(
        points, within_radius if condition is None else within_radius & condition
    )
    return pairs.withColumn("squared_distance", distance_sq).drop(
        "disc_x", "disc_y", "radius_deg"
    )


def points_near_sites(
    points: DataFrame, sites: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Join each shot to every site whose radius contains it, adding ``site_id`` and ``distance_deg``.

    The optional join ``condition`` can reference the site as ``disc_x``, ``disc_y`` and ``radius_deg``.
    """
    discs = sites.where(is_valid_position("lon", "lat")).select(
        "site_id", "lon", "lat", "radius_deg"
    )
    pairs = points_in_discs(points, discs, condition)
    return pairs.withColumn("distance_deg", F.sqrt("squared_distance")).drop(
        "squared_distance"
    )


def points_in_probes(points: DataFrame, probes: DataFrame) -> DataFrame:
    """Join each shot to the ``probe_id`` of every probe whose disc and time range contain it.

    The overall time range and the bounding box of all discs are pushed down to the scan.
    """
    discs = probes.select("probe_id", "lon", "lat", "radius_deg", "start_ts", "end_ts")
    min_time, max_time = discs.selectExpr(
        f"IF(every(start_ts IS NOT NULL), unix_seconds(min(start_ts)) - {EPOCH_SECONDS}, NULL)",
        f"IF(every(end_ts IS NOT NULL), unix_seconds(max(end_ts)) - {EPOCH_SECONDS}, NULL)",
    ).first()
    points = (
        points if min_time is None else points.where(F.col("delta_time") >= min_time)
    )
    points = (
        points if max_time is None else points.where(F.col("delta_time") <= max_time)
    )
    return points_in_discs(points, discs, in_window(shot_time())).drop(
        "start_ts", "end_ts", "squared_distance"
    )


def latest_shot_per_site(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the latest quality shot within each site's radius as of ``surveyed_at``, or nulls if there is none.

    Ties go to the nearest shot. Partial aggregation means each task shuffles only one candidate per site.
    """
    discs = sites.where(
        is_valid_position("lon", "lat") & F.col("surveyed_at").isNotNull()
    ).select(
        "site_id",
        "lon",
        "lat",
        "radius_deg",
        (F.unix_seconds("surveyed_at") - EPOCH_SECONDS).alias("as_of"),
    )
    age = F.col("as_of") - F.col("delta_time")
    candidates = points_in_discs(points.where(is_quality_shot()), discs, age >= 0)
    sort_key = F.struct(
        age.alias("age_seconds"), "squared_distance", "shotnumber", "rh95", "delta_time"
    )
    latest_shots = candidates.groupBy("site_id").agg(F.min(sort_key).alias("best"))
    return sites.join(latest_shots, "site_id", "left").select(
        "site_id",
        "best.shotnumber",
        shot_time("best.delta_time").alias("shot_time"),
        (F.col("best.rh95") * get_scale("rh95")).alias("rh95"),
        "best.age_seconds",
    )


def points_along_lines(
    points: DataFrame, areas: DataFrame, half_width: float = 0.01
) -> DataFrame:
    """Join each shot to every line within ``half_width`` degrees, adding ``area_id`` and ``distance_deg``.

    Each index cell stores only the segments near it.
    """
    margin = half_width + TOLERANCE
    edge = Edge.of_struct("edge")
    lines = cover_boxes(
        areas.where("kind = 'LineString'"), Box.of_columns().widened(margin)
    )
    buffered_cell = cell_box("grid_size", "grid_size").widened(margin)
    cells = with_column_evaluated_once(
        lines,
        "segments",
        f"filter(parts[0], edge -> {boxes_intersect(buffered_cell, edge.box())})",
    )
    bound_aggs = zip(("array_min", "array_min", "array_max", "array_max"), edge.box())
    corridor = Box(
        *(f"{agg}(transform(segments, edge -> {bound}))" for agg, bound in bound_aggs)
    ).widened(margin)
    cells = cells.where("size(segments) > 0").select(
        "area_id", "level", "cell_x", "cell_y", "segments"
    )

    index = CellIndex(cells.withColumns(corridor.named("line_")))
    candidates = index.join(points, F.expr(in_box(Box.of_columns("line_"))))
    distance = f"array_min(transform(segments, edge -> {edge.distance_to('longitude', 'latitude')}))"
    with_distance = with_column_evaluated_once(candidates, "distance_deg", distance)
    return with_distance.where(F.col("distance_deg") <= half_width).select(
        *points.columns, "area_id", "distance_deg"
    )


def repeat_footprints(
    points: DataFrame, metres: float = 25.0, min_days: int = 30
) -> DataFrame:
    """Find pairs of quality shots on the same footprint at least ``min_days`` apart, with their height change.

    Shots are joined on a 3D grid of Earth-centred cubes, so pairs are found across tile borders, the antimeridian
    and the poles. After deduplication, each shot is joined to the sufficiently later days on which a cube was
    visited, and then only to the shots from those days. This avoids comparing shots from the same overpass.
    """
    cube_size = 8 * metres
    search_radius = metres * (1 + 1e-6)
    axes = dict(zip(("space_x", "space_y", "space_z"), cartesian_metres()))
    shot_columns = ("shotnumber", "delta_time", "longitude", "latitude", "rh95")
    shots = materialize(
        points.where(is_quality_shot()).select(*shot_columns).distinct()
    ).withColumns(axes)

    earlier, later = shots, shots.withColumns(
        {axis: cell_index(axis, cube_size) for axis in axes}
    )
    for axis in axes:
        earlier = earlier.withColumn(
            axis,
            cells_between(
                f"{axis} - {term(search_radius)}",
                f"{axis} + {term(search_radius)}",
                cube_size,
            ),
        )
    earlier, later = (
        df.select(F.xxhash64(*axes).alias("cube"), F.struct(*shot_columns).alias(name))
        for df, name in ((earlier, "a"), (later, "b"))
    )
    later = later.withColumn(
        "visit", F.xxhash64("cube", cell_index("b.delta_time", DAY_SECONDS))
    )
    visits = later.groupBy("cube", "visit").agg(
        F.max("b.delta_time").alias("visit_end")
    )
    min_gap, salt = min_days * DAY_SECONDS, F.col("a")
    earlier = materialize(
        broadcast_or_salted_join(
            earlier, visits, "cube", salt, f"visit_end - a.delta_time >= {min_gap}"
        )
    )

    distance = great_circle_metres(
        "a.longitude", "a.latitude", "b.longitude", "b.latitude"
    )
    latitude_filter = f"abs(radians(b.latitude - a.latitude)) <= {term(search_radius / EARTH_RADIUS_M)}"
    return (
        broadcast_or_salted_join(
            earlier,
            later.drop("cube"),
            "visit",
            salt,
            f"{latitude_filter} AND b.delta_time - a.delta_time >= {min_gap}",
        )
        .where(distance <= metres)
        .select(
            F.col("a.shotnumber").alias("shot_before"),
            F.col("b.shotnumber").alias("shot_after"),
            shot_time("a.delta_time").alias("time_before"),
            shot_time("b.delta_time").alias("time_after"),
            F.round(distance, 3).alias("distance_m"),
            (F.expr("int(b.rh95) - a.rh95") * get_scale("rh95")).alias("rh95_change"),
        )
    )
