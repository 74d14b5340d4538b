"""Exact point-in-polygon filters and joins, for a single polygon or a table of polygons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import term
from pulsegrid.functions.geometry import (
    TOLERANCE,
    Box,
    Edge,
    contains,
    edges_in_band,
    in_box,
    is_inside,
    boundary_intersects_box,
    ray_crossing_score,
)
from pulsegrid.functions.grid import cell_box, cells_between
from pulsegrid.functions.time import in_window, shot_time
from pulsegrid.operators.areas import IS_POLYGON
from pulsegrid.operators.cell_join import CELLS_ACROSS, CellIndex, choose_grid
from pulsegrid.operators.salting import broadcast_or_salted_join
from pulsegrid.operators.sparse_join import sparse_join
from pulsegrid.region import Region
from pulsegrid.staging import (
    max_broadcast_rows,
    with_optimization_barrier,
    materialize,
    materialize_with_metrics,
    spread,
    with_column_evaluated_once,
)

MAX_STRIPS_PER_CELL = 4096

# Above this many edges, the unrolled expression exceeds the JVM's method size limit for JIT compilation.
MAX_UNROLLED_EDGES = 8

# Crossing counts for the polygon parts in a strip are packed into one integer, with this many bits per part.
_LANE_BITS = 4
_EDGE_ROW_WORDS = 9

# Pads a strip's unused edge slots. It lies west of all valid longitudes, so no ray crosses it.
_PADDING_EDGE = dict.fromkeys(Edge._fields, "-360D") | {"lane": "0"}

_ENVELOPE = Box.of_columns("area_")
_STRIP_COLUMNS = ("band_id", "strip_height", "first_strip", "strips", "edge_rows")
_STRIP_NUMBER_SQL = "int(floor(latitude / strip_height) - first_strip)"
_STRIP_ID_SQL = "struct(band_id, strip_number) AS strip_id"
_POSITION_COLUMNS = ["longitude", "latitude"]
_STRIP_POSITION_KEY = ["band_id", "strip_number", *_POSITION_COLUMNS]


class PolygonIndex:
    """Spatial index that keeps point-in-polygon tests cheap regardless of vertex count.

    Cells outside a polygon are dropped, and interior cells match every point. Boundary cells are split into
    horizontal strips, and a point is tested only against the edges that intersect its strip. Most strips have few
    edges, which are stored inline and tested with unrolled arithmetic. A *dense* strip stores one row per edge:
    positions are joined to those rows and their ray crossings are summed. Neither path needs a per-point loop.
    """

    def __init__(self, areas: DataFrame, carry: Sequence[str] = ()):
        """Build the index. ``carry`` lists the area columns, besides ``area_id``, needed in conditions or results."""
        is_dense = f"size(flatten(strip)) > {MAX_UNROLLED_EDGES}"
        edge_rows = (
            f"size(flatten(flatten(filter(strips, strip -> {is_dense})))) AS edge_rows"
        )
        bands, metrics = materialize_with_metrics(
            _build_bands(areas, carry).selectExpr("*", edge_rows),
            n_edges=F.sum("edge_rows"),
        )
        self._n_edges = metrics["n_edges"]

        cell = cell_box("grid_size", "grid_size")
        # Narrow polygons have almost no interior cells, so skip the intersection test for them.
        on_boundary = f"xmax - xmin <= 2 * grid_size OR {boundary_intersects_box('band', cell.widened(TOLERANCE))}"
        edge_with_lane = f"struct({', '.join(f'edge.{field} AS {field}' for field in Edge._fields)}, part * {_LANE_BITS} AS lane)"
        inline_edges = f"flatten(transform(strip, (edges, part) -> transform(edges, edge -> {edge_with_lane})))"
        inlined_bands = with_column_evaluated_once(
            bands,
            "strips",
            f"transform(strips, strip -> IF({is_dense}, NULL, {inline_edges}))",
        )
        cells = inlined_bands.withColumn(
            "cell_x", cells_between("xmin", "xmax", "grid_size")
        )
        self._index = CellIndex(
            with_column_evaluated_once(cells, "on_outline", on_boundary)
            .where(f"on_outline OR {contains('band', cell.xmin, cell.ymin)}")
            .withColumns(
                {
                    **Box.of_columns().named("area_"),
                    "strips": F.expr("IF(on_outline, strips, NULL)"),
                }
            )
            .select(
                "area_id",
                *carry,
                "level",
                "cell_x",
                "cell_y",
                *_ENVELOPE,
                *_STRIP_COLUMNS,
            )
        )
        self._crowded_index = self._index
        if self._n_edges and not self._index.is_broadcast:
            # Finding positions in dense strips needs only the cells with such strips, and no edge data.
            dense_cells = self._index.cells.where(
                "exists(strips, strip -> strip IS NULL)"
            )
            empty_strips = F.expr("transform(strips, strip -> slice(strip, 1, 0))")
            self._crowded_index = CellIndex(
                dense_cells.withColumn("strips", empty_strips)
            )

        dense_strips = bands.selectExpr(
            "band_id", "posexplode(strips) AS (strip_number, strip)"
        ).where(is_dense)
        parts = dense_strips.selectExpr(
            _STRIP_ID_SQL, "posexplode(strip) AS (part, edges)"
        )
        self._edges = parts.selectExpr("strip_id", "part", "inline(edges)")

    def join(self, points: DataFrame, condition: Column | None = None) -> DataFrame:
        """Join each point to every area that contains it and satisfies ``condition``.

        Dense strips require an extra pass over the positions, so ``points`` must not be streaming if any exist.
        Filter the points before joining: filters on the result are not pushed down to their scan.
        """
        candidates = _candidates(self._index, points, condition)
        if self._n_edges:
            dense_candidates = _candidates(self._crowded_index, points, condition)
            dense_candidates = dense_candidates.where(
                "edge_rows > 0 AND strip_number IS NOT NULL"
            ).select(*_STRIP_POSITION_KEY)
            candidates = sparse_join(
                candidates,
                self._outside(dense_candidates),
                _STRIP_POSITION_KEY,
                "left_anti",
            ).select(candidates["*"])
        return _refine_candidates(
            candidates.drop(*_ENVELOPE, *_STRIP_COLUMNS, "strip_number")
        )

    def exclude(self, points: DataFrame) -> DataFrame:
        """Return the points with valid positions that lie outside every area.

        Points in interior cells of broadcast grids are dropped first. The remaining positions are joined to the
        index once, and each full row is shuffled at most once, for the anti join against the covered positions.
        """
        remaining = self._index.thin(
            points, F.expr(f"strips IS NULL AND {in_box(_ENVELOPE)}")
        )
        covered = (
            self.join(remaining.select(*_POSITION_COLUMNS))
            .select(*_POSITION_COLUMNS)
            .distinct()
        )
        return sparse_join(remaining, covered, _POSITION_COLUMNS, "left_anti").select(
            remaining["*"]
        )

    def _outside(self, positions: DataFrame) -> DataFrame:
        """Return distinct dense-strip positions that lie on no edge and have an even crossing count for every part."""
        positions = spread(positions.distinct(), *_STRIP_POSITION_KEY).selectExpr(
            "*", _STRIP_ID_SQL
        )
        if self._n_edges <= max_broadcast_rows(positions, n_columns=_EDGE_ROW_WORDS):
            pairs = positions.join(F.broadcast(self._edges), "strip_id")
        else:
            pairs = broadcast_or_salted_join(
                materialize(positions),
                self._edges,
                "strip_id",
                F.struct(*_POSITION_COLUMNS),
            )
        part_scores = pairs.groupBy(*_STRIP_POSITION_KEY, "part").agg(
            F.expr(f"sum({ray_crossing_score(Edge(*Edge._fields))}) AS score")
        )
        containment = part_scores.groupBy(*_STRIP_POSITION_KEY).agg(
            F.expr(f"any({is_inside('score')}) AS inside")
        )
        return containment.where("NOT inside").drop("inside")


def points_in_areas(
    points: DataFrame, areas: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join each shot to the ``area_id`` of every polygon area that contains it within the area's time window.

    ``carry`` lists additional area columns to include in the result.
    """
    window_columns = ("start_ts", "end_ts")
    return (
        PolygonIndex(areas, [*window_columns, *carry])
        .join(points, in_window(shot_time()))
        .drop(*window_columns)
    )


def points_outside_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the points with valid positions that lie outside every polygon area."""
    return PolygonIndex(areas).exclude(points)


def clip_polygon(points: DataFrame, region: Region) -> DataFrame:
    """Return the points inside a polygon or on its boundary. The envelope filter is pushed down to the scan."""
    if not region.filled:
        raise ValueError(
            f"Only a Polygon or MultiPolygon can clip points, not a {region.kind}."
        )
    candidates = points.where(in_box(region.envelope))
    if region.n_edges <= MAX_UNROLLED_EDGES:
        return candidates.where(contains(region.parts))
    columns = {
        "kind": F.lit(region.kind),
        "n_positions": F.lit(region.n_edges),
        "parts": F.expr(region.parts_sql()),
    }
    area = (
        points.sparkSession.range(0, 1, 1, 1)
        .toDF("area_id")
        .withColumns({**columns, **region.envelope.named()})
    )
    inside = PolygonIndex(area).join(
        candidates.withColumnRenamed("area_id", "own_area_id")
    )
    return inside.drop("area_id").toDF(*points.columns)


def _candidates(
    index: CellIndex, points: DataFrame, condition: Column | None
) -> DataFrame:
    """Join points to areas by cell and envelope, adding ``near_edges`` or, for dense strips, ``strip_number``."""
    in_envelope = F.expr(in_box(_ENVELOPE))
    pairs = index.join(
        points, in_envelope if condition is None else in_envelope & condition
    )
    near_edges = f"get(strips, {_STRIP_NUMBER_SQL})"
    dense_strip_number = f"IF(strips IS NOT NULL AND {near_edges} IS NULL, {_STRIP_NUMBER_SQL}, NULL) AS strip_number"
    return pairs.selectExpr("*", f"{near_edges} AS near_edges", dense_strip_number)


def _refine_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates that pass the ray-casting test against ``near_edges``, or need no test because it is null.

    The JVM does not JIT-compile methods over 8,000 bytes, so optimization barriers separate the join, the unpacking
    of edges into non-nullable columns, and each half of the test.
    """
    slots = [
        {field: f"edge_{n}_{field}" for field in _PADDING_EDGE}
        for n in range(MAX_UNROLLED_EDGES)
    ]
    edge_columns = [
        f"coalesce(get(near_edges, {n}).{field}, {_PADDING_EDGE[field]}) AS {name}"
        for n, slot in enumerate(slots)
        for field, name in slot.items()
    ]
    scores = [
        f"shiftleft({ray_crossing_score(Edge(*map(slot.get, Edge._fields)))}, {slot['lane']})"
        for slot in slots
    ]
    first_half = " + ".join(scores[: len(scores) // 2])
    second_half = " + ".join(scores[len(scores) // 2 :])
    lane_offsets = range(0, MAX_UNROLLED_EDGES * _LANE_BITS, _LANE_BITS)
    df = with_optimization_barrier(candidates).selectExpr(
        "* EXCEPT (near_edges)", "near_edges IS NULL AS near_no_edge", *edge_columns
    )
    df = with_optimization_barrier(df).selectExpr("*", f"{first_half} AS edge_score")
    inside = with_optimization_barrier(df).where(
        f"near_no_edge OR {is_inside(f'edge_score + {second_half}', lane_offsets)}"
    )
    return inside.drop(
        "near_no_edge",
        "edge_score",
        *(name for slot in slots for name in slot.values()),
    )


def _build_bands(areas: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Build one row per area and grid row, with its intersecting edges in ``band`` and per-strip edges in ``strips``.

    Edges are exploded to one row per band they intersect, so the work is linear and large polygons are
    distributed across tasks.
    """
    # Scale the strip count with the square root of the vertex count to balance indexing and lookup costs.
    target_strips = (
        f"IF(n_positions <= {MAX_UNROLLED_EDGES}, 0, 1.5D * sqrt(n_positions))"
    )
    strips_per_cell = f"least(greatest({target_strips} * grid_size / (ymax - ymin + {term(TOLERANCE)}), 1), {MAX_STRIPS_PER_CELL})"
    # Tests cost more as the vertex count grows, so use a finer grid to let more points skip them.
    cells_across = f"greatest({CELLS_ACROSS}, sqrt(n_positions) / 2)"
    polygons = choose_grid(
        areas.where(IS_POLYGON), Box.of_columns(), cells_across
    ).selectExpr(
        "*",
        f"grid_size / pow(2, ceil(log2({strips_per_cell}))) AS strip_height",
        "monotonically_increasing_id() AS shape",
    )
    area_columns = [
        "area_id",
        "shape",
        *carry,
        *Box._fields,
        "level",
        "grid_size",
        "strip_height",
    ]
    edge_bbox = (
        Edge.of_struct("edge").box().widened(TOLERANCE).clamped_into(Box.of_columns())
    )
    edges = polygons.selectExpr(*area_columns, "posexplode(parts) AS (part, edges)")
    edges = edges.selectExpr(*area_columns, "part", "explode(edges) AS edge")
    edges = spread(
        edges.withColumn(
            "cell_y", cells_between(edge_bbox.ymin, edge_bbox.ymax, "grid_size")
        ),
        "area_id",
        "cell_y",
    )
    parts = edges.groupBy(*area_columns, "cell_y", "part").agg(
        F.collect_list("edge").alias("edges")
    )
    bands = parts.groupBy(*area_columns, "cell_y").agg(
        F.collect_list("edges").alias("band")
    )

    cell = cell_box("grid_size", "grid_size")
    first_strip = f"floor(greatest(ymin, {cell.ymin}) / strip_height)"
    last_strip = (
        f"least(floor(ymax / strip_height), floor({cell.ymax} / strip_height) - 1)"
    )
    strip_edges = edges_in_band(
        "band", "strip * strip_height", "(strip + 1) * strip_height"
    )
    strips = f"transform(sequence(first_strip, {last_strip}), strip -> {strip_edges}) AS strips"
    bands_with_id = bands.selectExpr(
        "*", f"{first_strip} AS first_strip", "monotonically_increasing_id() AS band_id"
    )
    return bands_with_id.selectExpr("*", strips)
