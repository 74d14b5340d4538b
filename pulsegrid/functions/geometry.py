"""Planar geometry in degrees, built as composable Spark SQL strings for ``where`` and ``expr``.

A geometry is an array of *parts*, each an array of edges: one part per polygon with the edges of all its rings,
one part for a line, and one zero-length edge for a point.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.columns import ColumnOrName, Sql, term

# Well above floating-point rounding error and well below coordinate precision. Coarse filters are padded by this
# amount so they never reject a row that the exact predicate would accept.
TOLERANCE = 1e-9

_ON_RING = 1 << 32


class Box(NamedTuple):
    """A bounding box with inclusive bounds, given as numbers or SQL expressions."""

    xmin: Sql
    ymin: Sql
    xmax: Sql
    ymax: Sql

    @classmethod
    def of_columns(cls, prefix: str = "") -> Box:
        return cls(*(prefix + name for name in cls._fields))

    @classmethod
    def around(cls, x: Sql, y: Sql, radius: Sql) -> Box:
        """Return the bounding box of a circle, padded to allow for rounding error."""
        return cls(x, y, x, y).widened(radius).widened(TOLERANCE)

    def widened(self, margin: Sql) -> Box:
        if any(isinstance(value, str) for value in (*self, margin)):
            return Box(
                *(
                    f"{term(bound)} {sign} {term(margin)}"
                    for bound, sign in zip(self, "--++")
                )
            )
        return Box(
            self.xmin - margin,
            self.ymin - margin,
            self.xmax + margin,
            self.ymax + margin,
        )

    def nearest_to(self, x: Sql, y: Sql) -> tuple[str, str]:
        """Return the point in this box nearest to ``(x, y)``."""
        west, south, east, north = map(term, self)
        return (
            f"least(greatest({term(x)}, {west}), {east})",
            f"least(greatest({term(y)}, {south}), {north})",
        )

    def clamped_into(self, outer: Box) -> Box:
        return Box(
            *outer.nearest_to(self.xmin, self.ymin),
            *outer.nearest_to(self.xmax, self.ymax),
        )

    def named(self, prefix: str = "") -> dict[str, Column]:
        """Return the bounds as a column mapping for ``DataFrame.withColumns``."""
        return {
            prefix + name: F.expr(term(bound))
            for name, bound in zip(self._fields, self)
        }


class Edge(NamedTuple):
    """A directed line segment whose endpoint coordinates are numbers or SQL expressions."""

    x1: Sql
    y1: Sql
    x2: Sql
    y2: Sql

    @classmethod
    def of_struct(cls, name: str) -> Edge:
        return cls(*(f"{name}.{field}" for field in cls._fields))

    def box(self) -> Box:
        x1, y1, x2, y2 = map(term, self)
        return Box(
            f"least({x1}, {x2})",
            f"least({y1}, {y2})",
            f"greatest({x1}, {x2})",
            f"greatest({y1}, {y2})",
        )

    def side(self, x: Sql, y: Sql) -> str:
        """Return the cross product: positive if the point is left of the edge, negative if right, zero if collinear."""
        x1, y1, x2, y2 = map(term, self)
        return (
            f"({x2} - {x1}) * ({term(y)} - {y1}) - ({y2} - {y1}) * ({term(x)} - {x1})"
        )

    def distance_to(self, x: Sql, y: Sql) -> str:
        """Return the shortest distance from a point to this edge. Zero-length edges are supported."""
        x, y, x1, y1, x2, y2 = map(term, (x, y, *self))
        return f"""CASE
            WHEN ({x} - {x1}) * ({x2} - {x1}) + ({y} - {y1}) * ({y2} - {y1}) <= 0
                THEN sqrt({squared_distance(x, y, x1, y1)})
            WHEN ({x} - {x2}) * ({x2} - {x1}) + ({y} - {y2}) * ({y2} - {y1}) >= 0
                THEN sqrt({squared_distance(x, y, x2, y2)})
            ELSE abs({self.side(x, y)}) / hypot({x2} - {x1}, {y2} - {y1}) END"""


BOUNDS = Box._fields
WORLD = Box(-180.0, -90.0, 180.0, 90.0)

_EDGE = Edge.of_struct("edge")


def extent(x: ColumnOrName = "longitude", y: ColumnOrName = "latitude") -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    return [
        F.min(x).alias("xmin"),
        F.min(y).alias("ymin"),
        F.max(x).alias("xmax"),
        F.max(y).alias("ymax"),
    ]


def merged_extent() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of boxes."""
    return [F.expr(f"{name[1:]}({name}) AS {name}") for name in BOUNDS]


def in_box(box: Box, x: Sql = "longitude", y: Sql = "latitude") -> str:
    return boxes_intersect(Box(x, y, x, y), box)


def boxes_intersect(a: Box, b: Box) -> str:
    a, b = Box(*map(term, a)), Box(*map(term, b))
    return f"({a.xmax} >= {b.xmin} AND {a.xmin} <= {b.xmax} AND {a.ymax} >= {b.ymin} AND {a.ymin} <= {b.ymax})"


def squared_distance(x1: Sql, y1: Sql, x2: Sql, y2: Sql) -> str:
    return _squared_length(f"({term(x1)} - {term(x2)})", f"({term(y1)} - {term(y2)})")


def min_squared_distance(box: Box, x: Sql, y: Sql) -> str:
    """Return the squared distance from ``(x, y)`` to the nearest point in a box."""
    return squared_distance(*box.nearest_to(x, y), x, y)


def max_squared_distance(box: Box, x: Sql, y: Sql) -> str:
    """Return the squared distance from ``(x, y)`` to the farthest corner of a box."""
    x, y, west, south, east, north = map(term, (x, y, *box))
    return _squared_length(
        f"greatest({x} - {west}, {east} - {x})",
        f"greatest({y} - {south}, {north} - {y})",
    )


def is_valid_radius(radius: str) -> str:
    """Check that a search radius is non-negative. Spark orders NaN above all numbers, so it is checked separately."""
    return f"({radius} >= 0 AND NOT isnan({radius}))"


def edges_in_band(parts: str, south: Sql, north: Sql) -> str:
    """Filter to the edges that overlap a latitude band. Predicate results within the band are unchanged."""
    south, north = term(south), term(north)
    overlaps_band = f"IF(edge.y1 < {south}, edge.y2 >= {south}, edge.y1 <= {north} OR edge.y2 <= {north})"
    return f"filter(transform({parts}, edges -> filter(edges, edge -> {overlaps_band})), edges -> size(edges) > 0)"


def contains(
    polygons: str | Sequence[Sequence[Edge]], x: Sql = "longitude", y: Sql = "latitude"
) -> str:
    """Check whether a point is on any ring or inside any polygon, using the even-odd rule.

    Edges given as Python values are unrolled into plain arithmetic, which supports whole-stage code generation.
    """
    if isinstance(polygons, str):
        score = f"aggregate(edges, 0L, (score, edge) -> score + {ray_crossing_score(_EDGE, x, y)})"
        return f"exists({polygons}, edges -> {is_inside(score)})"
    scores = (
        " + ".join(ray_crossing_score(edge, x, y) for edge in edges)
        for edges in polygons
    )
    return "(" + " OR ".join(map(is_inside, scores)) + ")"


def boundary_intersects_box(parts: str, box: Box) -> str:
    """Check whether any edge intersects a closed box.

    An edge intersects the box if their bounds overlap and the box's corners are not all on one side of the edge.
    """
    corner_sides = ", ".join(
        _EDGE.side(x, y) for x in (box.xmin, box.xmax) for y in (box.ymin, box.ymax)
    )
    edge_intersects = f"{boxes_intersect(box, _EDGE.box())} AND least({corner_sides}) <= 0 AND greatest({corner_sides}) >= 0"
    return f"exists({parts}, edges -> exists(edges, edge -> {edge_intersects}))"


def intersects_box(parts: str, is_polygon: str, box: Box) -> str:
    """Check whether a geometry intersects a closed box. If ``is_polygon`` is true, its interior counts too."""
    west, south, east, north = map(term, box)
    covers_centre = contains(
        parts, f"({west} + {east}) / 2", f"({south} + {north}) / 2"
    )
    return f"({boundary_intersects_box(parts, box)} OR {term(is_polygon)} AND {covers_centre})"


def ray_crossing_score(edge: Edge, x: Sql = "longitude", y: Sql = "latitude") -> str:
    """Return 1 if a ray cast east from the point crosses the edge, ``_ON_RING`` if it starts on the edge, else 0.

    Most edges lie entirely to one side of the point, so those cases are checked first. Otherwise, the ray crosses
    an edge spanning its latitude if the point is left of an upward edge or right of a downward edge.
    """
    side = edge.side(x, y)
    x, y, x1, y1, x2, y2 = map(term, (x, y, *edge))
    spans_y = f"({y1} > {y}) != ({y2} > {y})"
    return f"""CASE
        WHEN {x1} < {x} AND {x2} < {x} THEN 0L
        WHEN {x1} > {x} AND {x2} > {x} THEN IF({spans_y}, 1L, 0L)
        WHEN IF({y1} > {y}, {y2} > {y}, {y1} < {y} AND {y2} < {y}) THEN 0L
        WHEN {side} = 0 THEN {_ON_RING}L
        ELSE IF({spans_y} AND ({side} > 0) = ({y2} > {y1}), 1L, 0L) END"""


def is_inside(score: str, lanes: Iterable[int] = (0,)) -> str:
    """Check summed ray scores for a point on a ring, or an odd crossing count at any bit offset in ``lanes``."""
    return (
        f"({score}) & {-_ON_RING | sum(1 << bit_offset for bit_offset in lanes)} != 0"
    )


def _squared_length(dx: str, dy: str) -> str:
    return f"({dx} * {dx} + {dy} * {dy})"
