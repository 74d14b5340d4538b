"""Convert GeoJSON geometries to and from nested arrays. Parsing runs in the JVM.

All supported geometry types are normalised to MultiPolygon nesting, called a *shape* here: polygons, rings,
positions, numbers. The arguments are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.geometry import WORLD, Box, in_box

# Coordinate nesting depth and minimum positions per line or ring for each supported geometry type.
NESTING_DEPTH = {"Point": 1, "LineString": 2, "Polygon": 3, "MultiPolygon": 4}
MIN_POSITIONS = {"Point": 1, "LineString": 2, "Polygon": 4, "MultiPolygon": 4}
POLYGON_KINDS = ("Polygon", "MultiPolygon")
SRID = 4326

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def header(json_col: str) -> Column:
    """Parse the ``type`` member into a struct, or return null if the input is not exactly one JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the input is wrapped in an
    array ending with a sentinel that holds its own digest. The sentinel must parse as the second element.
    """
    digest = f"string(xxhash64({json_col}))"
    wrapped = f"""concat('[', {json_col}, ',{{"type":"', {digest}, '"}}]')"""
    parsed = (
        f"from_json({wrapped}, 'array<struct<type: string>>', {_STRICT_JSON_OPTIONS})"
    )
    return F.expr(
        f"transform(array({parsed}), pair -> IF(get(pair, 1).type = {digest}, get(pair, 0), NULL))[0]"
    )


def shape(json_col: str, type_col: str) -> Column:
    """Parse a geometry's coordinates, or return null if their nesting doesn't match the geometry type."""

    def parse_sql(depth: int) -> str:
        schema = f"coordinates {'array<' * depth}double{'>' * depth}"
        missing_levels = NESTING_DEPTH["MultiPolygon"] - depth
        return f"{'array(' * missing_levels}from_json({json_col}, '{schema}', {_STRICT_JSON_OPTIONS}).coordinates{')' * missing_levels}"

    return F.expr(
        _case_by_kind_sql(
            type_col, {name: parse_sql(depth) for name, depth in NESTING_DEPTH.items()}
        )
    )


def is_well_formed(shape_col: str, type_col: str) -> Column:
    """Check that a shape has no empty arrays, enough positions, closed rings and valid lon/lat coordinates."""
    return F.expr(
        f"""size({shape_col}) > 0 AND forall({shape_col}, rings -> size(rings) > 0 AND forall(rings, ring ->
            size(ring) >= {_case_by_kind_sql(type_col, MIN_POSITIONS)}
            AND forall(ring, p -> {in_box(WORLD, "get(p, 0)", "get(p, 1)")} AND forall(p, n -> n IS NOT NULL))
            AND ({type_col} NOT IN {POLYGON_KINDS} OR slice(get(ring, 0), 1, 2) = slice(try_element_at(ring, -1), 1, 2))
        ))"""
    )


def position_count(shape_col: str) -> Column:
    return F.expr(f"size(flatten(flatten({shape_col})))")


def envelope(shape_col: str) -> Box:
    xs, ys = (
        f"transform(flatten(flatten({shape_col})), p -> p[{axis}])" for axis in (0, 1)
    )
    return Box(
        f"array_min({xs})", f"array_min({ys})", f"array_max({xs})", f"array_max({ys})"
    )


def edges(shape_col: str) -> Column:
    """Convert a well-formed shape to the edge arrays (parts) used by the geometry predicates."""
    end_vertex = "coalesce(get(ring, n + 1), p)"
    return F.expr(
        f"""transform({shape_col}, rings -> flatten(transform(rings, ring ->
            transform(slice(ring, 1, greatest(size(ring) - 1, 1)), (p, n) ->
                struct(p[0] AS x1, p[1] AS y1, {end_vertex}[0] AS x2, {end_vertex}[1] AS y2)))))"""
    )


def box_polygon(box: Box) -> Column:
    """Convert a box to a GeoJSON Polygon, wound counterclockwise from its south-east corner."""
    west, south, east, north = box
    corners = (
        (east, south),
        (east, north),
        (west, north),
        (west, south),
        (east, south),
    )
    ring = ", ".join(f"array({x}, {y})" for x, y in corners)
    return F.expr(f"struct('Polygon' AS type, array(array({ring})) AS coordinates)")


def _case_by_kind_sql(type_col: str, branches: dict[str, object]) -> str:
    return (
        f"CASE {type_col} "
        + " ".join(f"WHEN '{name}' THEN {value}" for name, value in branches.items())
        + " END"
    )
