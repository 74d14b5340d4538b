"""Areas and distances on a spherical Earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.columns import term
from pulsegrid.functions.geometry import Box

EARTH_RADIUS_KM = 6371.01
EARTH_RADIUS_M = 6_371_010.0


def box_km2(box: Box) -> Column:
    """Compute the area of a longitude/latitude bounding box in square kilometres."""
    west, south, east, north = map(term, box)
    sin_lat_diff = f"(sin(radians({north})) - sin(radians({south})))"
    return F.expr(
        f"{term(EARTH_RADIUS_KM**2)} * radians({east} - {west}) * {sin_lat_diff}"
    )


def great_circle_metres(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Compute the haversine distance, which stays accurate for points a few metres apart."""
    hav_lat = f"pow(sin(radians({y2} - {y1}) / 2), 2)"
    hav_lon = f"pow(sin(radians({x2} - {x1}) / 2), 2)"
    haversine = f"{hav_lat} + cos(radians({y1})) * cos(radians({y2})) * {hav_lon}"
    return F.expr(f"{term(2 * EARTH_RADIUS_M)} * asin(sqrt(least({haversine}, 1D)))")


def cartesian_metres(x: str = "longitude", y: str = "latitude") -> list[Column]:
    """Convert to Earth-centred Cartesian coordinates, which avoid edge cases at the poles and the antimeridian."""
    lon, lat = f"radians({x})", f"radians({y})"
    unit_vector = (
        f"cos({lat}) * cos({lon})",
        f"cos({lat}) * sin({lon})",
        f"sin({lat})",
    )
    return [
        F.expr(f"{term(EARTH_RADIUS_M)} * {component}") for component in unit_vector
    ]
