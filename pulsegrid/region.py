"""A single area of interest, passed as a parameter. See ``operators.areas`` for tables of areas."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.geojson import (
    MIN_POSITIONS,
    NESTING_DEPTH,
    POLYGON_KINDS,
    SRID,
)
from pulsegrid.functions.geometry import WORLD, Box, Edge, edges_in_band, intersects_box
from pulsegrid.functions.grid import TILE_BOX, TILE_DEGREES, matches_partition_keys
from pulsegrid.staging import with_column_evaluated_once

# Points and lines have zero width, so their envelope is buffered by this margin before computing the cell cover.
THIN_MARGIN = 1e-10

Position = Sequence[float]


@dataclass(frozen=True)
class Region:
    """A validated geometry in EPSG:4326, longitude first. Polygon interiors follow the even-odd rule."""

    kind: str
    parts: tuple[tuple[Edge, ...], ...]

    @classmethod
    def from_geojson(cls, geometry: Any, srid: int = SRID) -> Region:
        """Create a region from a GeoJSON string, a mapping, or any object with a ``__geo_interface__``."""
        if srid != SRID:
            raise ValueError(f"A geometry must be in EPSG:{SRID}, not EPSG:{srid}.")
        geometry = getattr(geometry, "__geo_interface__", geometry)
        geometry = json.loads(geometry) if isinstance(geometry, str) else geometry
        geometry_type = geometry.get("type") if isinstance(geometry, dict) else None
        if geometry_type not in tuple(NESTING_DEPTH):
            raise ValueError(
                f"Unsupported geometry type {geometry_type!r}; use one of {', '.join(NESTING_DEPTH)}."
            )
        polygons = geometry.get("coordinates")
        for _ in range(NESTING_DEPTH["MultiPolygon"] - NESTING_DEPTH[geometry_type]):
            polygons = [polygons]
        parts = (
            [
                edge
                for ring in _require_sequence(rings)
                for edge in _ring_edges(ring, geometry_type)
            ]
            for rings in _require_sequence(polygons)
        )
        return cls(geometry_type, tuple(map(tuple, parts)))

    @classmethod
    def polygon(cls, vertices: Sequence[Position], srid: int = SRID) -> Region:
        """Create a polygon from a single ring, closing the ring if needed."""
        ring = [tuple(vertex) for vertex in _require_sequence(vertices)]
        closed_ring = (
            ring if len(ring) > 3 and ring[0] == ring[-1] else [*ring, ring[0]]
        )
        return cls.from_geojson({"type": "Polygon", "coordinates": [closed_ring]}, srid)

    @classmethod
    def box(
        cls, xmin: float, ymin: float, xmax: float, ymax: float, srid: int = SRID
    ) -> Region:
        if xmin > xmax or ymin > ymax:
            raise ValueError(
                "A box needs xmin <= xmax and ymin <= ymax. Split one that crosses 180 degrees in two."
            )
        return cls.polygon(
            [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)], srid
        )

    @classmethod
    def point_list(cls, positions: Iterable[Position]) -> Region:
        """Create a region of discrete points that selects only the tiles containing them."""
        points = map(_position, _require_sequence(list(positions)))
        return cls("PointList", (tuple(Edge(*point, *point) for point in points),))

    @property
    def filled(self) -> bool:
        return self.kind in POLYGON_KINDS

    @property
    def n_edges(self) -> int:
        return sum(map(len, self.parts))

    @cached_property
    def envelope(self) -> Box:
        xs = [x for edges in self.parts for edge in edges for x in (edge.x1, edge.x2)]
        ys = [y for edges in self.parts for edge in edges for y in (edge.y1, edge.y2)]
        return Box(min(xs), min(ys), max(xs), max(ys))

    @property
    def cover_box(self) -> Box:
        return self.envelope if self.filled else self.envelope.widened(THIN_MARGIN)

    def parts_sql(self) -> str:
        """Return the edges as a constant SQL expression with the same schema as parsed areas."""
        edges_json = json.dumps(
            [[edge._asdict() for edge in edges] for edges in self.parts]
        )
        return f"from_json('{edges_json}', 'array<array<struct<x1: double, y1: double, x2: double, y2: double>>>')"

    def selects_tile(self, spark: SparkSession) -> Column:
        """Build a pushdown-compatible predicate on ``lon`` and ``lat`` for tiles that intersect the region.

        Intersection is tested once per nearby whole-degree tile origin, of which there are about 68,000 globally.
        """
        if self.kind == "PointList":
            return matches_partition_keys(
                ("lon", "lat"),
                {
                    (_snap_to_tile_origin(edge.x1), _snap_to_tile_origin(edge.y1))
                    for edge in self.parts[0]
                },
            )
        if self == Region.box(*self.envelope):
            return self.near_tile()
        west, south, east, north = self._near_corners()
        bands_df = spark.range(south, north + 1).toDF("lat")
        bands_df = with_column_evaluated_once(
            bands_df,
            "band",
            edges_in_band(self.parts_sql(), TILE_BOX.ymin, TILE_BOX.ymax),
        )
        candidates_df = bands_df.withColumn(
            "lon", F.explode(F.sequence(F.lit(west), F.lit(east)))
        )
        intersecting_df = candidates_df.where(
            intersects_box("band", str(self.filled), TILE_BOX)
        ).select("lon", "lat")
        return matches_partition_keys(
            intersecting_df.columns, intersecting_df.collect()
        )

    def near_tile(self) -> Column:
        """Build a predicate on ``lon`` and ``lat`` for tiles that intersect the region's envelope."""
        west, south, east, north = self._near_corners()
        return F.col("lon").between(west, east) & F.col("lat").between(south, north)

    def _near_corners(self) -> Box:
        west, south, east, north = self.envelope
        return Box(
            math.ceil(west) - TILE_DEGREES,
            math.ceil(south) - TILE_DEGREES,
            math.floor(east),
            math.floor(north),
        )


def _snap_to_tile_origin(coordinate: float) -> int:
    return math.floor(coordinate / TILE_DEGREES) * TILE_DEGREES


def _require_sequence(value: Any, min_length: int = 1) -> Sequence:
    if not isinstance(value, (list, tuple)) or len(value) < min_length:
        raise ValueError(
            f"Bad coordinates: expected a list of at least {min_length}, got {value!r}."
        )
    return value


def _position(numbers: Any) -> tuple[float, float]:
    if not all(
        isinstance(n, (int, float)) and not isinstance(n, bool)
        for n in _require_sequence(numbers, 2)
    ):
        raise ValueError(f"Bad coordinates: {numbers!r} is not a position.")
    x, y = map(float, numbers[:2])
    if not (WORLD.xmin <= x <= WORLD.xmax and WORLD.ymin <= y <= WORLD.ymax):
        raise ValueError(f"Bad coordinates: {numbers!r} is not on the globe.")
    return x, y


def _ring_edges(ring: Any, geometry_type: str) -> list[Edge]:
    points = [
        _position(coords)
        for coords in _require_sequence(ring, MIN_POSITIONS[geometry_type])
    ]
    if geometry_type in POLYGON_KINDS and points[0] != points[-1]:
        raise ValueError("Bad coordinates: a ring must end where it starts.")
    return [Edge(*start, *end) for start, end in zip(points, points[1:] or points)]
