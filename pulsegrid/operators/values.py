"""DataFrame conversions for decoding, encoding, deriving keys and point geometries. None requires a shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.fields import MONTHLY_EDITION_FIELDS, PUBLISHED_FIELDS, Fields
from pulsegrid.functions.grid import (
    TILE_KEYS,
    cell_corner,
    cell_hundredths,
    is_valid_position,
    tile_name_of_point,
)
from pulsegrid.functions.measures import decode_field, encode_field, is_storable, masked
from pulsegrid.functions.time import is_valid_delta_time, shot_date, shot_time
from pulsegrid.functions.wkb import is_wkb_point, point_from_wkb, point_to_wkb
from pulsegrid.layout import Layout


def mask_nodata(points: DataFrame, fields: Fields = PUBLISHED_FIELDS) -> DataFrame:
    """Replace each column's no-data value with null."""
    return points.withColumns(
        {
            name: masked(name, field)
            for name, field in _get_measure_fields(points, fields).items()
        }
    )


def rescale(points: DataFrame, fields: Fields = PUBLISHED_FIELDS) -> DataFrame:
    """Decode stored integers to physical values. Columns not in ``fields`` pass through unchanged."""
    return points.withColumns(
        {
            name: decode_field(name, field)
            for name, field in _get_measure_fields(points, fields).items()
        }
    )


def rescale_fixed(points: DataFrame) -> DataFrame:
    """Decode using the monthly edition's rules: no-data is scaled like any other value, and cover is a fraction."""
    return rescale(points, MONTHLY_EDITION_FIELDS)


def quantize(points: DataFrame, fields: Fields = PUBLISHED_FIELDS) -> DataFrame:
    """Encode physical values as stored integers: the inverse of ``rescale``. An overflow fails the job."""
    return points.withColumns(
        {
            name: encode_field(name, field)
            for name, field in _get_measure_fields(points, fields).items()
        }
    )


def quantize_with_status(
    points: DataFrame, fields: Fields = PUBLISHED_FIELDS
) -> DataFrame:
    """Encode like ``quantize``, but set overflowing values to null and list their columns in ``overflow``.

    Encoded values are null only on overflow. ``overflow`` is null when no value in the row overflows.
    """
    range_checks = {
        name: is_storable(name, field)
        for name, field in _get_measure_fields(points, fields).items()
    }
    overflow = F.nullif(
        F.concat_ws(
            ",", *(F.when(~in_range, name) for name, in_range in range_checks.items())
        ),
        F.lit(""),
    )
    encoded_cols = {
        name: F.when(in_range, encode_field(name, fields[name]))
        for name, in_range in range_checks.items()
    }
    return points.withColumns({**encoded_cols, "overflow": overflow})


def assign_time(points: DataFrame) -> DataFrame:
    """Add ``shot_time``, ``year`` and ``month``. They are null where ``delta_time`` is invalid."""
    offset = F.when(is_valid_delta_time(), F.col("delta_time"))
    date = shot_date(offset)
    return points.withColumns(
        {"shot_time": shot_time(offset), "year": F.year(date), "month": F.month(date)}
    )


def assign_cells(points: DataFrame, size: float = 0.1) -> DataFrame:
    """Add the 5-degree tile corner, and a finer cell's corner in hundredths of a degree.

    The added columns are null for rows with an invalid position.
    """
    keys = {
        "lon": cell_corner("longitude"),
        "lat": cell_corner("latitude"),
        "lon_key": cell_hundredths("longitude", size),
        "lat_key": cell_hundredths("latitude", size),
    }
    has_valid_position = is_valid_position()
    return points.withColumns(
        {
            name: F.when(has_valid_position, key.cast("int"))
            for name, key in keys.items()
        }
    )


def assign_tile_ids(points: DataFrame, sizes: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """Add a ``tile_<size>`` column per size with the point's tile name, or null if its position is invalid."""
    has_valid_position = is_valid_position()
    return points.withColumns(
        {
            f"tile_{size}": F.when(has_valid_position, tile_name_of_point(size, size))
            for size in sizes
        }
    )


def assign_layout(points: DataFrame, layout: Layout) -> DataFrame:
    """Replace the stored tile and year keys with the layout's keys, dropping rows with an invalid position."""
    return (
        points.where(is_valid_position())
        .drop(*TILE_KEYS)
        .withColumns(layout.key_columns())
    )


def make_points(points: DataFrame, wkb: bool = False) -> DataFrame:
    """Add an EPSG:4326 ``geometry``: a struct of ``x`` and ``y``, or WKB bytes for other tools."""
    if wkb:
        return points.withColumn("geometry", point_to_wkb())
    return points.withColumn(
        "geometry",
        F.struct(F.col("longitude").alias("x"), F.col("latitude").alias("y")),
    )


def decode_points(df: DataFrame) -> DataFrame:
    """Decode a WKB ``geometry`` into ``x`` and ``y``, and add a ``status``: ok, missing, not_point or empty.

    ``matches_columns`` indicates whether the coordinates equal the row's longitude and latitude. ``x``, ``y`` and
    ``matches_columns`` are null unless the status is ok.
    """
    x, y = F.col("point.x"), F.col("point.y")
    is_finite = (F.abs(x) < math.inf) & (F.abs(y) < math.inf)
    status = (
        F.when(F.col("geometry").isNull() | (F.length("geometry") == 0), "missing")
        .when(~is_wkb_point("geometry"), "not_point")
        .when(is_finite, "ok")
        .otherwise("empty")
    )
    return df.withColumn("point", point_from_wkb("geometry")).select(
        *df.columns,
        status.alias("status"),
        F.when(is_finite, x).alias("x"),
        F.when(is_finite, y).alias("y"),
        F.when(is_finite, (x == F.col("longitude")) & (y == F.col("latitude"))).alias(
            "matches_columns"
        ),
    )


def _get_measure_fields(points: DataFrame, fields: Fields) -> Fields:
    present_fields = {name: fields[name] for name in points.columns if name in fields}
    return {
        name: field
        for name, field in present_fields.items()
        if field.nodata is not None or field.scale < 1
    }
