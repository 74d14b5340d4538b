"""Encode and decode well-known binary (WKB) points.

Spark has no built-in way to reinterpret bytes as a double, so both conversions use vectorised Arrow UDFs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.columns import ColumnOrName, as_column
from pulsegrid.functions.grid import is_valid_position

# A 2D point consists of a byte-order flag, the geometry type (1) in that byte order, and two doubles.
LITTLE_ENDIAN_HEADER = b"\x01\x01\x00\x00\x00"
BIG_ENDIAN_HEADER = b"\x00\x00\x00\x00\x01"
HEADER_BYTES = 5
POINT_BYTES = 21


def is_wkb_point(geometry: ColumnOrName) -> Column:
    header = F.substring(geometry, 1, HEADER_BYTES)
    return (F.length(geometry) == POINT_BYTES) & header.isin(
        F.lit(LITTLE_ENDIAN_HEADER), F.lit(BIG_ENDIAN_HEADER)
    )


def point_to_wkb(x: str = "longitude", y: str = "latitude") -> Column:
    """Encode coordinates as a little-endian WKB point, or return null if they are invalid."""
    return F.when(is_valid_position(x, y), F.arrow_udf(_encode, "binary")(x, y))


def point_from_wkb(geometry: ColumnOrName) -> Column:
    """Losslessly decode a WKB point of either byte order to a struct of ``x`` and ``y``, both null for non-points."""
    return F.arrow_udf(_decode, "x double, y double")(
        F.when(is_wkb_point(geometry), as_column(geometry))
    )


def _encode(x: pa.Array, y: pa.Array) -> pa.Array:
    points = np.empty(
        len(x), dtype=[("header", f"V{HEADER_BYTES}"), ("x", "<f8"), ("y", "<f8")]
    )
    points["header"] = np.void(LITTLE_ENDIAN_HEADER)
    points["x"], points["y"] = x.to_numpy(zero_copy_only=False), y.to_numpy(
        zero_copy_only=False
    )
    fixed_binary = pa.Array.from_buffers(
        pa.binary(POINT_BYTES), len(x), [None, pa.py_buffer(points.tobytes())]
    )
    return fixed_binary.cast(pa.binary())


def _decode(points: pa.Array) -> pa.Array:
    fixed_binary = pc.fill_null(points, bytes(POINT_BYTES)).cast(pa.binary(POINT_BYTES))
    raw = np.frombuffer(
        fixed_binary.buffers()[1],
        np.uint8,
        len(fixed_binary) * POINT_BYTES,
        fixed_binary.offset * POINT_BYTES,
    )
    raw = raw.reshape(-1, POINT_BYTES)
    coord_bytes = np.ascontiguousarray(raw[:, HEADER_BYTES:])
    xy = np.where(raw[:, :1] == 1, coord_bytes.view("<f8"), coord_bytes.view(">f8"))
    null_mask = points.is_null().to_numpy(zero_copy_only=False)
    return pa.StructArray.from_arrays(
        [pa.array(axis, mask=null_mask) for axis in xy.T], names=["x", "y"]
    )
