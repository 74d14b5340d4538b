"""Builders for small synthetic tables. Tests only need to specify the values they depend on."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid.functions.time import EPOCH
from pulsegrid.sources.schemas import TABLES

DAY = 86_400
MID_2020 = 80_000_000

_shot_numbers = count(2**60, 2)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def delta_time_to_datetime(delta_time: float) -> datetime:
    return EPOCH + timedelta(seconds=delta_time)


def shot(x: float, y: float, delta_time: int = MID_2020, **overrides) -> dict:
    west, south = (
        math.floor(coord / 5) * 5 if math.isfinite(coord) else 0 for coord in (x, y)
    )
    row = {
        "shotnumber": next(_shot_numbers),
        "beamname": 5,
        "rh95": 15000,
        "cover": 5000,
        "l2b_quality_flag": True,
    }
    partition_keys = {
        "lon": west,
        "lat": south,
        "year": delta_time_to_datetime(delta_time).year,
    }
    return {
        **row,
        "longitude": float(x),
        "latitude": float(y),
        "delta_time": delta_time,
        **partition_keys,
        **overrides,
    }


def height_row(
    shot_number: int, revision: int = 1, day: float = 0, **overrides
) -> dict:
    geolocation = {
        "beam": "0101",
        "delta_time": MID_2020 + 0.75,
        "longitude": 1.5,
        "latitude": 2.5,
    }
    return {
        **_delivery_metadata(shot_number, revision, day),
        **geolocation,
        "rh95": 1.5,
        "sensitivity": 0.97,
        **overrides,
    }


def canopy_row(
    shot_number: int, revision: int = 1, day: float = 0, **overrides
) -> dict:
    return {
        **_delivery_metadata(shot_number, revision, day),
        "cover": 42.0,
        **overrides,
    }


def geo_point(name: str, x: float, y: float, **overrides) -> dict:
    row = {
        "object_name": name,
        "shotnumber": next(_shot_numbers),
        "delta_time": MID_2020,
        "rh95": 100,
    }
    return {**row, "longitude": float(x), "latitude": float(y), **overrides}


def ring(*vertices: tuple[float, float]) -> list:
    return [list(vertex) for vertex in (*vertices, vertices[0])]


def rectangle(west: float, south: float, east: float, north: float) -> list:
    return ring((west, south), (east, south), (east, north), (west, north))


def area(kind: str, coordinates: object, **overrides) -> dict:
    geojson = json.dumps({"type": kind, "coordinates": coordinates})
    return {
        "area_id": next(_shot_numbers),
        "srid": 4326,
        "geojson": geojson,
        **overrides,
    }


def site(
    x: float | None, y: float | None, radius: float | None = None, **overrides
) -> dict:
    row = {
        "site_id": next(_shot_numbers),
        "list_id": 900_001,
        "surveyed_at": delta_time_to_datetime(MID_2020),
    }
    return {**row, "lon": x, "lat": y, "radius_deg": radius, **overrides}


def arrow_table(name_or_schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        to_arrow_schema(StructType.fromDDL(TABLES.get(name_or_schema, name_or_schema))),
    )


def table(spark: SparkSession, name_or_schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from ``rows``. ``name_or_schema`` is an input table name or a DDL schema string."""
    return spark.createDataFrame(arrow_table(name_or_schema, rows))


def parquet_bytes(name_or_schema: str, rows: list[dict], **options) -> bytes:
    """Serialize rows to Parquet with PyArrow to simulate a file from an external writer."""
    buffer = pa.BufferOutputStream()
    pq.write_table(arrow_table(name_or_schema, rows), buffer, **options)
    return buffer.getvalue().to_pybytes()


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def snapshot_files(root: Path | str) -> dict[Path, tuple[int, bytes]]:
    """Return each file's modification time and content, so tests can verify it was not rewritten."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def explain_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _delivery_metadata(shot_number: int, revision: int, day: float) -> dict:
    return {
        "shotnumber": shot_number,
        "granule_id": 1,
        "revision": revision,
        "received_at": delta_time_to_datetime(MID_2020 + day * DAY),
    }
