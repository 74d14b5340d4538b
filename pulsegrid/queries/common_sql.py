"""Shared DuckDB SQL fragments. They use brute-force logic, favouring simplicity over performance."""

from __future__ import annotations

from collections.abc import Iterable

from pulsegrid.fields import PUBLISHED_FIELDS

# isfinite is needed because Parquet statistics exclude NaN, so DuckDB may drop a range check as always true.
HAS_VALID_COORDS = "(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND isfinite(longitude + latitude))"
SITE_HAS_VALID_COORDS = (
    "(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND isfinite(lon + lat))"
)
HAS_VALID_TIME = "(delta_time BETWEEN 0 AND 1e9 AND isfinite(delta_time))"
IS_GOOD_QUALITY = (
    f"({HAS_VALID_COORDS} AND rh95 BETWEEN -21300 AND 21300 AND l2b_quality_flag)"
)
EPOCH_MICROS = "((floor(delta_time)::BIGINT + 1514764800) * 1000000)"
TIME = f"make_timestamp({EPOCH_MICROS})"
IN_WINDOW = f"(coalesce(epoch_us(start_ts) < {EPOCH_MICROS}, true) AND coalesce({EPOCH_MICROS} < epoch_us(end_ts), true))"
YEARS = "coalesce(years, [2019, 2020, 2021, 2022, 2023])"
EXTENT = "min(longitude) AS xmin, min(latitude) AS ymin, max(longitude) AS xmax, max(latitude) AS ymax"
IS_DATA_FILE = "(starts_with(object_name, 'lidar/ard/level2/points_v2/') AND ends_with(object_name, 'shots.parquet'))"

TILE_INDEX = "SELECT lon, lat, year, count(*) AS n_points FROM shots GROUP BY ALL"
FILE_STATISTICS = f"""
SELECT object_name, count(*) AS n_points, min({TIME}) AS start_time, max({TIME}) AS end_time, {EXTENT}
FROM geo_points WHERE {HAS_VALID_COORDS} GROUP BY ALL
"""

# The self-intersecting example polygon: two triangles that meet at (15, 9).
IN_BOW_TIE = "(latitude BETWEEN 6 AND 12 AND abs(longitude - 15) <= abs(latitude - 9))"

# CTEs: "checked" holds each area's validation status, "usable" the valid areas' envelopes, and "edges" their segments.
AREAS = r"""
documents AS (
  SELECT *, CASE WHEN json_valid(geojson) THEN geojson::JSON END AS doc FROM areas
), typed AS (
  SELECT *, doc ->> 'type' AS kind, (doc -> 'coordinates')::VARCHAR AS numbers,
         4 - list_position(['Point', 'LineString', 'Polygon', 'MultiPolygon'], doc ->> 'type') AS wraps
  FROM documents
), shaped AS (
  SELECT *, CASE WHEN regexp_full_match(numbers, '[\[\],0-9eE+. -]+')
                 THEN TRY_CAST(repeat('[', wraps) || numbers || repeat(']', wraps) AS DOUBLE[][][][]) END AS shape
  FROM typed
), checked AS MATERIALIZED (
  SELECT area_id, years, start_ts, end_ts, kind, shape, flatten(flatten(shape)) AS positions,
    CASE WHEN srid IS DISTINCT FROM 4326 THEN 'bad_crs'
         WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN wraps IS NULL THEN 'unsupported_type'
         WHEN list_min([len(rings) FOR rings IN shape]) > 0
          AND list_bool_and([len(r) >= [4, 4, 2, 1][wraps + 1] AND (wraps > 1 OR r[1][1:2] = r[-1][1:2])
                             FOR r IN flatten(shape)])
          AND list_bool_and([len(p) >= 2 AND abs(p[1]) <= 180 AND abs(p[2]) <= 90 FOR p IN flatten(flatten(shape))])
         THEN 'ok' ELSE 'bad_coordinates' END AS status
  FROM shaped
), usable AS MATERIALIZED (
  SELECT area_id, years, start_ts, end_ts, kind, kind LIKE '%Polygon' AS filled, len(positions)::INT AS n_positions,
         IF(kind LIKE '%Polygon', 0, 1e-10) AS pad,
         list_min([p[1] FOR p IN positions]) AS xmin, list_min([p[2] FOR p IN positions]) AS ymin,
         list_max([p[1] FOR p IN positions]) AS xmax, list_max([p[2] FOR p IN positions]) AS ymax
  FROM checked WHERE status = 'ok'
), edges AS MATERIALIZED (
  SELECT area_id, part, e[1][1] AS x1, e[1][2] AS y1, e[-1][1] AS x2, e[-1][2] AS y2 FROM (
    SELECT area_id, part, unnest([ring[i:i + 1] FOR i IN range(1, greatest(len(ring), 2))]) AS e FROM (
      SELECT area_id, part, unnest(rings) AS ring FROM (
        SELECT area_id, generate_subscripts(shape, 1) AS part, unnest(shape) AS rings
        FROM checked WHERE status = 'ok')))
)"""

_TYPE_RANGES = {
    "Uint8": "0 AND 255",
    "Int16": "-32768 AND 32767",
    "Int32": "-2147483648 AND 2147483647",
}


def to_utc(timestamp: str) -> str:
    """Build SQL that converts a timezone-aware timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def cell(size: str) -> str:
    return f"floor(longitude / {size})::INT AS cell_x, floor(latitude / {size})::INT AS cell_y"


def is_number(column: str) -> str:
    return f"(isfinite({column}) OR isinf({column}))"


def raw(column: str) -> str:
    return f"IF({is_number(column)} AND {column} <> -9999, {column}, NULL)"


def tile_name(west: str, south: str) -> str:
    return (
        f"printf('%03d%s_%02d%s', abs({west})::INT, IF({west} < 0, 'W', 'E'), "
        f"abs({south})::INT, IF({south} < 0, 'S', 'N'))"
    )


def latest_revisions(table: str) -> str:
    window_spec = "PARTITION BY shotnumber ORDER BY revision DESC, received_at DESC"
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER ({window_spec}) = 1)"


def field_spec(column: str, attribute: str) -> str:
    return f"(SELECT {attribute} FROM field_specs WHERE column_name = '{column}')"


def mask_nodata(column: str) -> str:
    return f"IF({column} = {field_spec(column, 'nodata')}, NULL, {column})"


def decode_columns(columns: Iterable[str]) -> str:
    def build_scale_suffix(column: str) -> str:
        return (
            f" * {field_spec(column, 'scale')}"
            if PUBLISHED_FIELDS[column].scale < 1
            else ""
        )

    return ", ".join(
        f"{mask_nodata(column)}{build_scale_suffix(column)} AS {column}"
        for column in columns
    )


def _quantize(name: str) -> str:
    return f"round({raw(name)} / {field_spec(name, 'scale')})"


def fits(name: str) -> str:
    in_type_range = (
        f"{_quantize(name)} BETWEEN {_TYPE_RANGES[PUBLISHED_FIELDS[name].data_type]}"
    )
    return f"({raw(name)} IS NULL OR {in_type_range} AND {_quantize(name)} IS DISTINCT FROM {field_spec(name, 'nodata')})"


def encode_column(name: str) -> str:
    field = PUBLISHED_FIELDS[name]
    encoded_expr = f"coalesce({_quantize(name)}, {field_spec(name, 'nodata')})"
    return (
        name
        if field.nodata is None
        else f"TRY_CAST({encoded_expr} AS {field.spark_type})"
    )


def filter_points_in_area(candidates_sql: str) -> str:
    """Build a point-in-polygon filter over a query with ``area_id``, ``longitude`` and ``latitude`` columns."""
    orientation = _cross_product("longitude", "latitude")
    return f"""(
      WITH candidates AS MATERIALIZED ({candidates_sql})
      SELECT * FROM candidates SEMI JOIN (
        SELECT area_id, longitude, latitude
        FROM (SELECT DISTINCT area_id, longitude, latitude FROM candidates) JOIN edges USING (area_id)
        WHERE latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY area_id, longitude, latitude, part
        HAVING bool_or({orientation} = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
            OR count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND ({orientation} > 0) = (y2 > y1)) % 2 = 1
      ) USING (area_id, longitude, latitude))"""


def filter_intersecting_cells(candidates_sql: str) -> str:
    """Build a subquery that keeps the grid cells intersecting their area.

    The input query must have ``area_id``, ``filled``, ``west``, ``south`` and ``size`` columns.
    """
    orientations = ", ".join(
        _cross_product(x, y)
        for x in ("west", "west + size")
        for y in ("south", "south + size")
    )
    corners_sql = "SELECT area_id, west, south, size, west AS longitude, south AS latitude FROM squares WHERE filled"
    return f"""(
      WITH squares AS MATERIALIZED ({candidates_sql})
      SELECT * FROM squares SEMI JOIN (
        SELECT area_id, west, south, size FROM squares JOIN edges USING (area_id)
        WHERE least(x1, x2) <= west + size AND greatest(x1, x2) >= west
          AND least(y1, y2) <= south + size AND greatest(y1, y2) >= south
          AND least({orientations}) <= 0 AND greatest({orientations}) >= 0
        UNION ALL SELECT area_id, west, south, size FROM {filter_points_in_area(corners_sql)}
      ) USING (area_id, west, south, size))"""


def _cross_product(x: str, y: str) -> str:
    return f"((x2 - x1) * ({y} - y1) - (y2 - y1) * ({x} - x1))"


SHOTS_IN_POLYGONS = filter_points_in_area(
    """SELECT area_id, years, start_ts, end_ts, shotnumber, delta_time, longitude, latitude, rh95, cover,
              l2b_quality_flag, year
       FROM usable JOIN shots ON longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax WHERE filled"""
)

TILES_BY_AREA = filter_intersecting_cells(
    f"""SELECT area_id, filled, xmin, ymin, xmax, ymax, t.*, lon AS west, lat AS south, 5 AS size
        FROM usable JOIN ({TILE_INDEX}) t ON lon <= xmax AND lon + 5 >= xmin AND lat <= ymax AND lat + 5 >= ymin
        WHERE list_contains({YEARS}, year)"""
)

TILES_BY_SITE_LIST = f"""(
  SELECT * FROM (
    SELECT list_id, (floor(lon / 5) * 5)::SMALLINT AS lon, (floor(lat / 5) * 5)::SMALLINT AS lat, count(*) AS n_sites
    FROM sites WHERE {SITE_HAS_VALID_COORDS} GROUP BY 1, 2, 3
  ) JOIN (
    SELECT list_id, min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax
    FROM sites WHERE {SITE_HAS_VALID_COORDS} GROUP BY 1
  ) USING (list_id))"""

SHOTS_IN_PROBES = f"""(
  SELECT probe_id, shotnumber, delta_time, longitude, latitude, rh95 FROM probes p, shots
  WHERE {HAS_VALID_COORDS} AND radius_deg >= 0 AND {is_number("radius_deg")} AND {IN_WINDOW}
    AND (longitude - p.lon) * (longitude - p.lon) + (latitude - p.lat) * (latitude - p.lat)
        <= radius_deg * radius_deg)"""
