"""DuckDB reference SQL for ``queries.downloads``."""

from __future__ import annotations

from pulsegrid.fields import RELATIVE_HEIGHT_COLUMNS, REDUCED_COLUMNS
from pulsegrid.queries.common_sql import (
    AREAS,
    IN_BOW_TIE,
    SHOTS_IN_PROBES,
    TILE_INDEX,
    TILES_BY_AREA,
    TIME,
    decode_columns,
)

_IN_MISSION_YEARS = "year BETWEEN 2019 AND 2023"
_IN_SQUARE = "longitude BETWEEN 17 AND 18 AND latitude BETWEEN 6 AND 7"

# A tile intersects the two triangles if its nearest longitude is within their width at its outermost latitude.
_TILE_INTERSECTS_BOW_TIE = """lat <= 12 AND lat + 5 >= 6
  AND greatest(lon - 15, 15 - (lon + 5), 0) <= greatest(least(lat + 5, 12) - 9, 9 - greatest(lat, 6))"""

DECODED_SQUARE = f"""
SELECT {decode_columns(REDUCED_COLUMNS)} FROM shots
WHERE {_IN_SQUARE} AND lon BETWEEN 12 AND 18 AND lat BETWEEN 1 AND 7 AND year IN (2021, 2022, 2023)
"""

MAP_POINTS = f"""
SELECT {decode_columns(["beamname", "shotnumber", "elev_lowestmode", *RELATIVE_HEIGHT_COLUMNS, "sensitivity", "night_flag", "cover"])},
       longitude AS x, latitude AS y
FROM shots
WHERE longitude BETWEEN -0.096983e0 AND 0.088887e0 AND latitude BETWEEN 44.189111e0 AND 44.27686e0
  AND lon BETWEEN -5 AND 0 AND lat BETWEEN 40 AND 44 AND year IN (2020, 2021)
"""

ENVELOPE_SUBSET = f"""
SELECT {", ".join(REDUCED_COLUMNS)} FROM shots
WHERE longitude BETWEEN 12 AND 18 AND latitude BETWEEN 6 AND 12 AND {_TILE_INTERSECTS_BOW_TIE} AND {_IN_MISSION_YEARS}
"""

EXPORTED_TILES = f"""
SELECT lon, lat, year, printf('tile_lon=%d_lat=%d_year=%d', lon, lat, year) AS export_name, n_points,
       (sum(n_points) OVER ())::BIGINT AS total_points, total_points > 10000000 AS needs_confirmation
FROM ({TILE_INDEX}) WHERE {_TILE_INTERSECTS_BOW_TIE} AND {_IN_MISSION_YEARS}
"""

AREA_SUBSETS = f"""
WITH {AREAS}
SELECT area_id, t.lon, t.lat, t.year, count(shotnumber) AS n_points,
       min(shotnumber) AS min_shotnumber, max(shotnumber) AS max_shotnumber
FROM {TILES_BY_AREA} t LEFT JOIN shots s
  ON s.lon = t.lon AND s.lat = t.lat AND s.year = t.year
 AND longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax
GROUP BY 1, 2, 3, 4
"""

MIXED_EXPORTS = f"""
WITH tile AS (SELECT * FROM shots WHERE lon = 15 AND lat = 5 AND year IN (2021, 2022, 2023))
SELECT 'tile' AS origin, shotnumber, delta_time, longitude, latitude, rh95, rh95_a1, cover, NULL::SMALLINT AS year
FROM tile
UNION ALL
SELECT 'subset', shotnumber, delta_time, longitude, latitude, rh95, NULL, cover, year FROM tile WHERE {_IN_SQUARE}
"""

TILE_MONTHS = f"""
SELECT latitude, longitude, elev_lowestmode * 1e-2 AS elev_lowestmode,
       rh25 * 1e-4 AS rh25, rh50 * 1e-4 AS rh50, rh75 * 1e-4 AS rh75, l2b_quality_flag
FROM shots
WHERE floor(longitude) BETWEEN 95 AND 105 AND floor(latitude) IN (20, 21)
  AND strftime({TIME}, '%Y-%m') BETWEEN '2020-01' AND '2021-06'
"""

PROBE_SHOTS = f"SELECT probe_id, shotnumber, {TIME} AS shot_time, longitude, latitude, rh95 FROM {SHOTS_IN_PROBES}"

POLYGON_SHOTS = f"""
SELECT shotnumber, {TIME} AS shot_time, longitude, latitude, rh95 FROM shots
WHERE {IN_BOW_TIE} AND shot_time > '2020-01-01' AND shot_time < '2021-06-01'
"""
