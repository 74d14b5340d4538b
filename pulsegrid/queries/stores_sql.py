"""DuckDB SQL equivalents of the queries in ``queries.stores``."""

from __future__ import annotations

from pulsegrid.fields import CANOPY_FIELDS
from pulsegrid.queries.common_sql import (
    EXTENT,
    HAS_VALID_COORDS,
    TILE_INDEX,
    TIME,
    HAS_VALID_TIME,
    latest_revisions,
    encode_column,
    fits,
    raw,
    tile_name,
)
from pulsegrid.sources.schemas import RAW_CANOPY_MEASURES, RAW_HEIGHT_MEASURES

_BEAMS = "['0000', '0001', '0010', '0011', '0101', '0110', '1000', '1011']"

ACCEPTED_SHOTS = f"""
WITH passed AS MATERIALIZED (
  SELECT *, c.revision IS NOT NULL AS has_canopy
  FROM {latest_revisions("raw_heights")} h LEFT JOIN {latest_revisions("raw_canopy")} c USING (shotnumber)
  WHERE {HAS_VALID_COORDS} AND {HAS_VALID_TIME} AND list_contains({_BEAMS}, beam) AND {raw("sensitivity")} >= 95e-2
    AND {" AND ".join(map(fits, RAW_HEIGHT_MEASURES + RAW_CANOPY_MEASURES))})
SELECT floor(delta_time)::BIGINT AS delta_time, (list_position({_BEAMS}, beam) - 1)::SMALLINT AS beamname,
       shotnumber, latitude, longitude,
       {", ".join(f"{encode_column(name)} AS {name}" for name in RAW_HEIGHT_MEASURES)},
       {raw("solar_elevation")} < 0 AS night_flag,
       {", ".join(f"IF(has_canopy, {encode_column(name)}, NULL) AS {name}" for name in CANOPY_FIELDS)},
       (floor(longitude / 5) * 5)::SMALLINT AS lon, (floor(latitude / 5) * 5)::SMALLINT AS lat,
       year({TIME})::SMALLINT AS year
FROM passed
"""

PUBLISHED_INDEX = f"""
SELECT lon, lat, year, printf('/lon=%d/lat=%d/year=%d', lon, lat, year) AS dir,
       'https://store.example/points' || dir AS url, n_points,
       lon::INT AS xmin, lat::INT AS ymin, lon::INT + 5 AS xmax, lat::INT + 5 AS ymax
FROM ({TILE_INDEX})
"""

MERGE_CHANGES = f"""
WITH incoming AS MATERIALIZED ({ACCEPTED_SHOTS}), everything AS (
  SELECT lon, lat, year, rh95, true AS stored, shotnumber IN (SELECT shotnumber FROM incoming) AS matched FROM shots
  UNION ALL
  SELECT lon, lat, year, rh95, false, shotnumber IN (SELECT shotnumber FROM shots) FROM incoming)
SELECT lon, lat, year, count(*) FILTER (stored) AS n_before, count(*) FILTER (stored AND matched) AS n_removed,
       count(*) FILTER (NOT stored AND matched) AS n_updated,
       count(*) FILTER (NOT stored AND NOT matched) AS n_inserted,
       count(*) FILTER (NOT (stored AND matched)) AS n_after,
       coalesce(sum(nullif(rh95, -32768)) FILTER (NOT (stored AND matched)), 0)::BIGINT AS rh95_sum
FROM everything GROUP BY ALL
"""

MONTHLY_PARTITIONS = f"""
SELECT tile, year, month, printf('tile=%s/year=%d/month=%d', tile, year, month) AS dir,
       count(*) AS n_points, min(t) AS first_time, max(t) AS last_time
FROM (SELECT {tile_name("floor(longitude)", "floor(latitude)")} AS tile, {TIME} AS t,
             year(t)::INT AS year, month(t)::INT AS month
      FROM shots WHERE {HAS_VALID_COORDS})
GROUP BY ALL
"""

GRID_PARTITIONS = f"""
SELECT floor(latitude / 75e-2)::INT * 75 AS lat_key, floor(longitude / 6e-1)::INT * 60 AS lon_key,
       year({TIME})::INT AS year, month({TIME})::INT AS month, count(*) AS n_points, {EXTENT}
FROM shots WHERE longitude >= 12 AND longitude < 18 AND latitude >= 6 AND latitude < 12 GROUP BY 1, 2, 3, 4
"""

COMPACTED_FOLDERS = f"""
SELECT regexp_replace(object_name, '/?[^/]*$', '') AS folder, count(DISTINCT object_name) AS n_files_before,
       count(*) AS n_points, min({TIME}) AS first_time, max({TIME}) AS last_time,
       ceil(count(*) / 1e6)::BIGINT AS n_files_after
FROM geo_points GROUP BY 1
"""

PARTITION_KEY_CORRECTIONS = f"""
SELECT lon, lat, year, true_lon, true_lat, true_year, count(*) AS n_moved, min(shotnumber) AS min_shotnumber
FROM (SELECT *, (floor(longitude / 5) * 5)::SMALLINT AS true_lon, (floor(latitude / 5) * 5)::SMALLINT AS true_lat,
             year({TIME})::SMALLINT AS true_year
      FROM shots WHERE {HAS_VALID_COORDS})
WHERE (lon, lat, year) <> (true_lon, true_lat, true_year) GROUP BY ALL
"""

DEDUPLICATED_TILES = f"""
WITH kept AS (SELECT *, count(*) OVER (PARTITION BY shotnumber) AS sharing FROM (SELECT DISTINCT * FROM shots))
SELECT lon, lat, year, n_points AS n_rows, count(*) AS n_kept, count(*) FILTER (sharing > 1) AS n_shared_number
FROM kept JOIN ({TILE_INDEX}) USING (lon, lat, year) GROUP BY ALL
"""
