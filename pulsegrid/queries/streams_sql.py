"""DuckDB SQL batch queries equivalent to the final results of ``queries.streams``."""

from __future__ import annotations

from pulsegrid.queries.common_sql import (
    AREAS,
    EPOCH_MICROS,
    HAS_VALID_COORDS,
    SHOTS_IN_POLYGONS,
    TIME,
    HAS_VALID_TIME,
    YEARS,
    latest_revisions,
    raw,
    to_utc,
)

_MEETS_MIN_SENSITIVITY = f"({raw('sensitivity')} >= 95e-2)"
_WEEK_MICROS = "604800000000"

INGESTED_RECORDS = f"""
SELECT DISTINCT shotnumber, revision, {to_utc("received_at")} AS received_at, {TIME} AS shot_time, longitude, latitude,
       (floor(longitude / 5) * 5)::SMALLINT AS lon, (floor(latitude / 5) * 5)::SMALLINT AS lat,
       year({TIME})::SMALLINT AS year
FROM raw_heights WHERE {HAS_VALID_COORDS} AND {HAS_VALID_TIME} AND {_MEETS_MIN_SENSITIVITY}
"""

LATEST_SHOT_REVISIONS = f"""
SELECT shotnumber, granule_id, revision, {to_utc("received_at")} AS received_at,
       {raw("longitude")} AS longitude, {raw("latitude")} AS latitude, {raw("rh95")} AS rh95
FROM {latest_revisions("raw_heights")}
"""

JOINED_PRODUCTS = f"""
SELECT DISTINCT h.shotnumber, h.revision, {to_utc("h.received_at")} AS heights_received,
       {to_utc("c.received_at")} AS canopy_received, {raw("rh95")} AS rh95, {raw("cover")} AS cover
FROM raw_heights h LEFT JOIN raw_canopy c ON h.shotnumber = c.shotnumber AND h.revision = c.revision
 AND abs(epoch_us(h.received_at) - epoch_us(c.received_at)) <= {_WEEK_MICROS}
"""

DAILY_QUALITY = f"""
SELECT {TIME}::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (epoch_us(received_at) - {EPOCH_MICROS} > {_WEEK_MICROS}) AS n_late,
       count(*) FILTER ({HAS_VALID_COORDS} IS NOT TRUE) AS n_unplaced,
       count(*) FILTER ({_MEETS_MIN_SENSITIVITY} IS NOT TRUE) AS n_low_sensitivity, {to_utc("max(received_at)")} AS last_received
FROM raw_heights WHERE {HAS_VALID_TIME} GROUP BY 1
"""

TILE_STATISTICS = f"""
SELECT lon, lat, year, count(*) AS n_points, min({TIME}) AS start_time, max({TIME}) AS end_time,
       min(longitude) FILTER ({HAS_VALID_COORDS}) AS xmin, min(latitude) FILTER ({HAS_VALID_COORDS}) AS ymin,
       max(longitude) FILTER ({HAS_VALID_COORDS}) AS xmax, max(latitude) FILTER ({HAS_VALID_COORDS}) AS ymax
FROM shots GROUP BY ALL
"""

FEED_SUMMARY = f"""
WITH {AREAS}
SELECT area_id, strftime({TIME}, '%Y-%m') AS month, count(*) AS n_shots, max({TIME}) AS last_time
FROM {SHOTS_IN_POLYGONS} WHERE list_contains({YEARS}, year) GROUP BY 1, 2
"""

OVERPASSES = f"""
SELECT lon, lat, min({TIME}) AS start_time, max({TIME}) AS end_time, count(*) AS n_shots,
       count(*) FILTER (beamname BETWEEN 4 AND 7) AS n_power
FROM (SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY lon, lat ORDER BY delta_time) AS overpass
      FROM (SELECT *, delta_time - lag(delta_time) OVER (PARTITION BY lon, lat ORDER BY delta_time) AS gap FROM shots))
GROUP BY lon, lat, overpass
"""
