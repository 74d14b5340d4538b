"""DuckDB SQL equivalents of the queries in ``queries.joins``."""

from __future__ import annotations

from pulsegrid.queries.common_sql import (
    AREAS,
    IS_GOOD_QUALITY,
    IN_WINDOW,
    EPOCH_MICROS,
    HAS_VALID_COORDS,
    SITE_HAS_VALID_COORDS,
    SHOTS_IN_POLYGONS,
    TILES_BY_SITE_LIST,
    TIME,
    YEARS,
    cell,
    filter_points_in_area,
    is_number,
)


def shots_within_radius(radius: str) -> str:
    """Build a subquery joining sites to shots within ``radius``, with squared distance ``d2``. Skips invalid coordinates."""
    return f"""(
      SELECT *, (longitude - x) * (longitude - x) + (latitude - y) * (latitude - y) AS d2
      FROM (SELECT * EXCLUDE (lon, lat), lon AS x, lat AS y, {radius} AS r FROM sites
            WHERE {SITE_HAS_VALID_COORDS} AND r >= 0 AND {is_number("r")})
      JOIN shots ON longitude BETWEEN x - r - 1e-6 AND x + r + 1e-6
      WHERE {HAS_VALID_COORDS} AND d2 <= r * r)"""


SHOTS_IN_AREAS = f"""
WITH {AREAS}
SELECT area_id, shotnumber, {TIME} AS shot_time, longitude, latitude, rh95 FROM {SHOTS_IN_POLYGONS} WHERE {IN_WINDOW}
"""

UNMASKED_SHOTS = f"""
WITH {AREAS}
SELECT shotnumber, delta_time, longitude, latitude
FROM shots ANTI JOIN {SHOTS_IN_POLYGONS} USING (longitude, latitude) WHERE {HAS_VALID_COORDS}
"""

TRANSECTS = f"""
WITH {AREAS}, distances AS (
  SELECT area_id, longitude, latitude, x2 - x1 AS dx, y2 - y1 AS dy,
         CASE WHEN (longitude - x1) * dx + (latitude - y1) * dy <= 0
                THEN sqrt((longitude - x1) ^ 2 + (latitude - y1) ^ 2)
              WHEN (longitude - x2) * dx + (latitude - y2) * dy >= 0
                THEN sqrt((longitude - x2) ^ 2 + (latitude - y2) ^ 2)
              ELSE abs(dx * (latitude - y1) - dy * (longitude - x1)) / sqrt(dx * dx + dy * dy) END AS d
  FROM usable JOIN edges USING (area_id)
  JOIN (SELECT DISTINCT longitude, latitude FROM shots WHERE {HAS_VALID_COORDS})
    ON longitude BETWEEN xmin - 0.02 AND xmax + 0.02 AND latitude BETWEEN ymin - 0.02 AND ymax + 0.02
  WHERE kind = 'LineString')
SELECT area_id, shotnumber, delta_time, round(d, 8) AS distance_deg,
       nullif(elev_lowestmode, -2147483648) * 1e-2 AS elev_lowestmode, nullif(rh95, -32768) * 1e-4 AS rh95
FROM (SELECT area_id, longitude, latitude, min(d) AS d FROM distances GROUP BY ALL)
JOIN shots USING (longitude, latitude) WHERE d <= 1e-2
"""

ZONAL_STATISTICS = f"""
WITH {AREAS}
SELECT area_id, count(rh95) AS n_shots, avg(rh95 * 1e-4) AS mean_rh95, median(rh95 * 1e-4) AS median_rh95,
       max(rh95 * 1e-4) AS max_rh95, avg(nullif(cover, -32768) * 1e-2) AS mean_cover
FROM usable LEFT JOIN (SELECT * FROM {SHOTS_IN_POLYGONS} WHERE {IS_GOOD_QUALITY} AND {IN_WINDOW}) USING (area_id)
WHERE filled GROUP BY 1
"""

YEARLY_CHANGE = f"""
WITH {AREAS}
SELECT *, lag(year) OVER w AS previous_year, mean_rh95 - lag(mean_rh95) OVER w AS rh95_change
FROM (SELECT area_id, year({TIME})::INT AS year, count(*) AS n_shots, avg(rh95 * 1e-4) AS mean_rh95
      FROM {SHOTS_IN_POLYGONS} WHERE {IS_GOOD_QUALITY} AND list_contains({YEARS}, year({TIME})) GROUP BY 1, 2)
WINDOW w AS (PARTITION BY area_id ORDER BY year)
"""

_PIXEL_CENTRES = """
SELECT area_id, cell_x, cell_y, (cell_x + 5e-1) * 1e-2 AS longitude, (cell_y + 5e-1) * 1e-2 AS latitude
FROM (SELECT *, unnest(generate_series(floor(ymin * 100)::INT - 1, floor(ymax * 100)::INT + 1)) AS cell_y
      FROM (SELECT *, unnest(generate_series(floor(xmin * 100)::INT - 1, floor(xmax * 100)::INT + 1)) AS cell_x
            FROM usable WHERE filled))
"""

AREA_COVERAGE = f"""
WITH {AREAS}, observed AS (SELECT DISTINCT {cell("1e-2")}, true AS seen FROM shots WHERE {IS_GOOD_QUALITY})
SELECT area_id, count(cell_x) AS n_pixels, count(seen) AS n_observed, n_observed / nullif(n_pixels, 0) AS coverage
FROM usable LEFT JOIN {filter_points_in_area(_PIXEL_CENTRES)} USING (area_id) LEFT JOIN observed USING (cell_x, cell_y)
WHERE filled GROUP BY 1
"""

LIST_SUBSETS = f"""
SELECT list_id, shotnumber, delta_time, longitude, latitude, rh95 FROM {TILES_BY_SITE_LIST} JOIN shots USING (lon, lat)
WHERE year BETWEEN 2019 AND 2023 AND longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax
"""

SHOTS_NEAR_SITES = f"""
SELECT site_id, shotnumber, delta_time, rh95, sqrt(d2) AS distance_deg FROM {shots_within_radius("radius_deg")}
"""

NEAREST_SHOTS = f"""
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY d2, shotnumber, delta_time))::INT AS neighbour,
       shotnumber, delta_time, sqrt(d2) AS distance_deg
FROM {shots_within_radius("1e0")} QUALIFY neighbour <= 5
"""

LATEST_SHOTS = f"""
SELECT site_id, shotnumber, {TIME} AS shot_time, rh95 * 1e-4 AS rh95,
       (epoch_us(s.surveyed_at) - {EPOCH_MICROS}) // 1000000 AS age_seconds
FROM sites s LEFT JOIN (
  SELECT * FROM {shots_within_radius("radius_deg")} WHERE {IS_GOOD_QUALITY} AND {EPOCH_MICROS} <= epoch_us(surveyed_at)
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY delta_time DESC, d2, shotnumber, rh95) = 1
) USING (site_id)
"""

REPEAT_FOOTPRINTS = f"""
WITH good AS (SELECT DISTINCT shotnumber, {TIME} AS t, longitude AS x, latitude AS y, rh95 FROM shots WHERE {IS_GOOD_QUALITY})
SELECT * REPLACE (round(distance_m, 3) AS distance_m) FROM (
  SELECT a.shotnumber AS shot_before, b.shotnumber AS shot_after, a.t AS time_before, b.t AS time_after,
         2 * 6371010 * asin(sqrt(least(1, sin(radians(b.y - a.y) / 2) ^ 2
           + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2))) AS distance_m,
         (b.rh95::INT - a.rh95) * 1e-4 AS rh95_change
  FROM good a JOIN good b ON b.y BETWEEN a.y - 0.0003 AND a.y + 0.0003
  WHERE date_diff('second', a.t, b.t) >= 2592000
) pairs WHERE pairs.distance_m <= 25
"""
