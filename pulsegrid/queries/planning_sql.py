"""DuckDB SQL equivalents of the queries in ``queries.planning``."""

from __future__ import annotations

from pulsegrid.queries.common_sql import (
    AREAS,
    HAS_VALID_COORDS,
    TILE_INDEX,
    TILES_BY_AREA,
    TILES_BY_SITE_LIST,
    TIME,
    YEARS,
    filter_intersecting_cells,
    tile_name,
    to_utc,
)

_FIRST_MONTH = f"date_trunc('month', coalesce({to_utc('start_ts')}, TIMESTAMP '2019-04-18'))::TIMESTAMP"
_LAST_MONTH = f"date_trunc('month', coalesce({to_utc('end_ts')}, TIMESTAMP '2023-03-16'))::TIMESTAMP"
_HAS_NO_DATE_RANGE = "(start_ts IS NULL AND end_ts IS NULL)"
_MONTHS = f"(SELECT *, unnest(generate_series({_FIRST_MONTH}, {_LAST_MONTH}, INTERVAL 1 MONTH)) AS m FROM usable)"


def _envelope_cells(cell_sizes: str) -> str:
    def unnest_cell_origins(min_col: str, max_col: str) -> str:
        indexes = f"generate_series(floor(({min_col} - pad) / size)::INT, floor(({max_col} + pad) / size)::INT)"
        return f"(unnest({indexes}) * size)::INT"

    return f"""SELECT *, {unnest_cell_origins("ymin", "ymax")} AS south FROM (
                 SELECT *, {unnest_cell_origins("xmin", "xmax")} AS west FROM (SELECT *, unnest({cell_sizes}) AS size FROM usable))"""


AREA_STATUS = f"""
WITH {AREAS}
SELECT area_id, status, u.kind, n_positions, xmin, ymin, xmax, ymax,
       6371.01e0 ^ 2 * radians(xmax - xmin) * (sin(radians(ymax)) - sin(radians(ymin))) AS box_km2
FROM checked LEFT JOIN usable u USING (area_id)
"""

ENVELOPE_TILES = f"""
WITH {AREAS}
SELECT area_id, west AS cell_x, south AS cell_y, {tile_name("west", "south")} AS tile FROM ({_envelope_cells("[1]")})
"""

INTERSECTING_GRID_TILES = f"""
WITH {AREAS}
SELECT area_id, size AS size_deg, west, south, {tile_name("west", "south")} AS tile
FROM {filter_intersecting_cells(_envelope_cells("[1, 3, 6]"))}
"""

AREA_MONTHS = (
    f"WITH {AREAS} SELECT area_id, strftime(m, '%Y-%m') AS month FROM {_MONTHS}"
)

READ_PLAN = f"""
WITH {AREAS}, blocks AS (
  SELECT DISTINCT area_id, IF(whole, strftime(m, '%Y'), strftime(m, '%Y-%m')) AS block,
         '/year=' || year(m) || IF(whole, '', '/month=' || month(m)) AS path
  FROM (SELECT *, count(*) OVER (PARTITION BY area_id, year(m)) = 12 AS whole FROM {_MONTHS} WHERE NOT {_HAS_NO_DATE_RANGE})
  UNION ALL SELECT area_id, 'all', '' FROM usable WHERE {_HAS_NO_DATE_RANGE})
SELECT area_id, {tile_name("west", "south")} AS tile, block, 'tile=' || tile || path AS dir
FROM blocks JOIN ({_envelope_cells("[1]")}) USING (area_id)
"""

SELECTION_COUNTS = f"""
WITH {AREAS}, counts AS (
  SELECT floor(longitude) AS x, floor(latitude) AS y, date_trunc('month', {TIME}) AS m, count(*) AS n
  FROM shots WHERE {HAS_VALID_COORDS} GROUP BY ALL)
SELECT area_id, count(DISTINCT (west, south)) AS n_tiles, count(n) AS n_tile_months,
       coalesce(sum(n), 0)::BIGINT AS n_rows
FROM ({_envelope_cells("[1]")}) LEFT JOIN counts
  ON x = west AND y = south AND ({_HAS_NO_DATE_RANGE} OR m BETWEEN {_FIRST_MONTH} AND {_LAST_MONTH})
GROUP BY 1
"""

TILE_COUNTS = TILE_INDEX

TILE_DENSITY = f"""
SELECT year, lon, lat, n_points / 1e6 AS million_points,
       6371.01e0 ^ 2 * radians(5) * (sin(radians(lat + 5)) - sin(radians(lat))) AS tile_km2,
       n_points / tile_km2 AS points_per_km2
FROM ({TILE_INDEX})
"""

INTERSECTING_INDEX_TILES = f"WITH {AREAS} SELECT area_id, lon, lat, year, n_points, xmin, ymin, xmax, ymax FROM {TILES_BY_AREA}"

SNAPPED_TILES = f"""
WITH {AREAS}
SELECT area_id, lon, lat, year, n_points FROM usable, ({TILE_INDEX})
WHERE lon BETWEEN floor(xmin / 5) * 5 AND floor(xmax / 5) * 5
  AND lat BETWEEN floor(ymin / 5) * 5 AND floor(ymax / 5) * 5
  AND list_contains({YEARS}, year)
"""

LIST_TILES = f"""
SELECT list_id, lon, lat, year, n_points, n_sites, xmin, ymin, xmax, ymax
FROM {TILES_BY_SITE_LIST} JOIN ({TILE_INDEX}) USING (lon, lat) WHERE year BETWEEN 2019 AND 2023
"""

SHOTS_IN_INTERSECTING_TILES = f"""
SELECT shotnumber, delta_time, rh95, lon, lat, year FROM shots SEMI JOIN ({INTERSECTING_INDEX_TILES}) USING (lon, lat, year)
"""

DOWNLOAD_VOLUMES = f"""
WITH {AREAS}
SELECT area_id, n_tiles, total AS n_points, total / 1e6 AS million_points, total > 10000000 AS needs_confirmation
FROM (SELECT area_id, count(year) AS n_tiles, coalesce(sum(n_points), 0)::BIGINT AS total
      FROM usable LEFT JOIN {TILES_BY_AREA} USING (area_id) GROUP BY 1)
"""
