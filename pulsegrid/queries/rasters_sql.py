"""DuckDB SQL equivalents of the queries in ``queries.rasters``."""

from __future__ import annotations

from pulsegrid.queries.common_sql import HAS_VALID_COORDS

RASTERIZED_PIXELS = f"""
WITH grids AS (
  SELECT object_name, min(longitude) - 1e-2 AS x0, max(longitude) + 1e-2 AS x1,
         min(latitude) - 1e-2 AS y0, max(latitude) + 1e-2 AS y1,
         floor((x1 - x0) / 1e-2)::INT AS width, floor((y1 - y0) / 1e-2)::INT AS height
  FROM geo_points WHERE {HAS_VALID_COORDS} GROUP BY 1)
SELECT object_name, floor((y1 - latitude) / ((y1 - y0) / height))::INT AS pixel_row,
       floor((longitude - x0) / ((x1 - x0) / width))::INT AS pixel_col,
       last(coalesce(rh95, 0) ORDER BY delta_time, shotnumber, coalesce(rh95, 0))::SMALLINT AS value,
       count(*) AS n_points, width, height, x0, y1
FROM geo_points JOIN grids USING (object_name) WHERE {HAS_VALID_COORDS} GROUP BY ALL
"""

NORMALIZED_PIXELS = f"""
SELECT object_name, pixel_row, pixel_col, value, IF(value = 0, 0, (value - lo) / nullif(hi - lo, 0)) AS normalized
FROM (SELECT *, (min(value) FILTER (value > 0) OVER w)::DOUBLE AS lo, (max(value) OVER w)::DOUBLE AS hi
      FROM ({RASTERIZED_PIXELS}) WINDOW w AS (PARTITION BY object_name))
"""

PYRAMID_PIXELS = f"""
SELECT level::INT AS level, floor(floor(longitude / 1e-2) / 2 ^ level)::INT AS cell_x,
       floor(floor(latitude / 1e-2) / 2 ^ level)::INT AS cell_y,
       floor(cell_x / 256)::INT AS block_x, floor(cell_y / 256)::INT AS block_y,
       count(*) AS n_shots, avg(rh95 * 1e-4) AS mean_rh95, max(rh95 * 1e-4) AS max_rh95
FROM shots, range(9) levels(level) WHERE {HAS_VALID_COORDS} AND rh95 BETWEEN -21300 AND 21300 GROUP BY 1, 2, 3
"""
