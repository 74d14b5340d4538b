"""DuckDB reference SQL for ``queries.canopy``."""

from __future__ import annotations

from pulsegrid.queries.common_sql import (
    EXTENT,
    IS_GOOD_QUALITY,
    HAS_VALID_COORDS,
    TIME,
    cell,
)

GRID_METRICS = f"""
SELECT {cell("1e-1")}, year({TIME})::INT AS year, count(*) AS n_shots, avg(rh95 * 1e-4) AS mean_rh95,
       stddev_samp(rh95 * 1e-4) AS sd_rh95, quantile_cont(rh95 * 1e-4, 0.9) AS p90_rh95,
       avg(nullif(cover, -32768) * 1e-2) AS mean_cover, avg(nullif(pai, -32768) * 1e-3) AS mean_pai,
       avg(nullif(fhd_normal, -32768) * 1e-2) AS mean_fhd
FROM shots WHERE {IS_GOOD_QUALITY} GROUP BY 1, 2, 3
"""

HEIGHT_TRENDS = f"""
SELECT {cell("1e-1")}, count(*) AS n_shots, min({TIME}) AS first_time, max({TIME}) AS last_time,
       avg(rh95 * 1e-4) AS mean_rh95, regr_slope(rh95 * 1e-4, delta_time / 31557600) AS slope_per_year
FROM shots WHERE {IS_GOOD_QUALITY} GROUP BY 1, 2 HAVING count(*) >= 10 AND max(delta_time) - min(delta_time) >= 365 * 86400
"""

REVISITS = f"""
SELECT cell_x, cell_y, count(*) AS n_visits, min(day) AS first_day, max(day) AS last_day,
       median(gap) AS median_gap_days, max(gap)::INT AS max_gap_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY cell_x, cell_y ORDER BY day) AS gap
      FROM (SELECT DISTINCT {cell("1e-1")}, {TIME}::DATE AS day FROM shots WHERE {HAS_VALID_COORDS}))
GROUP BY 1, 2
"""


def _gap_fill_cte(step: int) -> str:
    return f"""grid_{step} AS MATERIALIZED (
      SELECT * FROM grid_{step - 1} UNION ALL
      SELECT * FROM (SELECT (cell_x + dx)::INT AS cell_x, (cell_y + dy)::INT AS cell_y, {step}, avg(rh95)
                     FROM grid_{step - 1}, range(-1, 2) a(dx), range(-1, 2) b(dy) GROUP BY 1, 2)
      ANTI JOIN grid_{step - 1} USING (cell_x, cell_y))"""


FILLED_GRID = f"""
WITH grid_0 AS (
  SELECT {cell("1e-1")}, 0 AS filled_round, avg(rh95 * 1e-4) AS rh95 FROM shots WHERE {IS_GOOD_QUALITY} GROUP BY 1, 2
), {", ".join(map(_gap_fill_cte, range(1, 6)))}
SELECT * FROM grid_5
"""

CLIPPED_TERRAIN = f"""
WITH RECURSIVE remaining AS (
  SELECT {cell("1e-1")}, elev_lowestmode::HUGEINT AS v, 0 AS step FROM shots
  WHERE {HAS_VALID_COORDS} AND elev_lowestmode <> -2147483648
  UNION ALL
  SELECT cell_x, cell_y, v, step + 1 FROM (
    SELECT *, (n * v - s) * (n * v - s) <= 9 * (n * q - s * s) AS stays
    FROM (SELECT *, count(*) OVER w AS n, sum(v) OVER w AS s, sum(v * v) OVER w AS q
          FROM remaining WINDOW w AS (PARTITION BY cell_x, cell_y)))
  QUALIFY stays AND NOT bool_and(stays) OVER (PARTITION BY cell_x, cell_y))
SELECT cell_x, cell_y, max(count(*)) OVER w AS n_shots, count(*) AS n_kept, step AS n_rounds,
       avg(v * 1e-2) AS mean_elevation, min(v * 1e-2) AS min_elevation, max(v * 1e-2) AS max_elevation
FROM remaining GROUP BY cell_x, cell_y, step WINDOW w AS (PARTITION BY cell_x, cell_y) QUALIFY step = max(step) OVER w
"""

TRACK_RUNS = f"""
SELECT min(shotnumber) AS first_shot, max(shotnumber) AS last_shot, count(*) AS n_rows,
       min({TIME}) AS start_time, max({TIME}) AS end_time, {EXTENT}
FROM (SELECT *, shotnumber::HUGEINT - dense_rank() OVER (ORDER BY shotnumber) AS run FROM shots WHERE {HAS_VALID_COORDS})
GROUP BY run
"""


def _connected_components(nodes: str) -> str:
    """Build CTEs that label each node with its component's minimum ``id``, traversing from every local minimum."""
    return f"""walks AS (
      SELECT id, id AS origin FROM {nodes} ANTI JOIN links ON a = id AND b < a
      UNION SELECT b, origin FROM walks JOIN links ON a = id WHERE b > origin
    ), components AS (SELECT id, min(origin) AS origin FROM walks GROUP BY 1)"""


FOREST_PATCHES = f"""
WITH RECURSIVE forest AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY cell_x, cell_y) AS id
  FROM (SELECT {cell("1e-2")}, count(*) AS n, sum(cover) AS total FROM shots
        WHERE {HAS_VALID_COORDS} AND cover <> -32768 GROUP BY 1, 2 HAVING avg(cover) >= 3000)
), links AS MATERIALIZED (
  SELECT p.id AS a, q.id AS b FROM (SELECT * FROM forest, range(-1, 2) a(dx), range(-1, 2) b(dy)) p
  JOIN forest q ON q.cell_x = p.cell_x + dx AND q.cell_y = p.cell_y + dy
), {_connected_components("forest")}
SELECT arg_min(cell_x, id) AS cell_x, arg_min(cell_y, id) AS cell_y, count(*) AS n_cells, sum(n)::BIGINT AS n_shots,
       sum(total) / sum(n) * 1e-2 AS mean_cover
FROM forest JOIN components USING (id) GROUP BY origin
"""

TALL_CLUSTERS = f"""
WITH RECURSIVE tall AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY x, y) AS id
  FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM shots WHERE {IS_GOOD_QUALITY} AND rh95 >= 12000)
), pairs AS MATERIALIZED (
  SELECT p.id AS a, q.id AS b FROM tall p JOIN tall q ON q.x BETWEEN p.x - 0.003 AND p.x + 0.003
  WHERE (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= 2e-3 * 2e-3
), counted AS (SELECT a AS id, count(*) AS n FROM pairs GROUP BY 1),
cores AS (SELECT id FROM counted WHERE n >= 4),
links AS MATERIALIZED (SELECT * FROM pairs WHERE a IN (SELECT id FROM cores) AND b IN (SELECT id FROM cores)),
{_connected_components("cores")},
reached AS (SELECT a AS id, min(origin) AS origin FROM pairs JOIN components ON b = id GROUP BY 1)
SELECT p.x AS longitude, p.y AS latitude, n AS n_neighbours,
       CASE WHEN n >= 4 THEN 'core' WHEN origin IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       o.x AS cluster_lon, o.y AS cluster_lat
FROM tall p JOIN counted USING (id) LEFT JOIN reached USING (id) LEFT JOIN tall o ON o.id = origin
"""

TALLEST_SHOTS = f"""
SELECT lon, lat,
       (row_number() OVER (PARTITION BY lon, lat
                           ORDER BY h DESC, delta_time, shotnumber, longitude, latitude))::INT AS place,
       shotnumber, {TIME} AS shot_time, longitude, latitude, h * 1e-4 AS rh95
FROM (SELECT DISTINCT lon, lat, shotnumber, delta_time, longitude, latitude, rh95 AS h FROM shots WHERE {IS_GOOD_QUALITY})
QUALIFY place <= 10
"""
