"""DuckDB SQL equivalents of the queries in ``queries.layouts``."""

from __future__ import annotations

from pulsegrid.queries.common_sql import HAS_VALID_COORDS, SHOTS_IN_PROBES, TIME, to_utc


def _time_partition_key(time_expr: str) -> str:
    month_key = f"year({time_expr}) * 100 + month({time_expr})"
    return f"CASE time_grain WHEN 'year' THEN year({time_expr}) WHEN 'month' THEN {month_key} ELSE 0 END"


_PARTITIONS = f"""
candidates AS (SELECT * FROM layouts WHERE cell_lon > 0 AND cell_lat > 0 AND NOT isnan(cell_lon + cell_lat)),
parts AS (
  SELECT layout_id, floor(longitude / cell_lon) AS x, floor(latitude / cell_lat) AS y, {_time_partition_key(TIME)} AS period,
         count(*) AS n
  FROM shots, candidates WHERE {HAS_VALID_COORDS} GROUP BY ALL)
"""

_COSTS = f"""{_PARTITIONS},
cells AS (
  SELECT *, radius_deg >= 0 AND greatest(x * cell_lon - lon, lon - (x + 1) * cell_lon, 0) ^ 2
            + greatest(y * cell_lat - lat, lat - (y + 1) * cell_lat, 0) ^ 2 <= radius_deg * radius_deg AS touched
  FROM (SELECT *, unnest(generate_series(floor((lat - radius_deg) / cell_lat)::INT,
                                         floor((lat + radius_deg) / cell_lat)::INT)) AS y
        FROM (SELECT *, unnest(generate_series(floor((lon - radius_deg) / cell_lon)::INT,
                                               floor((lon + radius_deg) / cell_lon)::INT)) AS x
              FROM candidates, probes WHERE isfinite(lon + lat + radius_deg)))
), costs AS (
  SELECT layout_id, probe_id, coalesce(n_cells, 0) AS cells_envelope, coalesce(n_touched, 0) AS cells_touched,
         coalesce(n_parts, 0) AS partitions_read, coalesce(n_rows, 0)::BIGINT AS rows_read
  FROM candidates CROSS JOIN probes
  LEFT JOIN (SELECT layout_id, probe_id, count(*) AS n_cells, count(*) FILTER (touched) AS n_touched
             FROM cells GROUP BY ALL) USING (layout_id, probe_id)
  LEFT JOIN (SELECT layout_id, probe_id, count(*) AS n_parts, sum(n) AS n_rows
             FROM cells JOIN parts USING (layout_id, x, y)
             WHERE (touched OR key_kind <> 'named')
               AND period BETWEEN {_time_partition_key(to_utc("start_ts"))} AND {_time_partition_key(to_utc("end_ts"))}
             GROUP BY ALL) USING (layout_id, probe_id))
"""

PARTITION_SIZES = f"""
WITH {_PARTITIONS}
SELECT layout_id, count(n) AS n_partitions, min(n) AS min_rows, quantile_cont(n, 0.5) AS median_rows,
       quantile_cont(n, 0.95) AS p95_rows, max(n) AS max_rows, max(n) / sum(n) AS largest_share
FROM candidates LEFT JOIN parts USING (layout_id) GROUP BY 1
"""

SELECTIVITY = f"""
WITH {_COSTS}
SELECT costs.*, coalesce(kept, 0) AS rows_kept
FROM costs LEFT JOIN (SELECT probe_id, count(*) AS kept FROM {SHOTS_IN_PROBES} GROUP BY 1) USING (probe_id)
"""

RANKED_LAYOUTS = f"""
WITH {_COSTS}
SELECT *, (row_number() OVER (ORDER BY rows_median, partitions_median, layout_id))::INT AS cost_rank FROM (
  SELECT layout_id, (SELECT count(*) FROM parts WHERE parts.layout_id = candidates.layout_id) AS n_partitions,
         quantile_cont(rows_read, 0.25) AS rows_q1, quantile_cont(rows_read, 0.5) AS rows_median,
         quantile_cont(rows_read, 0.75) AS rows_q3, quantile_cont(partitions_read, 0.25) AS partitions_q1,
         quantile_cont(partitions_read, 0.5) AS partitions_median, quantile_cont(partitions_read, 0.75) AS partitions_q3
  FROM candidates LEFT JOIN costs USING (layout_id) GROUP BY 1)
"""

QUADTREE_LEAVES = f"""
WITH placed AS (SELECT row_number() OVER () AS id, longitude, latitude FROM shots WHERE {HAS_VALID_COORDS}), nodes AS (
  SELECT *, count(*) OVER (PARTITION BY depth, cell_x, cell_y) AS n_shots
  FROM (SELECT id, depth::INT AS depth, 5 / 2 ^ depth AS size_deg,
               floor(longitude / size_deg)::INT AS cell_x, floor(latitude / size_deg)::INT AS cell_y
        FROM placed, range(13) depths(depth)))
SELECT DISTINCT depth, cell_x, cell_y, size_deg, n_shots FROM nodes
WHERE n_shots <= 50 OR n_shots <= (SELECT count(*) / 2000 FROM placed) OR depth = 12
QUALIFY depth = min(depth) OVER (PARTITION BY id)
"""
