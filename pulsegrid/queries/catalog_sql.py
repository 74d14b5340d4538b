"""DuckDB reference SQL for ``queries.catalog``."""

from __future__ import annotations

from pulsegrid.queries.common_sql import AREAS, IS_DATA_FILE, FILE_STATISTICS
from pulsegrid.queries.rasters_sql import RASTERIZED_PIXELS

_ITEM_ID = "split_part(array_to_string(split(object_name, '/')[5:], '_'), '.', 1)"


def _key(name: str) -> str:
    return f"TRY_CAST(regexp_extract(object_name, '/{name}=(-?[0-9]+)/', 1) AS INT) AS {name}"


INVENTORY = f"""
SELECT object_name, {_ITEM_ID} AS item_id, {_key("lon")}, {_key("lat")}, {_key("year")}, size_bytes,
       coalesce(n, 0) AS n_rows,
       CASE WHEN size_bytes IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM bucket_objects FULL JOIN (SELECT object_name, count(*) AS n FROM geo_points GROUP BY 1) USING (object_name)
WHERE {IS_DATA_FILE}
"""

STATISTICS_PER_FILE = FILE_STATISTICS

ITEMS = f"""
SELECT object_name, {_ITEM_ID} AS item_id, split_part(object_name, '/', 4) AS asset_key,
       'https://store.example/' || object_name AS href, size_bytes, n_points, start_time, end_time,
       xmin, ymin, xmax, ymax,
       floor(xmin)::INT AS west, floor(ymin)::INT AS south, ceil(xmax)::INT AS east, ceil(ymax)::INT AS north
FROM bucket_objects JOIN ({FILE_STATISTICS}) USING (object_name) WHERE {IS_DATA_FILE}
"""

ITEM_RASTERS = f"""
SELECT object_name, IF(strlen(item_id) <= 242, 'overview_' || item_id || '.tif', 'overview.tif') AS file_name,
       width, height, x0, y1,
       (xmax + 1e-2 - x0) / width AS pixel_width, (y1 - (ymin - 1e-2)) / height AS pixel_height,
       count(*) FILTER (value <> 0) AS n_pixels, sum(value)::BIGINT AS value_sum,
       'https://store.example/schema.json' AS extension, 'https://store.example/' AS provider_url,
       'Point store host' AS provider_description
FROM ({ITEMS}) JOIN ({RASTERIZED_PIXELS}) USING (object_name) GROUP BY ALL
"""

COLLECTION_EXTENT = f"""
SELECT count(*) AS n_items, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       coalesce(sum(n_points), 0)::BIGINT AS n_points,
       min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax,
       min(start_time) AS start_time, max(end_time) AS end_time
FROM ({ITEMS})
"""

OVERVIEW_FEATURES = f"""
SELECT href AS asset_file, item_id, size_bytes / 1048576 AS size_in_mb, n_points AS point_counts,
       strftime(start_time, '%Y-%m-%dT%H:%M:%SZ') AS start_date, strftime(end_time, '%Y-%m-%dT%H:%M:%SZ') AS end_date,
       to_json([[east, south], [east, north], [west, north], [west, south], [east, south]])::VARCHAR AS footprint
FROM ({ITEMS})
"""

FOLDER_FEATURES = f"""
SELECT regexp_extract(object_name, '^lidar/ard/level2/points_v2(.*)/', 1, 's') AS dir, count(*) AS n_items,
       sum(size_bytes) / 1048576 AS size_in_mb, sum(n_points)::BIGINT AS point_counts,
       strftime(min(start_time), '%Y-%m-%dT%H:%M:%SZ') AS start_date,
       strftime(max(end_time), '%Y-%m-%dT%H:%M:%SZ') AS end_date,
       min(west) AS west, min(south) AS south, max(east) AS east, max(north) AS north
FROM ({ITEMS}) GROUP BY 1
"""

ITEMS_BY_AREA = f"""
WITH {AREAS}
SELECT area_id, object_name, size_bytes, n_points FROM usable a, ({ITEMS}) i
WHERE i.xmin <= a.xmax AND i.xmax >= a.xmin AND i.ymin <= a.ymax AND i.ymax >= a.ymin
  AND coalesce(epoch_us(end_time) > epoch_us(start_ts), true)
  AND coalesce(epoch_us(start_time) < epoch_us(end_ts), true)
  AND coalesce(start_ts < end_ts, true)
"""
