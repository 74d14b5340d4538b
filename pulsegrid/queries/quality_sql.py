"""DuckDB SQL equivalents of the queries in ``queries.quality``."""

from __future__ import annotations

from pulsegrid.fields import PER_SETTING_MEASURES, PUBLISHED_FIELDS, ALGORITHM_SETTINGS
from pulsegrid.queries.common_sql import latest_revisions, raw, to_utc
from pulsegrid.sources.schemas import RAW_CANOPY_MEASURES, RAW_HEIGHT_MEASURES


def _unpivot(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::DOUBLE AS v FROM {table}"
        for name in columns
    )


DESCRIBED_COLUMNS = r"""
WITH ranged AS (
  SELECT *, CASE WHEN regexp_full_match(trim(valid_range), '[+-]?[\d.]+ to ([+-]?[\d.]+|Inf)')
                 THEN split(trim(valid_range), ' to ')
                 WHEN regexp_full_match(trim(valid_range), '[\d.]+-([\d.]+|Inf)')
                 THEN split(trim(valid_range), '-') END AS ends
  FROM field_specs)
SELECT column_name, trim(description) AS description, trim(unit) AS unit,
       CASE trim(data_type) WHEN 'Uint8' THEN 'smallint' WHEN 'Int16' THEN 'smallint' WHEN 'Int32' THEN 'int'
            WHEN 'Int64' THEN 'bigint' WHEN 'Uint64' THEN 'bigint' WHEN 'Float64' THEN 'double'
            WHEN 'Boolean' THEN 'boolean' END AS stored_type,
       IF(scale < 1, 'double', stored_type) AS decoded_type, scale, nodata,
       ends[1]::DOUBLE AS valid_min, nullif(ends[2], 'Inf')::DOUBLE AS valid_max,
       NOT regexp_matches(column_name, '_a[1-6]$') AS in_reduced
FROM ranged
"""

ENCODING_LOSSES = f"""
WITH coded AS (
  SELECT column_name, {raw("v")} / scale AS q, round(q) AS code,
         code <> nodata AND CASE trim(data_type) WHEN 'Uint8' THEN code BETWEEN 0 AND 255
                                 WHEN 'Int16' THEN code BETWEEN -32768 AND 32767
                                 ELSE code BETWEEN -2147483648 AND 2147483647 END AS fits
  FROM ({_unpivot("raw_heights", RAW_HEIGHT_MEASURES)} UNION ALL {_unpivot("raw_canopy", RAW_CANOPY_MEASURES)})
  JOIN field_specs USING (column_name) WHERE nodata IS NOT NULL)
SELECT column_name, count(*) FILTER (q IS NULL) AS n_missing, count(*) FILTER (NOT fits) AS n_overflow,
       count(*) FILTER (fits) AS n_encoded, (min(code) FILTER (fits))::BIGINT AS min_code,
       (max(code) FILTER (fits))::BIGINT AS max_code, (sum(code) FILTER (fits))::BIGINT AS sum_code,
       round(max(abs(q - code)) FILTER (fits), 6) AS max_error
FROM coded GROUP BY 1
"""

_NUMERIC_COLUMNS = tuple(
    name for name, field in PUBLISHED_FIELDS.items() if field.data_type != "Boolean"
)

RANGE_AUDIT = f"""
WITH judged AS (
  SELECT column_name, CASE WHEN v IS NULL OR isnan(v) THEN 'null' WHEN v = nodata THEN 'nodata'
                           WHEN v < valid_min THEN 'below' WHEN v > valid_max THEN 'above' ELSE 'valid' END AS verdict
  FROM ({_unpivot("shots", _NUMERIC_COLUMNS)}) JOIN ({DESCRIBED_COLUMNS}) USING (column_name))
SELECT column_name, count(*) FILTER (verdict = 'null') AS n_null, count(*) FILTER (verdict = 'nodata') AS n_nodata,
       count(*) FILTER (verdict = 'below') AS n_below, count(*) FILTER (verdict = 'above') AS n_above,
       count(*) FILTER (verdict = 'valid') AS n_valid
FROM judged GROUP BY 1
"""

GRANULE_COMPLETENESS = f"""
SELECT coalesce(h.granule_id, c.granule_id) AS granule_id,
       count(*) FILTER (h.revision = c.revision) AS n_matched,
       count(*) FILTER (h.revision <> c.revision) AS n_mismatched,
       count(*) FILTER (c.revision IS NULL) AS n_heights_only, count(*) FILTER (h.revision IS NULL) AS n_canopy_only,
       {to_utc("max(greatest(h.received_at, c.received_at))")} AS last_received, n_matched = count(*) AS complete
FROM {latest_revisions("raw_heights")} h FULL JOIN {latest_revisions("raw_canopy")} c USING (shotnumber) GROUP BY 1
"""


def _agreement_query(measure: str, setting: int) -> str:
    scale, nodata = (
        ("1e-2", -2147483648) if measure == "elev_lowestmode" else ("1e-4", -32768)
    )
    return f"""
    SELECT '{measure}' AS measure, {setting} AS setting, count(d) AS n_pairs, count(*) FILTER (d = 0) AS n_equal,
           avg(d * {scale}) AS bias, sqrt(avg((d * {scale}) ^ 2)) AS rmse, max(abs(d)) * {scale} AS max_abs
    FROM (SELECT nullif({measure}_a{setting}, {nodata})::BIGINT - nullif({measure}, {nodata}) AS d FROM shots)"""


SETTING_AGREEMENT = " UNION ALL ".join(
    _agreement_query(measure, setting)
    for measure in PER_SETTING_MEASURES
    for setting in ALGORITHM_SETTINGS
)

QUALITY_CUBE = """
SELECT coalesce(b, 'all') AS beam_type, coalesce(n, 'all') AS light, coalesce(l, 'all') AS leaves, count(*) AS n_shots,
       avg((l2b_quality_flag IS TRUE)::INT) AS quality_share,
       avg(nullif(sensitivity, -32768) * 1e-4) AS mean_sensitivity, avg(nullif(cover, -32768) * 1e-2) AS mean_cover
FROM (SELECT *, CASE WHEN beamname BETWEEN 0 AND 3 THEN 'coverage' WHEN beamname BETWEEN 4 AND 7 THEN 'power'
                     ELSE 'unknown' END AS b,
             CASE night_flag WHEN true THEN 'night' WHEN false THEN 'day' ELSE 'unknown' END AS n,
             CASE leaf_off_flag WHEN true THEN 'off' WHEN false THEN 'on' ELSE 'unknown' END AS l
      FROM shots)
GROUP BY CUBE (b, n, l)
"""
