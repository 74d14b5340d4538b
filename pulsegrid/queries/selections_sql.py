"""DuckDB SQL equivalents of the queries in ``queries.selections``."""

from __future__ import annotations

from pulsegrid.fields import (
    HEIGHT_FIELDS,
    RELATIVE_HEIGHT_COLUMNS,
    PUBLISHED_FIELDS,
    REDUCED_COLUMNS,
)
from pulsegrid.queries.common_sql import (
    IN_BOW_TIE,
    HAS_VALID_COORDS,
    TIME,
    HAS_VALID_TIME,
    decode_columns,
    encode_column,
    fits,
    mask_nodata,
    tile_name,
)
from pulsegrid.sources.schemas import RAW_CANOPY_MEASURES

_CORE_COLUMNS = "shotnumber, delta_time, longitude, latitude, rh95, cover"
_COLUMNS_SCALED_BY_10000 = (
    *RELATIVE_HEIGHT_COLUMNS,
    "sensitivity",
    "cover",
    "omega",
    "pgap_theta",
    "rhog",
    "rhov",
)

ALL_SHOTS = "SELECT * FROM shots"

COLUMN_RANGE = f"SELECT {', '.join(list(HEIGHT_FIELDS)[1:])}, cover FROM shots"

SHOTS_IN_BOX = f"SELECT {_CORE_COLUMNS} FROM shots WHERE longitude BETWEEN 12 AND 18 AND latitude BETWEEN 6 AND 12"

SHOTS_IN_YEARS = f"SELECT {_CORE_COLUMNS}, year FROM shots WHERE year IN (2019, 2023)"

SHOTS_IN_CELL_RANGE = f"SELECT {_CORE_COLUMNS} FROM shots WHERE lon BETWEEN -5 AND 4 AND lat BETWEEN 40 AND 44"

SHOTS_IN_TIME_RANGE = f"SELECT {_CORE_COLUMNS} FROM shots WHERE {TIME} > '2020-11-14' AND {TIME} < '2022-02-03'"

CLIPPED_SHOTS = f"SELECT {_CORE_COLUMNS} FROM shots WHERE {IN_BOW_TIE}"

UNIONED_BOX_SHOTS = f"""
{SHOTS_IN_BOX} UNION ALL SELECT {_CORE_COLUMNS} FROM shots WHERE longitude BETWEEN 17 AND 18 AND latitude BETWEEN 6 AND 7
"""

FIRST_SHOTS = f"""
SELECT (row_number() OVER (ORDER BY delta_time, shotnumber, longitude, latitude, cover NULLS LAST))::INT AS row_no,
       shotnumber, {TIME} AS shot_time, longitude, latitude,
       cover AS cover_stored, nullif(cover, -32768) * 1e-2 AS cover
FROM shots QUALIFY row_no <= 6
"""

MASKED_SHOTS = f"SELECT {', '.join(f'{mask_nodata(name)} AS {name}' for name in REDUCED_COLUMNS)} FROM shots"

DECODED_SHOTS = f"SELECT {decode_columns(PUBLISHED_FIELDS)} FROM shots"

UNMASKED_DECODED_SHOTS = f"""
SELECT * REPLACE ({", ".join(f"{name} * 1e-4 AS {name}" for name in _COLUMNS_SCALED_BY_10000)},
                  elev_lowestmode * 1e-2 AS elev_lowestmode, fhd_normal * 1e-2 AS fhd_normal,
                  pai * 1e-3 AS pai, rg * 1e-1 AS rg, rv * 1e-1 AS rv)
FROM (SELECT {", ".join(REDUCED_COLUMNS)} FROM shots)
"""

ENCODED_CANOPY = f"""
SELECT * REPLACE ({", ".join(f"IF({fits(name)}, {encode_column(name)}, NULL) AS {name}" for name in RAW_CANOPY_MEASURES)}),
       nullif(concat_ws(',', {", ".join(f"IF({fits(name)}, NULL, '{name}')" for name in RAW_CANOPY_MEASURES)}), '')
         AS overflow
FROM raw_canopy
"""


def _tile_name_column(size_deg: int) -> str:
    return (
        tile_name(
            f"floor(x / {size_deg}) * {size_deg}", f"floor(y / {size_deg}) * {size_deg}"
        )
        + f" AS tile_{size_deg}"
    )


RAW_KEYS = f"""
SELECT shotnumber, revision, t AS shot_time, year(t)::INT AS year, month(t)::INT AS month,
       floor(x / 5)::INT * 5 AS lon, floor(y / 5)::INT * 5 AS lat, {_tile_name_column(1)}, {_tile_name_column(3)}, {_tile_name_column(6)},
       floor(x / 1e-1)::INT * 10 AS lon_key, floor(y / 1e-1)::INT * 10 AS lat_key
FROM (SELECT *, IF({HAS_VALID_TIME}, {TIME}, NULL) AS t, IF({HAS_VALID_COORDS}, longitude, NULL) AS x, IF({HAS_VALID_COORDS}, latitude, NULL) AS y
      FROM raw_heights)
"""
