"""Grid cells, storage tiles and their names.

A cell index is always ``floor(coordinate / size)`` in double precision. Points and query bounds use the same
expression, so queries never miss a point on a cell boundary.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.columns import Sql, integers_between, term
from pulsegrid.functions.geometry import WORLD, Box, in_box
from pulsegrid.functions.time import shot_year

TILE_DEGREES = 5
TILE_KEYS = ("lon", "lat", "year")
CELL = ("cell_x", "cell_y")

# Inclusive bounds of the storage tile identified by the lon and lat columns.
TILE_BOX = Box(
    "double(lon)", "double(lat)", f"lon + {TILE_DEGREES}D", f"lat + {TILE_DEGREES}D"
)

PACKED_AXIS_BITS = 28
_PACKED_OFFSET = 1 << (PACKED_AXIS_BITS - 1)


def is_valid_position(x: str = "longitude", y: str = "latitude") -> Column:
    """Check that longitude and latitude are in range. Null and NaN are invalid."""
    return F.expr(in_box(WORLD, x, y))


def cell_index(coordinate: str, size: Sql) -> Column:
    return F.expr(index_sql(coordinate, size))


def cell_corner(coordinate: str, size: int = TILE_DEGREES) -> Column:
    """Return the west or south edge of the whole-degree cell containing a coordinate."""
    return F.expr(_corner_sql(coordinate, size))


def cell_hundredths(coordinate: str, size: float) -> Column:
    """Return a cell's edge in hundredths of a degree, using integer multiplication to keep fractional sizes exact."""
    return F.expr(f"{index_sql(coordinate, size)} * {round(size * 100)}")


def cell_columns(size: float) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` columns for a point with valid coordinates."""
    return [
        F.expr(f"int({index_sql(axis, size)}) AS {name}")
        for axis, name in zip(("longitude", "latitude"), CELL)
    ]


def cells_between(low: Sql, high: Sql, size: Sql) -> Column:
    """Explode the inclusive coordinate range from ``low`` to ``high`` into one row per cell index."""
    return F.explode(integers_between(index_sql(low, size), index_sql(high, size)))


def cell_box(width: Sql, height: Sql) -> Box:
    """Return the inclusive bounds of the cell identified by the ``cell_x`` and ``cell_y`` columns."""
    width, height = term(width), term(height)
    return Box(
        f"cell_x * {width}",
        f"cell_y * {height}",
        f"(cell_x + 1) * {width}",
        f"(cell_y + 1) * {height}",
    )


def tile_keys() -> dict[str, Column]:
    """Derive partition keys from a point's position and time. Assumes valid coordinates."""
    keys = (cell_corner("longitude"), cell_corner("latitude"), shot_year())
    return {name: key.cast("smallint") for name, key in zip(TILE_KEYS, keys)}


def matches_partition_keys(
    key_cols: Sequence[str], partitions: Collection[Sequence[int]]
) -> Column:
    """Check whether up to three smallint key columns match any tuple in ``partitions``.

    Each key is also filtered individually, because only those predicates are pushed down to Parquet statistics.
    """
    if not partitions:
        return F.lit(False)
    packed_key = " + ".join(
        f"{name} * {1 << 16 * i}L" for i, name in enumerate(key_cols)
    )
    packed_values = {
        sum(value << 16 * i for i, value in enumerate(keys)) for keys in partitions
    }
    filters = (*zip(key_cols, map(set, zip(*partitions))), (packed_key, packed_values))
    return F.expr(
        " AND ".join(
            f"{key} IN ({', '.join(map(str, sorted(values)))})"
            for key, values in filters
        )
    )


def tile_name(west: str, south: str) -> Column:
    """Format a whole-degree corner as a tile name: (-2, 7) is ``002W_07N``. Zero counts as east and north."""
    return F.expr(
        f"""concat(lpad(string(abs({west})), 3, '0'), IF({west} < 0, 'W_', 'E_'),
                   lpad(string(abs({south})), 2, '0'), IF({south} < 0, 'S', 'N'))"""
    )


def tile_name_of_point(width: int, height: int) -> Column:
    return tile_name(_corner_sql("longitude", width), _corner_sql("latitude", height))


def tile_corner(name: str) -> tuple[Column, Column]:
    """Parse a tile name column into the longitude and latitude of its south-west corner."""
    return (
        F.expr(f"int(substr({name}, 1, 3)) * IF(contains({name}, 'W'), -1, 1)"),
        F.expr(f"int(substr({name}, 6, 2)) * IF(contains({name}, 'S'), -1, 1)"),
    )


def parse_tile_name(name: str) -> tuple[int, int] | None:
    """Parse a tile name into its south-west corner, or return None if the name is malformed."""
    match = re.fullmatch(r"([0-9]{3})([EW])_([0-9]{2})([NS])", name)
    return match and (
        int(match[1]) * (-1 if match[2] == "W" else 1),
        int(match[3]) * (-1 if match[4] == "S" else 1),
    )


def packed_cell(size: Sql, x: str = "longitude", y: str = "latitude") -> Column:
    """Pack a point's cell indexes into one non-negative bigint that sorts by x, then y."""
    return F.expr(packed_sql(index_sql(x, size), index_sql(y, size)))


def unpack_cell(packed: str) -> list[Column]:
    """Decode a packed cell into ``cell_x`` and ``cell_y`` columns."""
    indexes = (
        f"shiftright({packed}, {PACKED_AXIS_BITS})",
        f"({packed} & {(1 << PACKED_AXIS_BITS) - 1})",
    )
    return [
        F.expr(f"int({index} - {_PACKED_OFFSET}) AS {name}")
        for index, name in zip(indexes, CELL)
    ]


def index_sql(coordinate: Sql, size: Sql) -> str:
    return f"floor({term(coordinate)} / {term(size)})"


def packed_sql(cell_x: str, cell_y: str) -> str:
    return f"shiftleft({cell_x} + {_PACKED_OFFSET}L, {PACKED_AXIS_BITS}) | ({cell_y} + {_PACKED_OFFSET}L)"


def _corner_sql(coordinate: str, size: int) -> str:
    return f"{index_sql(coordinate, size)} * {size}"
