"""Spatial and temporal partitioning schemes for point data."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.grid import (
    TILE_DEGREES,
    cell_corner,
    cell_hundredths,
    tile_corner,
    tile_name_of_point,
)
from pulsegrid.functions.time import shot_date

_SPATIAL_KEYS = {
    "corner": ("lon", "lat"),
    "named": ("tile",),
    "grid": ("lat_key", "lon_key"),
}
_TIME_KEYS = {"year": ("year",), "month": ("year", "month")}
_PERIOD_MONTHS = {"year": 12, "month": 1}

ALL_KEYS = frozenset(
    key for keys in (_SPATIAL_KEYS | _TIME_KEYS).values() for key in keys
)


@dataclass(frozen=True)
class Layout:
    """A partition layout of ``cell_lon`` by ``cell_lat`` degree cells, optionally split by ``year`` or ``month``.

    ``key_kind`` sets how partition keys encode a cell's south-west corner: ``corner`` as ``lon=-5/lat=40``,
    ``named`` as ``tile=005W_40N``, and ``grid`` in hundredths of a degree, as ``lat_key=4000/lon_key=-500``.
    """

    key_kind: str
    cell_lon: float
    cell_lat: float
    time_grain: str = "none"

    @property
    def keys(self) -> tuple[str, ...]:
        return _SPATIAL_KEYS[self.key_kind] + _TIME_KEYS.get(self.time_grain, ())

    @property
    def period_months(self) -> int | None:
        """The number of months per time partition, or None if the layout is not partitioned by time."""
        return _PERIOD_MONTHS.get(self.time_grain)

    @property
    def storable(self) -> bool:
        """Whether the partition keys can represent every cell corner exactly."""
        steps = (self.cell_lon * self._key_units, self.cell_lat * self._key_units)
        has_integer_steps = all(
            0 < step < math.inf and math.isclose(step, round(step)) for step in steps
        )
        return self.key_kind in _SPATIAL_KEYS and has_integer_steps

    def key_columns(self) -> dict[str, Column]:
        """Derive the partition columns from a valid point's position and time."""
        if not self.storable:
            raise ValueError(f"Folder keys cannot spell the cells of {self}.")
        values = {"year": F.year(shot_date()), "month": F.month(shot_date())}
        if self.key_kind == "grid":
            values["lon_key"] = cell_hundredths("longitude", self.cell_lon).cast("int")
            values["lat_key"] = cell_hundredths("latitude", self.cell_lat).cast("int")
        elif self.key_kind == "named":
            values["tile"] = tile_name_of_point(
                round(self.cell_lon), round(self.cell_lat)
            )
        else:
            values["lon"] = cell_corner("longitude", round(self.cell_lon))
            values["lat"] = cell_corner("latitude", round(self.cell_lat))
            values = {key: value.cast("smallint") for key, value in values.items()}
        return {key: values[key] for key in self.keys}

    def stored_corner(self) -> tuple[Column, Column]:
        """Return the west and south edges encoded in a row's partition keys, in the units of ``key_steps``."""
        if self.key_kind == "named":
            return tile_corner("tile")
        return (
            (F.col("lon_key"), F.col("lat_key"))
            if self.key_kind == "grid"
            else (F.col("lon"), F.col("lat"))
        )

    @property
    def key_steps(self) -> tuple[int, int]:
        """The cell width and height in partition key units: degrees or hundredths of a degree."""
        return round(self.cell_lon * self._key_units), round(
            self.cell_lat * self._key_units
        )

    def stored_period(self) -> Column:
        """Return the period encoded in a row's partition keys, using the same numbering as ``time_partition``."""
        if self.time_grain == "month":
            return F.col("year").cast("int") * 12 + F.col("month") - 1
        return F.col("year").cast("int") if self.time_grain == "year" else F.lit(0)

    @property
    def _key_units(self) -> int:
        return 100 if self.key_kind == "grid" else 1


def time_partition(month_number: Column, period_months: Column | int | None) -> Column:
    """Map a month to its time partition: the month number, the year, or 0 if ``period_months`` is null."""
    return F.coalesce(
        F.floor(month_number / F.lit(period_months).cast("int")), F.lit(0)
    ).cast("int")


YEARLY_TILES = Layout("corner", TILE_DEGREES, TILE_DEGREES, "year")
MONTHLY_TILES = Layout("named", 1, 1, "month")
