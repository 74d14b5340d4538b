"""Column definitions for the point table, including how stored values map to physical values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Spark types for the data dictionary's storage types, and the min/max values of the integer types.
SPARK_TYPES = {
    "Uint8": "smallint",
    "Int16": "smallint",
    "Int32": "int",
    "Int64": "bigint",
    "Uint64": "bigint",
    "Float64": "double",
    "Boolean": "boolean",
}
INTEGER_LIMITS = {
    "Uint8": (0, 2**8 - 1),
    "Int16": (-(2**15), 2**15 - 1),
    "Int32": (-(2**31), 2**31 - 1),
    "Int64": (-(2**63), 2**63 - 1),
    "Uint64": (0, 2**63 - 1),
}


@dataclass(frozen=True)
class Field:
    """A data dictionary entry. A physical value is the stored value times ``scale``; ranges are in stored units."""

    data_type: str
    scale: float = 1.0
    nodata: int | None = None
    valid_min: float | None = None
    valid_max: float | None = None

    @property
    def spark_type(self) -> str | None:
        return SPARK_TYPES.get(self.data_type)


Fields = Mapping[str, Field]

RELATIVE_HEIGHT_COLUMNS = (
    "rh100",
    "rh99",
    "rh98",
    "rh97",
    "rh95",
    "rh75",
    "rh50",
    "rh25",
)
ALGORITHM_SETTINGS = range(1, 7)
PER_SETTING_MEASURES = (*RELATIVE_HEIGHT_COLUMNS, "sensitivity", "elev_lowestmode")

# The columns of the published point table in file order, with their types, scales and no-data values.
HEIGHT_FIELDS: Fields = {
    "delta_time": Field("Int64"),
    "beamname": Field("Uint8"),
    "shotnumber": Field("Uint64"),
    "latitude": Field("Float64"),
    "longitude": Field("Float64"),
    "elev_lowestmode": Field("Int32", 0.01, -2147483648),
    **{
        name: Field("Int16", 0.0001, -32768, valid_min=-21300, valid_max=21300)
        for name in RELATIVE_HEIGHT_COLUMNS
    },
    "sensitivity": Field("Int16", 0.0001, -32768),
    "night_flag": Field("Boolean"),
}
SETTING_FIELDS: Fields = {
    f"{name}_a{setting}": HEIGHT_FIELDS[name]
    for name in PER_SETTING_MEASURES
    for setting in ALGORITHM_SETTINGS
}
CANOPY_FIELDS: Fields = {
    "cover": Field("Int16", 0.01, -32768),
    "num_detectedmodes": Field("Uint8", 1.0, 255),
    "omega": Field("Int16", 0.0001, -32768),
    "pai": Field("Int16", 0.001, -32768),
    "pgap_theta": Field("Int16", 0.0001, -32768),
    "rg": Field("Int32", 0.1, -2147483648),
    "rv": Field("Int32", 0.1, -2147483648),
    "rhog": Field("Int16", 0.0001, -32768),
    "selected_rg_algorithm": Field("Uint8", 1.0, 255),
    "rhov": Field("Int16", 0.0001, -32768),
    "selected_l2a_algorithm": Field("Uint8", 1.0, 255),
    "fhd_normal": Field("Int16", 0.01, -32768),
    "surface_flag": Field("Boolean"),
    "leaf_off_flag": Field("Boolean"),
    "l2b_quality_flag": Field("Boolean"),
}
KEY_FIELDS: Fields = {
    "lon": Field("Int16"),
    "lat": Field("Int16"),
    "year": Field("Int16"),
}

PUBLISHED_FIELDS: Fields = {
    **HEIGHT_FIELDS,
    **SETTING_FIELDS,
    **CANOPY_FIELDS,
    **KEY_FIELDS,
}
REDUCED_COLUMNS = tuple(name for name in PUBLISHED_FIELDS if name not in SETTING_FIELDS)

# The monthly edition is decoded without masking no-data, and reports cover as a fraction rather than a percentage.
MONTHLY_EDITION_FIELDS: Fields = {
    **{name: replace(field, nodata=None) for name, field in PUBLISHED_FIELDS.items()},
    "cover": Field("Int16", 0.0001),
}
