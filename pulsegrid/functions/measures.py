"""Conversions between physical values and their stored scaled-integer encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.columns import quoted, term
from pulsegrid.functions.grid import is_valid_position
from pulsegrid.fields import INTEGER_LIMITS, PUBLISHED_FIELDS, Field

# Sentinel that upstream products use for missing values, in addition to null and NaN.
RAW_FILL_VALUE = -9999


def masked(name: str, field: Field | None = None) -> Column:
    """Return a stored column with its nodata value replaced by null."""
    return F.expr(mask_nodata_sql(name, field))


def decode_field(name: str, field: Field | None = None) -> Column:
    """Decode a stored column to physical units. Unscaled columns keep their type."""
    field = field or PUBLISHED_FIELDS[name]
    value = mask_nodata_sql(name, field)
    return F.expr(f"{value} * {term(field.scale)}" if field.scale < 1 else value)


def get_scale(name: str) -> float:
    return PUBLISHED_FIELDS[name].scale


def is_valid_height(name: str = "rh95") -> Column:
    field = PUBLISHED_FIELDS[name]
    return F.col(name).between(field.valid_min, field.valid_max)


def is_quality_shot() -> Column:
    """Check that a shot has a valid position and height and passes the L2B canopy quality flag."""
    return is_valid_position() & is_valid_height() & F.col("l2b_quality_flag")


def is_power_beam() -> Column:
    return F.col("beamname").between(4, 7)


def mask_raw_value(name: str) -> Column:
    """Return a raw column with NaN and the fill value replaced by null."""
    return F.expr(f"IF({is_present_sql(name)}, {quoted(name)}, NULL)")


def is_storable(name: str, field: Field) -> Column:
    """Check that a raw value is missing, or can be encoded without overflowing or colliding with nodata."""
    return F.expr(f"IF({is_present_sql(name)}, {is_storable_sql(name, field)}, true)")


def encode_field(name: str, field: Field) -> Column:
    """Encode a raw column for storage, mapping missing values to nodata. Overflow fails the job."""
    nodata = "NULL" if field.nodata is None else field.nodata
    error = f"raise_error('A value cannot be stored as {field.data_type} with scale {field.scale}.')"
    encoded = (
        f"IF({is_storable_sql(name, field)}, {quantize_sql(name, field)}, {error})"
    )
    return F.expr(
        f"CAST(IF({is_present_sql(name)}, {encoded}, {nodata}) AS {field.spark_type})"
    )


def mask_nodata_sql(name: str, field: Field | None = None) -> str:
    column = quoted(name)
    nodata = (field or PUBLISHED_FIELDS[name]).nodata
    return column if nodata is None else f"IF({column} = {nodata}, NULL, {column})"


def is_present_sql(name: str) -> str:
    """Build a SQL predicate that is true if a raw value is present, and false or null if it is missing."""
    return f"({quoted(name)} != {RAW_FILL_VALUE} AND NOT isnan({quoted(name)}))"


def stored_units_sql(name: str, field: Field) -> str:
    """Build SQL that scales a raw value to storage units, without rounding."""
    return f"{quoted(name)} / {term(field.scale)}"


def quantize_sql(name: str, field: Field) -> str:
    """Build SQL that rounds the scaled value half away from zero, like ``round`` but without a BigDecimal per value.

    Doubling is exact, which avoids the floating-point error that adding 0.5 would cause just below a tie.
    """
    return f"shiftright(floor(abs({stored_units_sql(name, field)}) * 2) + 1, 1) * IF({quoted(name)} < 0, -1, 1)"


def is_storable_sql(name: str, field: Field) -> str:
    """Build SQL that checks whether a non-missing value can be stored. Bounds are widened by 0.5 for rounding."""
    value = stored_units_sql(name, field)
    low, high = INTEGER_LIMITS[field.data_type]
    low = low + (field.nodata == low)
    high = high - (field.nodata == high)
    in_range = f"({value} > {term(low - 0.5)} AND {value} < {term(high + 0.5)})"
    if field.nodata is None or not low <= field.nodata <= high:
        return in_range
    return f"IF({in_range}, {quantize_sql(name, field)} != {field.nodata}, false)"
