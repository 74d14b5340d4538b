"""Deduplication, validation, encoding and reconciliation of the upstream height and canopy products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.fields import CANOPY_FIELDS, PUBLISHED_FIELDS, REDUCED_COLUMNS, Fields
from pulsegrid.functions.columns import first_failed_check
from pulsegrid.functions.grid import is_valid_position, tile_keys
from pulsegrid.functions.measures import encode_field, is_storable, mask_raw_value
from pulsegrid.functions.time import is_valid_delta_time
from pulsegrid.sources.schemas import RAW_CANOPY_MEASURES, RAW_HEIGHT_MEASURES

# The upstream beam codes, ordered by beam number (0 to 7).
BEAM_CODES = ("0000", "0001", "0010", "0011", "0101", "0110", "1000", "1011")
MIN_SENSITIVITY = 0.95

# Rows with the same values in these columns are duplicates of one delivery.
DELIVERY_KEY = ("shotnumber", "revision", "received_at")

_RAW_MEASURES = (*RAW_HEIGHT_MEASURES, *RAW_CANOPY_MEASURES)
_PROVENANCE_COLUMNS = ("granule_id", "revision", "received_at")


def current_rows(deliveries: DataFrame) -> DataFrame:
    """Return the latest row per shot, by revision and then arrival time. Tasks deduplicate before the shuffle."""
    latest_first = Window.partitionBy("shotnumber").orderBy(
        F.desc("revision"), F.desc("received_at")
    )
    return (
        deliveries.withColumn("rank", F.row_number().over(latest_first))
        .where(F.col("rank") == 1)
        .drop("rank")
    )


def meets_min_sensitivity() -> Column:
    return mask_raw_value("sensitivity") >= MIN_SENSITIVITY


def basic_checks() -> dict[str, Column]:
    """Return the checks that every valid height row must pass, keyed by rejection reason."""
    return {
        "unplaced": is_valid_position(),
        "untimed": is_valid_delta_time(),
        "low_sensitivity": meets_min_sensitivity(),
    }


def validate_deliveries(
    heights: DataFrame, canopy: DataFrame, fields: Fields = PUBLISHED_FIELDS
) -> DataFrame:
    """Join each shot's latest height and canopy rows and add a rejection ``reason``, which is null for valid shots.

    A rejected revision never falls back to an earlier one. The join reuses the shuffle from the deduplication
    step.
    """
    checks = {**basic_checks(), "unknown_beam": F.col("beam").isin(*BEAM_CODES)}
    checks.update(
        {
            f"overflow_{name}": is_storable(name, field)
            for name, field in _resolve_storage_fields(fields).items()
        }
    )
    joined = current_rows(heights).join(
        _get_latest_canopy(canopy), "shotnumber", "left"
    )
    return joined.withColumn("reason", first_failed_check(checks))


def rejected_shots(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull())


def accepted_shots(
    validated: DataFrame, fields: Fields = PUBLISHED_FIELDS
) -> DataFrame:
    """Return the shots that passed validation in the reduced schema, with tile keys and encoded values."""
    columns = {name: F.col(name) for name in REDUCED_COLUMNS}
    columns.update(
        {
            name: encode_field(name, field)
            for name, field in _resolve_storage_fields(fields).items()
        }
    )
    has_canopy = F.col("canopy_revision").isNotNull()
    columns.update({name: F.when(has_canopy, columns[name]) for name in CANOPY_FIELDS})
    columns.update(
        tile_keys(),
        delta_time=F.floor("delta_time"),
        beamname=(F.array_position(F.lit(list(BEAM_CODES)), F.col("beam")) - 1).cast(
            "smallint"
        ),
        night_flag=mask_raw_value("solar_elevation") < 0,
    )
    return validated.where(F.col("reason").isNull()).select(
        *(value.alias(name) for name, value in columns.items())
    )


def reconcile_products(heights: DataFrame, canopy: DataFrame) -> DataFrame:
    """Count the shots per granule with matching revisions, mismatched revisions, or only one of the two products."""
    columns = ("shotnumber", *_PROVENANCE_COLUMNS)
    shots = current_rows(heights.select(*columns)).join(
        _get_latest_canopy(canopy.select(*columns)), "shotnumber", "full"
    )
    height_revision = F.col("revision")
    canopy_revision = F.col("canopy_revision")
    return shots.groupBy(
        F.coalesce("granule_id", "canopy_granule_id").alias("granule_id")
    ).agg(
        F.count_if(height_revision == canopy_revision).alias("n_matched"),
        F.count_if(height_revision != canopy_revision).alias("n_mismatched"),
        F.count_if(canopy_revision.isNull()).alias("n_heights_only"),
        F.count_if(height_revision.isNull()).alias("n_canopy_only"),
        F.max(F.greatest("received_at", "canopy_received_at")).alias("last_received"),
        F.every(height_revision.eqNullSafe(canopy_revision)).alias("complete"),
    )


def _resolve_storage_fields(fields: Fields) -> Fields:
    return {name: fields.get(name, PUBLISHED_FIELDS[name]) for name in _RAW_MEASURES}


def _get_latest_canopy(canopy: DataFrame) -> DataFrame:
    return current_rows(canopy).withColumnsRenamed(
        {name: f"canopy_{name}" for name in _PROVENANCE_COLUMNS}
    )
