"""Parsing and validation of a table of users' areas of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions import geojson
from pulsegrid.functions.columns import first_failed_check
from pulsegrid.functions.time import MISSION_YEARS
from pulsegrid.staging import spread, with_column_evaluated_once

IS_POLYGON = f"kind IN {geojson.POLYGON_KINDS}"


def parse_areas(areas: DataFrame) -> DataFrame:
    """Parse ``geojson`` and ``srid`` into geometry columns. Invalid areas do not fail the job.

    ``status`` is ok or the first failed check: bad_crs, bad_json, unsupported_type or bad_coordinates. Valid areas
    get their ``kind``, ``n_positions``, envelope and ``parts``; invalid areas get nulls.
    """
    validation_error = first_failed_check(
        {
            "bad_crs": F.expr(f"srid = {geojson.SRID}"),
            "bad_json": F.expr("header IS NOT NULL"),
            "unsupported_type": F.expr(
                f"header.type IN {tuple(geojson.NESTING_DEPTH)}"
            ),
            "bad_coordinates": geojson.is_well_formed("shape", "header.type"),
        }
    )
    parsed = with_column_evaluated_once(
        spread(areas, "area_id"), "header", geojson.header("geojson")
    )
    parsed = with_column_evaluated_once(
        parsed, "shape", geojson.shape("geojson", "header.type")
    )
    parsed = with_column_evaluated_once(
        parsed, "status", F.coalesce(validation_error, F.lit("ok"))
    )
    summary = F.struct(
        F.col("header.type").alias("kind"),
        geojson.position_count("shape").alias("n_positions"),
        *(
            bound.alias(name)
            for name, bound in geojson.envelope("shape").named().items()
        ),
    )
    is_valid = F.expr("status = 'ok'")
    return with_column_evaluated_once(
        parsed, "summary", F.when(is_valid, summary)
    ).select(
        *areas.columns,
        "status",
        "summary.*",
        F.when(is_valid, geojson.edges("shape")).alias("parts"),
    )


def parse_valid_areas(areas: DataFrame) -> DataFrame:
    """Parse the areas and return only the valid ones, in the schema that the spatial operators expect."""
    return (
        parse_areas(areas)
        .where(F.col("status") == "ok")
        .drop("status", "geojson", "srid")
    )


def year_filter_sql(year: str = "year") -> str:
    """Build a SQL predicate for whether a year is in an area's ``years``. A null list matches all mission years."""
    return (
        f"IF(years IS NULL, {year} IN {MISSION_YEARS}, array_contains(years, {year}))"
    )
