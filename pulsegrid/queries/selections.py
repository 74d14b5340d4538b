"""Queries that apply a single filter, projection or conversion to the point table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.measures import decode_field
from pulsegrid.functions.time import shot_time
from pulsegrid.operators import filters, polygons, values
from pulsegrid.queries.downloads import BOW_TIE, MERIDIAN_BOX, SQUARE
from pulsegrid.sources import tables
from pulsegrid.sources.dictionary import load_fields
from pulsegrid.sources.tables import read_table, table_path

_CORE_COLUMNS = ("shotnumber", "delta_time", "longitude", "latitude", "rh95", "cover")


def scan_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point table with its declared 94-column schema."""
    return tables.scan_points(spark, table_path(data_dir, "shots"))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a range of columns in schema order, plus one column by name."""
    return filters.select_columns(
        read_table(spark, data_dir, "shots"), ["beamname:night_flag", "cover"]
    )


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots within a bounding box (bounds inclusive), regardless of their partition keys."""
    return filters.filter_bbox(
        read_table(spark, data_dir, "shots"), BOW_TIE.envelope
    ).select(*_CORE_COLUMNS)


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots from the first and last years of the mission."""
    return filters.filter_years(
        read_table(spark, data_dir, "shots"), [2019, 2023]
    ).select(*_CORE_COLUMNS, "year")


def filter_cell_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots whose tile partition keys fall within a bounding box snapped to the tile grid."""
    return filters.filter_cell_range(
        read_table(spark, data_dir, "shots"), MERIDIAN_BOX.envelope
    ).select(*_CORE_COLUMNS)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots between two timestamps (bounds exclusive)."""
    return filters.filter_time_range(
        read_table(spark, data_dir, "shots"), "2020-11-14", "2022-02-03"
    ).select(*_CORE_COLUMNS)


def clip_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots inside a self-intersecting polygon or on its boundary."""
    return polygons.clip_polygon(read_table(spark, data_dir, "shots"), BOW_TIE).select(
        *_CORE_COLUMNS
    )


def union_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two overlapping bounding box selections without deduplicating, so shots in both appear twice."""
    shots = read_table(spark, data_dir, "shots").select(*_CORE_COLUMNS)
    return filters.union_selections(
        *(filters.filter_bbox(shots, region.envelope) for region in (SQUARE, BOW_TIE))
    )


def preview_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six earliest shots with their stored and decoded cover values."""
    sort_cols = ["delta_time", "shotnumber", "longitude", "latitude"]
    shots = read_table(spark, data_dir, "shots").select(*sort_cols, "cover")
    return filters.preview(shots, [*sort_cols, F.col("cover").asc_nulls_last()]).select(
        "row_no",
        "shotnumber",
        shot_time().alias("shot_time"),
        "longitude",
        "latitude",
        F.col("cover").alias("cover_stored"),
        decode_field("cover").alias("cover"),
    )


def mask_nodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reduced column set with nodata values replaced by null."""
    shots = filters.select_columns(read_table(spark, data_dir, "shots"))
    return values.mask_nodata(
        shots, load_fields(read_table(spark, data_dir, "field_specs"))
    )


def rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all columns to physical units using the data dictionary."""
    return values.rescale(
        read_table(spark, data_dir, "shots"),
        load_fields(read_table(spark, data_dir, "field_specs")),
    )


def rescale_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the reduced column set using the monthly edition's fixed scale factors."""
    return values.rescale_fixed(
        filters.select_columns(read_table(spark, data_dir, "shots"))
    )


def quantize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each raw canopy row and list the measures that overflow their storage types."""
    fields = load_fields(read_table(spark, data_dir, "field_specs"))
    return values.quantize_with_status(
        read_table(spark, data_dir, "raw_canopy"), fields
    )


def make_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each shot's coordinates to a hex-encoded WKB point."""
    points = values.make_points(read_table(spark, data_dir, "shots"), wkb=True)
    return points.select(
        "shotnumber", "longitude", "latitude", F.hex("geometry").alias("geometry_hex")
    )


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each raw shot's timestamp and its partition keys for each layout type."""
    keyed_shots = values.assign_tile_ids(
        values.assign_cells(
            values.assign_time(read_table(spark, data_dir, "raw_heights"))
        )
    )
    partition_keys = (
        "year",
        "month",
        "lon",
        "lat",
        "tile_1",
        "tile_3",
        "tile_6",
        "lon_key",
        "lat_key",
    )
    return keyed_shots.select("shotnumber", "revision", "shot_time", *partition_keys)
