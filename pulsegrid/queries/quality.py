"""Queries for the data dictionary and for data quality reports on stored and raw data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import audit, deliveries
from pulsegrid.session import new_scratch_path
from pulsegrid.sources.dictionary import (
    describe_columns,
    load_fields,
    read_dictionary_csv,
    write_dictionary_csv,
)
from pulsegrid.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data dictionary to CSV, read it back, and derive each column's types, valid range and preset."""
    output_dir = new_scratch_path(spark, "dictionary")
    write_dictionary_csv(read_table(spark, data_dir, "field_specs"), output_dir)
    return describe_columns(read_dictionary_csv(spark, output_dir))


def quantization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report integer overflow and quantization error for each raw measure."""
    fields = load_fields(read_table(spark, data_dir, "field_specs"))
    heights = read_table(spark, data_dir, "raw_heights")
    canopy = read_table(spark, data_dir, "raw_canopy")
    return audit.quantization_report(heights, fields).union(
        audit.quantization_report(canopy, fields)
    )


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate numeric columns against the data dictionary, and log name or type mismatches in the Parquet schema."""
    shots = spark.read.parquet(table_path(data_dir, "shots"))
    fields = load_fields(read_table(spark, data_dir, "field_specs"))
    for mismatch in audit.find_schema_mismatches(shots, fields):
        log.warning("Schema mismatch: %s.", mismatch)
    return audit.validate_ranges(shots, fields)


def reconcile_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shots per granule with a missing height or canopy product, or with mismatched revisions."""
    heights = read_table(spark, data_dir, "raw_heights")
    canopy = read_table(spark, data_dir, "raw_canopy")
    return deliveries.reconcile_products(heights, canopy)


def algorithm_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each algorithm setting's height, elevation and sensitivity values with the published values."""
    return audit.algorithm_agreement(read_table(spark, data_dir, "shots"))


def beam_quality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quality, sensitivity and cover by beam type, day/night and leaf season, with all subtotals."""
    return audit.beam_quality_cube(read_table(spark, data_dir, "shots"))
