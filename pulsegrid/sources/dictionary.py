"""The column dictionary table: CSV I/O, derived column metadata and the field specs used for decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.staging import collect_bounded
from pulsegrid.sources import schemas
from pulsegrid.fields import SPARK_TYPES, Field, Fields

MAX_COLUMNS = 10_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_NUMBER = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_RANGE_FORMS = (
    rf"\A([+-]?{_NUMBER}) to (?:([+-]?{_NUMBER})|Inf)\z",
    rf"\A({_NUMBER})-(?:({_NUMBER})|Inf)\z",
)


def write_dictionary_csv(dictionary_df: DataFrame, path: str) -> None:
    """Write the dictionary as CSV, preserving commas, quotes, line breaks, empty strings and nulls."""
    dictionary_df.write.options(**_CSV_OPTIONS).csv(path)


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary CSV, matching its eight columns by position rather than by header name."""
    return spark.read.schema(schemas.FIELD_SPECS).options(**_CSV_OPTIONS).csv(path)


def describe_columns(dictionary_df: DataFrame) -> DataFrame:
    """Return each column's stored and decoded types, valid range and membership in the reduced preset."""
    stored_type = F.coalesce(
        *(
            F.when(F.trim("data_type") == name, spark_type)
            for name, spark_type in SPARK_TYPES.items()
        )
    )
    return dictionary_df.select(
        "column_name",
        F.trim("description").alias("description"),
        F.trim("unit").alias("unit"),
        stored_type.alias("stored_type"),
        F.when(F.col("scale") < 1, "double")
        .otherwise(stored_type)
        .alias("decoded_type"),
        "scale",
        "nodata",
        *_parse_valid_range(),
        (~F.col("column_name").rlike(r"_a[1-6]\z")).alias("in_reduced"),
    )


def load_fields(dictionary_df: DataFrame) -> Fields:
    """Collect the dictionary to the driver as one ``Field`` per column, for building projections."""
    entries_df = dictionary_df.select(
        "column_name", F.trim("data_type"), "scale", "nodata", *_parse_valid_range()
    )
    return {
        name: Field(*spec)
        for name, *spec in collect_bounded(
            entries_df, MAX_COLUMNS, "dictionary entries"
        )
    }


def _parse_valid_range() -> list[Column]:
    def extract_bound(group: int) -> Column:
        matches = (
            F.regexp_extract(F.trim("valid_range"), pattern, group)
            for pattern in _RANGE_FORMS
        )
        return F.coalesce(*(match.try_cast("double") for match in matches))

    return [extract_bound(1).alias("valid_min"), extract_bound(2).alias("valid_max")]
