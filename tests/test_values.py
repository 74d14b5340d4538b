"""Tests for decoding, encoding, keys, WKB points and the data dictionary."""

import math
import struct
from collections import Counter
from dataclasses import astuple
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pulsegrid.fields import PUBLISHED_FIELDS, REDUCED_COLUMNS, Field
from pulsegrid.functions.grid import tile_corner, tile_name
from pulsegrid.functions.sphere import box_km2
from pulsegrid.functions.time import iso_utc, shot_time
from pulsegrid.operators import values
from pulsegrid.operators.audit import find_schema_mismatches
from pulsegrid.queries import selections
from pulsegrid.queries.downloads import MERIDIAN_BOX
from pulsegrid.sources.dictionary import (
    describe_columns,
    load_fields,
    read_dictionary_csv,
    write_dictionary_csv,
)
from pulsegrid.sources.tables import read_table
from tests.rows import row_multiset, shot, table

UNSCALED_FIELDS = {"v": Field("Int16", scale=1.0, nodata=9)}


def wkb_hex(x, y):
    return (
        struct.pack("<BIdd", 1, 1, x, y).hex().upper()
        if abs(x) <= 180 and abs(y) <= 90
        else None
    )


def test_built_in_fields_match_data_dictionary(spark, small_dir):
    loaded = load_fields(read_table(spark, small_dir, "field_specs"))
    assert (len(PUBLISHED_FIELDS), len(REDUCED_COLUMNS)) == (94, 34)
    assert all(
        astuple(field)[:3] == astuple(loaded[name])[:3]
        for name, field in PUBLISHED_FIELDS.items()
    )


def test_time_area_and_tile_functions_return_known_values(spark):
    df = spark.range(1).select(
        iso_utc(shot_time(F.lit(79913728))),
        F.round(box_km2(MERIDIAN_BOX.envelope), 4),
        *(
            tile_name(west, south)
            for west, south in (("-2", "7"), ("0", "0"), ("180", "-9"))
        ),
        *tile_corner("'072W_32S'"),
    )
    assert tuple(df.first()) == (
        "2020-07-13T22:15:28Z",
        144.4922,
        "002W_07N",
        "000E_00N",
        "180E_09S",
        -72,
        -32,
    )


def test_rescale_masks_nodata_applies_scale_and_preserves_unknown_columns(spark):
    df = spark.createDataFrame(
        [(8425, 255, -32768), (-32768, 3, 1)],
        "cover short, num_detectedmodes short, own int",
    )
    assert row_multiset(values.rescale(df)) == Counter(
        [(84.25, None, -32768), (None, 3, 1)]
    )


def test_rescale_and_quantize_round_trip_all_int16_values(spark):
    stored = spark.range(-32768, 32768).selectExpr(
        *(f"smallint(id) AS {name}" for name in ("rh95", "cover", "pai"))
    )
    assert (
        values.quantize(values.rescale(stored)).toArrow().to_pydict()
        == stored.toArrow().to_pydict()
    )


def test_quantize_rounds_to_nearest_with_ties_away_from_zero(spark):
    ties = [n + 0.5 for n in (-1000, -2, -1, 0, 1, 2, 1000)]
    inputs = [
        *ties,
        *(
            math.nextafter(tie, direction)
            for tie in ties
            for direction in (-math.inf, math.inf)
        ),
    ]
    encoded = values.quantize(
        spark.createDataFrame(zip(inputs, inputs), "raw double, v double"),
        UNSCALED_FIELDS,
    )
    assert dict(encoded.collect()) == {
        v: int(Decimal(v).quantize(1, ROUND_HALF_UP)) for v in inputs
    }


@pytest.mark.parametrize("value", [32767.5, -32768.5, 9.2, math.inf])
def test_quantize_raises_on_overflow_or_nodata_collision(spark, value):
    with pytest.raises(PySparkException, match="cannot be stored"):
        values.quantize(
            spark.createDataFrame([(value,)], "v double"), UNSCALED_FIELDS
        ).collect()


def test_make_points_encodes_exact_coordinates_as_wkb(spark, data_dir):
    rows = selections.make_points(spark, data_dir).collect()
    assert rows and all(
        row.geometry_hex == wkb_hex(row.longitude, row.latitude) for row in rows
    )


def test_dictionary_round_trips_through_csv_and_parses_only_simple_ranges(
    spark, tmp_path
):
    ranges = {" -1.5 to +2 ": (-1.5, 2), "0 to Inf": (0, None), "3-4.5": (3, 4.5)}
    ranges |= dict.fromkeys(["-3-4", "1 to 2 m", "Inf to 3", "", None], (None, None))
    base_spec = {
        "description": ' a, "b" \\ ²\nc ',
        "unit": "",
        "scale": 1e-4,
        "data_type": "int16",
    }
    rows = [
        {"column_name": f"c{n}", "valid_range": valid_range, **base_spec}
        for n, valid_range in enumerate(ranges)
    ]
    specs = table(spark, "field_specs", rows)
    write_dictionary_csv(specs, str(tmp_path / "csv"))
    loaded = read_dictionary_csv(spark, str(tmp_path / "csv"))
    assert row_multiset(loaded) == row_multiset(specs)
    column_metadata = describe_columns(loaded).orderBy("column_name").collect()
    assert [(row.valid_min, row.valid_max) for row in column_metadata] == list(
        ranges.values()
    )
    assert {(row.stored_type, row.decoded_type) for row in column_metadata} == {
        (None, "double")
    }


def test_schema_mismatches_report_column_names(spark):
    shots = table(spark, "shots", [shot(1, 1)])
    assert find_schema_mismatches(shots, PUBLISHED_FIELDS) == []
    invalid_df = shots.withColumnRenamed("pai", "lai").withColumn("rh95", F.lit(1.0))
    assert [
        mismatch.split()[0]
        for mismatch in find_schema_mismatches(invalid_df, PUBLISHED_FIELDS)
    ] == ["lai", "pai", "rh95"]
