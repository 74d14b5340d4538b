"""Data quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.fields import (
    INTEGER_LIMITS,
    PER_SETTING_MEASURES,
    ALGORITHM_SETTINGS,
    Field,
    Fields,
)
from pulsegrid.functions.columns import quoted, term
from pulsegrid.functions.measures import (
    quantize_sql,
    is_storable_sql,
    is_power_beam,
    is_present_sql,
    masked,
    mask_nodata_sql,
    stored_units_sql,
    get_scale,
)
from pulsegrid.operators.filters import union_selections

# Aggregating more columns than this exceeds the JVM's JIT compilation size limit, and runs many times slower.
COLUMNS_PER_AGGREGATE = 12


def find_schema_mismatches(points: DataFrame, fields: Fields) -> list[str]:
    """Return a message for each column name or type mismatch between the table and the data dictionary."""
    dtypes = dict(points.dtypes)
    mismatches = [
        f"{name} is not in the dictionary" for name in dtypes if name not in fields
    ]
    mismatches += [
        f"{name} is not in the table" for name in fields if name not in dtypes
    ]
    return mismatches + [
        f"{name} is {dtype}, but the dictionary says {fields[name].data_type}"
        for name, dtype in dtypes.items()
        if name in fields and fields[name].spark_type != dtype
    ]


def validate_ranges(points: DataFrame, fields: Fields) -> DataFrame:
    """Count the null, no-data, below-range, above-range and valid values in each numeric column."""
    dtypes = {
        name: dtype
        for name, dtype in points.dtypes
        if name in fields and dtype != "boolean"
    }
    return _aggregate_per_column(
        points,
        [
            _range_counts_sql(name, fields[name], dtype)
            for name, dtype in dtypes.items()
        ],
    )


def quantization_report(raw: DataFrame, fields: Fields) -> DataFrame:
    """Report missing, overflow and encoded counts and the quantization error for each measure of a raw product."""
    known_fields = {name: fields[name] for name in raw.columns if name in fields}
    measures = {
        name: f
        for name, f in known_fields.items()
        if f.nodata is not None and f.data_type in INTEGER_LIMITS
    }
    return _aggregate_per_column(
        raw, [_quantization_stats_sql(name, field) for name, field in measures.items()]
    )


def algorithm_agreement(points: DataFrame) -> DataFrame:
    """Compare each of the six algorithm settings with the published value of every measure."""
    return _aggregate_per_column(
        points,
        [
            _agreement_sql(name, setting)
            for name in PER_SETTING_MEASURES
            for setting in ALGORITHM_SETTINGS
        ],
    )


def beam_quality_cube(points: DataFrame) -> DataFrame:
    """Aggregate quality, sensitivity and cover by beam power, daylight and leaf season, with all subtotals.

    Shots are pre-aggregated into the 27 finest-grained groups, so the cube expands those rows rather than every shot.
    """

    def categorize(
        condition_a: Column, condition_b: Column, label_a: str, label_b: str
    ) -> Column:
        return (
            F.when(condition_a, label_a).when(condition_b, label_b).otherwise("unknown")
        )

    is_night = F.col("night_flag")
    is_leaf_off = F.col("leaf_off_flag")
    dimensions = {
        "beam_type": categorize(
            F.col("beamname").between(0, 3), is_power_beam(), "coverage", "power"
        ),
        "light": categorize(is_night, ~is_night, "night", "day"),
        "leaves": categorize(is_leaf_off, ~is_leaf_off, "off", "on"),
    }
    measures = ("sensitivity", "cover")
    pre_aggregated = (
        points.withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("n"),
            F.count_if("l2b_quality_flag").alias("n_passed"),
            *(F.sum(masked(name)).alias(f"sum_{name}") for name in measures),
            *(F.count(masked(name)).alias(f"n_{name}") for name in measures),
        )
    )
    means = {
        name: F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")) * get_scale(name)
        for name in measures
    }
    aggregates = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_shots"),
        (F.sum("n_passed") / F.sum("n")).alias("quality_share"),
        *(mean.alias(f"mean_{name}") for name, mean in means.items()),
    ]
    # Compute the grand total separately, because cube() omits it for an empty table.
    subtotals = (
        pre_aggregated.cube(*dimensions)
        .agg(*aggregates)
        .dropna("all", subset=list(dimensions))
    )
    return union_selections(subtotals, pre_aggregated.agg(*aggregates)).fillna("all")


def _aggregate_per_column(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Return one row per list of SQL aggregates. Lists run in separate batches, each reading only its own columns."""
    batches = (
        agg_exprs[i : i + COLUMNS_PER_AGGREGATE]
        for i in range(0, len(agg_exprs), COLUMNS_PER_AGGREGATE)
    )
    arrays = (", ".join(f"struct({expr})" for expr in batch) for batch in batches)
    results = (df.selectExpr(f"array({array}) AS report") for array in arrays)
    return union_selections(*results).select(F.inline("report"))


def _quote_sql_string(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _range_counts_sql(name: str, field: Field, dtype: str) -> str:
    column = quoted(name)
    value = f"nanvl({column}, NULL)" if dtype in ("float", "double") else column
    is_nodata = "false" if field.nodata is None else f"{column} = {field.nodata}"

    def count_out_of_range(operator: str, bound: float | None) -> str:
        if bound is None:
            return "0L"
        return f"count_if({value} {operator} {int(bound) if bound == int(bound) else term(bound)} AND NOT {is_nodata})"

    n_nodata = f"count_if({is_nodata})"
    n_below = count_out_of_range("<", field.valid_min)
    n_above = count_out_of_range(">", field.valid_max)
    return f"""{_quote_sql_string(name)} AS column_name, count(*) - count({value}) AS n_null, {n_nodata} AS n_nodata,
        {n_below} AS n_below, {n_above} AS n_above, count({value}) - {n_nodata} - {n_below} - {n_above} AS n_valid"""


def _quantization_stats_sql(name: str, field: Field) -> str:
    n_present = f"count_if({is_present_sql(name)})"
    quantized = f"IF({is_present_sql(name)} AND {is_storable_sql(name, field)}, {quantize_sql(name, field)}, NULL)"
    return f"""{_quote_sql_string(name)} AS column_name, count(*) - {n_present} AS n_missing,
        {n_present} - count({quantized}) AS n_overflow, count({quantized}) AS n_encoded,
        min({quantized}) AS min_code, max({quantized}) AS max_code, sum({quantized}) AS sum_code,
        round(max(abs({stored_units_sql(name, field)} - {quantized})), 6) AS max_error"""


def _agreement_sql(name: str, setting: int) -> str:
    difference = (
        f"(double({mask_nodata_sql(f'{name}_a{setting}')}) - {mask_nodata_sql(name)})"
    )
    scale = term(get_scale(name))
    n_pairs = f"count({difference})"
    return f"""'{name}' AS measure, {setting} AS setting, {n_pairs} AS n_pairs, count_if({difference} = 0) AS n_equal,
        try_divide(sum({difference}), {n_pairs}) * {scale} AS bias,
        sqrt(try_divide(sum({difference} * {difference}), {n_pairs})) * {scale} AS rmse,
        max(abs({difference})) * {scale} AS max_abs"""
