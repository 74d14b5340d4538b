"""Build a terrain grid, removing cloud returns by iterative three-sigma clipping of each cell's ground elevations.

Shots are first aggregated into a histogram by cell and stored elevation. The retained values of a cell always form
a contiguous range, so each iteration only narrows that range, and converged cells are excluded from later
iterations. Comparisons use integer arithmetic, so a value at exactly three standard deviations is retained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.grid import is_valid_position, packed_cell, unpack_cell
from pulsegrid.functions.measures import masked, get_scale
from pulsegrid.operators.filters import union_selections
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.staging import materialize

CLIP_SIGMAS = 3


def terrain_grid(points: DataFrame, size: float = 0.1) -> DataFrame:
    """Return ground elevation statistics per cell after sigma clipping converges."""
    values = points.where(is_valid_position()).select(
        packed_cell(size).alias("cell"), masked("elev_lowestmode").alias("value")
    )
    histogram = materialize(
        values.dropna().groupBy("cell", "value").agg(F.count("*").alias("n"))
    )
    is_converged = _is_within_clip_bounds("low") & _is_within_clip_bounds("high")

    cell_stats = histogram.groupBy("cell").agg(
        F.sum("n").alias("n_shots"), *_moment_aggregates()
    )
    converged_dfs = []
    while True:
        stats_lookup = SkewAwareLookup.of(cell_stats, "cell", "n_values")
        converged_dfs.append(
            stats_lookup.table.where(is_converged).withColumn(
                "n_rounds", F.lit(len(converged_dfs))
            )
        )
        unconverged = stats_lookup.where(~is_converged)
        if unconverged.table.isEmpty():
            break
        remaining = unconverged.join(histogram, F.col("value")).where(
            "value BETWEEN low AND high"
        )
        cell_stats = (
            remaining.where(_is_within_clip_bounds("value"))
            .groupBy("cell", "n_shots")
            .agg(*_moment_aggregates())
        )

    elevations = {
        "mean": F.col("total").cast("double") / F.col("n_kept"),
        "min": F.col("low"),
        "max": F.col("high"),
    }
    return union_selections(*converged_dfs).select(
        *unpack_cell("cell"),
        "n_shots",
        "n_kept",
        "n_rounds",
        *(
            (value * get_scale("elev_lowestmode")).alias(f"{name}_elevation")
            for name, value in elevations.items()
        ),
    )


def _moment_aggregates() -> list[Column]:
    value, n = _to_decimal("value"), F.col("n")
    return [
        F.count("*").alias("n_values"),
        F.sum(n).alias("n_kept"),
        F.sum(value * n).alias("total"),
        F.sum(value * value * n).alias("squares"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _is_within_clip_bounds(col_name: str) -> Column:
    n_kept, total = F.col("n_kept"), F.col("total")
    deviation = _to_decimal(col_name) * n_kept - total
    return deviation * deviation <= CLIP_SIGMAS**2 * (
        F.col("squares") * n_kept - total * total
    )


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(10, 0)")
