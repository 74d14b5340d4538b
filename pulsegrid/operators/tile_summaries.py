"""Summary statistics per stored tile. Map-side partial aggregation keeps skewed tiles from becoming a bottleneck."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.grid import TILE_KEYS, is_valid_position, packed_cell
from pulsegrid.functions.measures import decode_field, is_quality_shot, is_valid_height
from pulsegrid.functions.time import shot_time
from pulsegrid.staging import prepare_join_side

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p98": 0.98}


def tallest_shots(points: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` tallest distinct quality shots in each tile.

    A small aggregation finds each tile's top ``count`` distinct heights and uses the lowest as a threshold.
    Only shots at or above that threshold are deduplicated and sorted.
    """
    tile_cols = ["lon", "lat"]
    tiebreak_cols = ("delta_time", "shotnumber", "longitude", "latitude")
    shots = points.where(is_quality_shot()).select(*tile_cols, "rh95", *tiebreak_cols)

    def select_top_n(df: DataFrame, *order_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*tile_cols).orderBy(F.desc("rh95"), *order_cols)
        )
        return df.distinct().withColumn("place", rank).where(F.col("place") <= count)

    thresholds = (
        select_top_n(shots.select(*tile_cols, "rh95"))
        .groupBy(*tile_cols)
        .agg(F.min("rh95").alias("bar"))
    )
    candidates = shots.join(prepare_join_side(thresholds), tile_cols).where(
        F.col("rh95") >= F.col("bar")
    )
    top_shots = select_top_n(candidates, *tiebreak_cols).withColumns(
        {"shot_time": shot_time(), "rh95": decode_field("rh95")}
    )
    return top_shots.select(
        *tile_cols, "place", "shotnumber", "shot_time", "longitude", "latitude", "rh95"
    )


def height_quantiles(points: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate stored canopy height quantiles per tile-year, each within ``rank_error`` of its true rank."""
    quantiles = F.percentile_approx(
        "rh95", list(QUANTILES.values()), round(1 / rank_error)
    ).alias("quantiles")
    tile_stats = (
        points.where(is_valid_height())
        .groupBy(*TILE_KEYS)
        .agg(F.count("*").alias("n_shots"), quantiles)
    )
    return tile_stats.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def estimate_covered_pixels(
    points: DataFrame, size: float = 0.01, precision: int = 14
) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct pixels observed in each tile.

    HyperLogLog sketches are mergeable, so one sketch per tile-year provides both estimates. The default precision
    has a standard error under 1 percent.
    """
    yearly_sketches = (
        points.where(is_valid_position())
        .groupBy(*TILE_KEYS)
        .agg(
            F.count("*").alias("n_shots"),
            F.hll_sketch_agg(packed_cell(size), precision).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("lon", "lat").orderBy("year")
    )
    estimates = {
        "pixels_year": F.hll_sketch_estimate("sketch"),
        "pixels_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return yearly_sketches.withColumns(estimates).drop("sketch")
