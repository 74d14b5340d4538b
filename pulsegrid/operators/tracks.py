"""Group shots into contiguous sequences: along-track runs of shot numbers, and tile overpasses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.functions.geometry import extent, merged_extent
from pulsegrid.functions.grid import is_valid_position
from pulsegrid.functions.measures import is_power_beam
from pulsegrid.functions.time import shot_time
from pulsegrid.operators.filters import union_selections
from pulsegrid.staging import materialize

OVERPASS_GAP_SECONDS = 600

# Runs are merged within aligned blocks of 2**bits shot numbers, then across the full 64-bit range.
_BLOCK_BITS = (20, 42)


def find_track_runs(points: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive shot numbers across tiles and years, ignoring shots with invalid positions.

    Runs are merged hierarchically to avoid a global sort. Only runs that touch a block boundary can be extended,
    so only those advance to the next block size and no window partition exceeds a few million rows.
    """
    runs = (
        points.where(is_valid_position())
        .groupBy(F.col("shotnumber").alias("first_shot"))
        .agg(
            F.max("shotnumber").alias("last_shot"),
            F.count("*").alias("n_rows"),
            shot_time(F.min("delta_time")).alias("start_time"),
            shot_time(F.max("delta_time")).alias("end_time"),
            *extent(),
        )
    )
    completed_runs = []
    for bits in _BLOCK_BITS:
        runs = materialize(_merge_adjacent_runs(runs, F.shiftright("first_shot", bits)))
        offset_mask = (1 << bits) - 1
        touches_boundary = F.expr(
            f"first_shot & {offset_mask} = 0 OR last_shot & {offset_mask} = {offset_mask}"
        )
        completed_runs.append(runs.where(~touches_boundary))
        runs = runs.where(touches_boundary)
    return union_selections(*completed_runs, _merge_adjacent_runs(runs, F.lit(0)))


def aggregate_overpass_slots(
    points: DataFrame, gap: int = OVERPASS_GAP_SECONDS
) -> DataFrame:
    """Aggregate shots by tile and time slot of ``gap`` seconds. All shots in a slot belong to the same overpass."""
    slots = points.groupBy(
        "lon", "lat", F.floor(F.col("delta_time") / gap).alias("slot")
    )
    return slots.agg(
        shot_time(F.min("delta_time")).alias("start_time"),
        shot_time(F.max("delta_time")).alias("end_time"),
        F.count("*").alias("n_shots"),
        F.count_if(is_power_beam()).alias("n_power"),
    ).drop("slot")


def merge_overpasses(pieces: DataFrame, gap: int = OVERPASS_GAP_SECONDS) -> DataFrame:
    """Merge each tile's time slots or existing overpasses that overlap or are at most ``gap`` seconds apart."""
    tile_window = Window.partitionBy("lon", "lat").orderBy("start_time", "end_time")
    max_previous_end = F.max("end_time").over(
        tile_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "opens",
            F.unix_seconds("start_time") - F.unix_seconds(max_previous_end) > gap,
        )
        .withColumn("overpass", F.count_if("opens").over(tile_window))
        .groupBy("lon", "lat", "overpass")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_shots").alias("n_shots"),
            F.sum("n_power").alias("n_power"),
        )
        .drop("overpass")
    )


def _merge_adjacent_runs(runs: DataFrame, block: Column) -> DataFrame:
    """Merge adjacent runs within each block (gaps and islands).

    Adjacent runs have the same difference between ``last_shot`` and the running count of shot numbers.
    """
    running_window = (
        Window.partitionBy("block")
        .orderBy("first_shot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs.withColumn("block", block)
        .withColumn(
            "run",
            F.col("last_shot")
            - (F.expr("sum(last_shot - first_shot + 1)").over(running_window) - 1),
        )
        .groupBy("block", "run")
        .agg(
            F.min("first_shot").alias("first_shot"),
            F.max("last_shot").alias("last_shot"),
            F.sum("n_rows").alias("n_rows"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *merged_extent(),
        )
        .drop("block", "run")
    )
