"""Canopy, terrain and sampling maps and summaries derived from the shots table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import gridding, stands, terrain, tile_summaries, tracks
from pulsegrid.sources.tables import read_table


def grid_canopy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute height, cover and plant area statistics per 0.1-degree cell and year."""
    return gridding.canopy_metrics(read_table(spark, data_dir, "shots"))


def canopy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to canopy height over time for each 0.1-degree cell."""
    return gridding.canopy_trend(read_table(spark, data_dir, "shots"))


def revisit_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observation days per 0.1-degree cell and summarize the intervals between them."""
    return gridding.revisit_intervals(read_table(spark, data_dir, "shots"))


def fill_raster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 0.1-degree height raster and fill gaps up to five cells from an observed value."""
    return gridding.fill_gaps(
        gridding.mean_height_grid(read_table(spark, data_dir, "shots"))
    )


def terrain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground elevation per 0.1-degree cell, sigma-clipping outliers such as cloud returns."""
    return terrain.terrain_grid(read_table(spark, data_dir, "shots"))


def track_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct contiguous along-track runs from shots fragmented by tiling and screening."""
    return tracks.find_track_runs(read_table(spark, data_dir, "shots"))


def forest_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of 0.01-degree cells with at least 30 percent cover."""
    return stands.find_forest_patches(read_table(spark, data_dir, "shots"))


def tall_shot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stands of tall trees by density-based clustering of tall shots, marking isolated shots as noise."""
    return stands.cluster_tall_shots(read_table(spark, data_dir, "shots"))


def tallest_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tallest good-quality shots per tile."""
    return tile_summaries.tallest_shots(read_table(spark, data_dir, "shots"))


def approx_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate canopy height quantiles per tile-year, with a bounded rank error."""
    return tile_summaries.height_quantiles(read_table(spark, data_dir, "shots"))


def approx_covered_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of observed 0.01-degree pixels per tile."""
    return tile_summaries.estimate_covered_pixels(read_table(spark, data_dir, "shots"))
