"""Queries that sample and rasterize the point files and build the global canopy height pyramid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators import rasters
from pulsegrid.operators.sampling import sample_per_group
from pulsegrid.plans import products
from pulsegrid.session import new_scratch_path
from pulsegrid.sources.tables import read_table

QUICK_LOOK_POINTS = 50


def sample_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two uniform samples per file: an overview sample, and its first few rows as a quick-look sample."""
    sample_limits = [rasters.OVERVIEW_POINTS, QUICK_LOOK_POINTS]
    value_cols = ("shotnumber", "delta_time", "longitude", "latitude", "rh95")
    points = read_table(spark, data_dir, "geo_points").select(
        "object_name", *value_cols
    )
    sampled = sample_per_group(points, "object_name", max(sample_limits)).withColumn(
        "cap", F.explode(F.lit(sample_limits))
    )
    return sampled.where(F.col("pick") <= F.col("cap")).select(
        "cap", "object_name", "pick", "n_points", *value_cols
    )


def rasterize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize all of each file's heights onto a 0.01-degree grid, using the latest point in each pixel."""
    pixels = rasters.rasterize(read_table(spark, data_dir, "geo_points"))
    return pixels.select(
        "object_name",
        "pixel_row",
        "pixel_col",
        "value",
        "n_points",
        "width",
        "height",
        "x0",
        "y1",
    )


def normalize_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max normalize each file's height raster for display."""
    pixels = rasters.rasterize(read_table(spark, data_dir, "geo_points"))
    return rasters.normalize(
        pixels.select("object_name", "pixel_row", "pixel_col", "value")
    )


def overview_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an overview raster per file from at most 5,000 of its points, and return the raster metadata."""
    return products.write_overviews(
        read_table(spark, data_dir, "geo_points"), new_scratch_path(spark, "overviews")
    )


def raster_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a global canopy height raster with eight overview levels, and return its pixels."""
    return products.write_pyramid(
        read_table(spark, data_dir, "shots"), new_scratch_path(spark, "pyramid")
    )
