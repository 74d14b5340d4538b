"""Spatial joins of shots with user-supplied areas and sites, and aggregations over the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.time import shot_time
from pulsegrid.operators import coverage, nearest, polygons, proximity, subsets, zonal
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.operators.values import rescale
from pulsegrid.sources.tables import read_table


def points_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots within each polygon area and its time window."""
    pairs = polygons.points_in_areas(*_read_shots_and_areas(spark, data_dir))
    return pairs.select(
        "area_id",
        "shotnumber",
        shot_time().alias("shot_time"),
        "longitude",
        "latitude",
        "rh95",
    )


def shots_outside_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots that fall outside every polygon area."""
    unmatched_df = polygons.points_outside_areas(
        *_read_shots_and_areas(spark, data_dir)
    )
    return unmatched_df.select("shotnumber", "delta_time", "longitude", "latitude")


def points_along_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots within 0.01 degrees of each line area (transect), with their distance and decoded heights."""
    pairs = proximity.points_along_lines(*_read_shots_and_areas(spark, data_dir))
    distance = F.round("distance_deg", 8).alias("distance_deg")
    return rescale(
        pairs.select(
            "area_id", "shotnumber", "delta_time", distance, "elev_lowestmode", "rh95"
        )
    )


def zonal_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute canopy height and cover statistics for each polygon area within its time window."""
    return zonal.zonal_statistics(*_read_shots_and_areas(spark, data_dir))


def area_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each polygon area's mean canopy height between consecutive observed years."""
    return zonal.yearly_change(*_read_shots_and_areas(spark, data_dir))


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each polygon area's 0.01-degree pixels with at least one observation."""
    return coverage.area_coverage(*_read_shots_and_areas(spark, data_dir))


def approx_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximate shot count per polygon area, with guaranteed lower and upper bounds."""
    return zonal.estimate_counts(*_read_shots_and_areas(spark, data_dir))


def point_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site list, return the shots from the tiles containing its sites, clipped to its bounding box."""
    pairs = subsets.point_list_query(*_read_shots_and_sites(spark, data_dir))
    return pairs.select(
        "list_id", "shotnumber", "delta_time", "longitude", "latitude", "rh95"
    )


def points_near_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all shots within each site's search radius."""
    pairs = proximity.points_near_sites(*_read_shots_and_sites(spark, data_dir))
    return pairs.select("site_id", "shotnumber", "delta_time", "rh95", "distance_deg")


def nearest_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest shots within one degree of each site."""
    return nearest.nearest_shots(*_read_shots_and_sites(spark, data_dir))


def site_latest_shot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest good-quality shot within each site's radius, as of the site's field visit."""
    return proximity.latest_shot_per_site(*_read_shots_and_sites(spark, data_dir))


def repeat_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of shots on the same 25-metre footprint on different dates and compute the height change."""
    return proximity.repeat_footprints(read_table(spark, data_dir, "shots"))


def _read_shots_and_areas(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shots"), parse_valid_areas(
        read_table(spark, data_dir, "areas")
    )


def _read_shots_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "shots"), read_table(spark, data_dir, "sites")
