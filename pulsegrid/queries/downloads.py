"""Queries that extract shots from the store: bounding box subsets, full tiles and spatiotemporal retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.functions.time import shot_time
from pulsegrid.operators import subsets
from pulsegrid.operators.filters import filter_bbox, select_columns
from pulsegrid.operators.tiles import tile_query
from pulsegrid.operators.values import make_points, rescale
from pulsegrid.plans import export, retrieval
from pulsegrid.region import Region
from pulsegrid.session import new_scratch_path
from pulsegrid.sources.dictionary import load_fields
from pulsegrid.sources.tables import read_table

# Regions and years used by the example queries.
SQUARE = Region.box(17, 6, 18, 7)
SQUARE_YEARS = (2021, 2022, 2023)
MERIDIAN_BOX = Region.box(-0.096983, 44.189111, 0.088887, 44.27686)
MERIDIAN_YEARS = (2020, 2021)
BOW_TIE = Region.polygon([(12, 6), (18, 6), (12, 12), (18, 12)])
TRAPEZOID = Region.polygon([(99, 20), (100, 20), (105, 21), (95, 21)])


def box_download_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reduced columns for a bounding box and years, read them back and decode them to physical values."""
    shots = read_table(spark, data_dir, "shots")
    exported_df = export.export_subset(
        shots, SQUARE, new_scratch_path(spark, "subset"), SQUARE_YEARS, "reduced"
    )
    return rescale(exported_df, load_fields(read_table(spark, data_dir, "field_specs")))


def box_download_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all columns for a bounding box crossing the prime meridian and return decoded map points."""
    shots = read_table(spark, data_dir, "shots")
    exported_df = export.export_subset(
        shots, MERIDIAN_BOX, new_scratch_path(spark, "subset"), MERIDIAN_YEARS, "all"
    )
    selected_df = select_columns(exported_df, ["beamname:night_flag", "cover"])
    points = make_points(
        rescale(selected_df, load_fields(read_table(spark, data_dir, "field_specs")))
    )
    return points.select("*", "geometry.*").drop("latitude", "longitude", "geometry")


def bbox_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undecoded reduced columns from the tiles intersecting a polygon, clipped to its envelope."""
    return subsets.bbox_query(read_table(spark, data_dir, "shots"), BOW_TIE)


def export_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full tiles that intersect a self-intersecting polygon and return their row counts."""
    shots = read_table(spark, data_dir, "shots")
    return export.export_tiles(
        shots, BOW_TIE, new_scratch_path(spark, "tiles"), confirmed=True
    )


def export_area_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every area's bounding box subset in one run and return row counts per area and tile-year."""
    shots = read_table(spark, data_dir, "shots")
    areas = read_table(spark, data_dir, "areas")
    return export.export_area_subsets(shots, areas, new_scratch_path(spark, "subsets"))


def read_mixed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full-tile export and a reduced-column bounding box export, then read both as one DataFrame."""
    tile_df = tile_query(
        read_table(spark, data_dir, "shots"),
        Region.point_list([SQUARE.envelope[:2]]),
        SQUARE_YEARS,
    )
    output_dirs = {
        "tile": new_scratch_path(spark, "tiles"),
        "subset": new_scratch_path(spark, "subset"),
    }
    export.write_export(tile_df, output_dirs["tile"], "delta_time:l2b_quality_flag")
    export.write_export(
        filter_bbox(tile_df, SQUARE.envelope), output_dirs["subset"], "reduced"
    )
    return export.scan_exports(spark, output_dirs).select(
        "origin",
        "shotnumber",
        "delta_time",
        "longitude",
        "latitude",
        "rh95",
        "rh95_a1",
        "cover",
        "year",
    )


def retrieve_tile_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven decoded columns for the full 1-degree tiles and months overlapping a polygon and date range."""
    columns = [
        "latitude",
        "longitude",
        "elev_lowestmode",
        "rh25",
        "rh50",
        "rh75",
        "l2b_quality_flag",
    ]
    shots = retrieval.retrieve(
        read_table(spark, data_dir, "shots"),
        TRAPEZOID,
        "2020-01-01",
        "2021-06-01",
        columns,
    )
    retrieval.describe_selection(shots)
    return shots


def spacetime_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the shots within the radius and time range of each probe in the workload."""
    matches = retrieval.select_discs(
        read_table(spark, data_dir, "shots"), read_table(spark, data_dir, "probes")
    )
    return matches.select(
        "probe_id",
        "shotnumber",
        shot_time().alias("shot_time"),
        "longitude",
        "latitude",
        "rh95",
    )


def polygon_time_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the shots within a polygon and time range, in a single scan."""
    matches = retrieval.select_polygon(
        read_table(spark, data_dir, "shots"), BOW_TIE, "2020-01-01", "2021-06-01"
    )
    return matches.select(
        "shotnumber", shot_time().alias("shot_time"), "longitude", "latitude", "rh95"
    )
