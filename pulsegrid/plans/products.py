"""Build and persist derived products: rasters and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.grid import is_valid_position
from pulsegrid.operators import rasters, regression, structure
from pulsegrid.operators.sampling import group_sizes
from pulsegrid.sources.dataset import Dataset


def write_overviews(
    points: DataFrame, out_dir: str, max_points: int = rasters.OVERVIEW_POINTS
) -> DataFrame:
    """Write each point file's overview raster to the ``blocks`` table, and summarize the written rasters."""
    file_counts = group_sizes(points.where(is_valid_position()), "object_name")
    blocks = rasters.overview_blocks(
        points, file_counts, max_points
    ).sortWithinPartitions("object_name")
    stored = Dataset(points.sparkSession, out_dir).save(blocks=blocks).read("blocks")
    summary = stored.groupBy("object_name", "width", "height").agg(
        F.sum("n_burned").alias("n_sampled"),
        F.sum(F.size("pixels")).alias("n_pixels"),
        F.count("*").alias("n_blocks"),
    )
    return summary.join(file_counts.table, "object_name").select(
        "object_name",
        "n_points",
        "n_sampled",
        "width",
        "height",
        "n_pixels",
        "n_blocks",
    )


def write_pyramid(points: DataFrame, out_dir: str) -> DataFrame:
    """Write the global height pyramid to the ``blocks`` table, partitioned by level, and return the written pixels."""
    dataset = Dataset(points.sparkSession, out_dir)
    with dataset.new_version() as version:
        blocks = rasters.height_pyramid(points).sortWithinPartitions(
            "level", "block_y", "block_x"
        )
        dataset.write("blocks", version, blocks, ["level"])
    return rasters.pyramid_pixels(dataset.read("blocks"))


def write_structure_classes(
    points: DataFrame, out_dir: str, n_classes: int = 5
) -> DataFrame:
    """Cluster shots by canopy structure, write each shot's class to ``labels``, and return the ``centres`` table."""
    profiles = structure.height_profiles(points)
    centroids = structure.fit_centroids(profiles, n_classes)
    assigned = structure.assign_classes(profiles, centroids)
    labels = assigned.select("shotnumber", "longitude", "latitude", "class_id", "cost")
    dataset = Dataset(points.sparkSession, out_dir)
    with dataset.new_version() as version:
        dataset.write("labels", version, labels)
        dataset.write(
            "centres",
            version,
            structure.summarize_classes(dataset.read("labels", version), centroids),
        )
    return dataset.read("centres")


def write_biomass(points: DataFrame, sites: DataFrame, out_dir: str) -> DataFrame:
    """Calibrate biomass on field plots, write the ``model`` and biomass ``grid`` tables, and return the plots."""
    plots = regression.build_field_plots(points, sites)
    model = regression.calibrate_biomass(plots)
    spark = points.sparkSession
    Dataset(spark, out_dir).save(
        model=model.to_frame(spark), grid=regression.predict_biomass_grid(points, model)
    )
    return plots.withColumn(
        "predicted_biomass", regression.predicted_biomass(model, F.col("mean_rh95"))
    )
