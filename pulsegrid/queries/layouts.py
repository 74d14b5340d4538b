"""Queries that evaluate partition layouts of the shots table against a workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.operators import adaptive, layout_costs
from pulsegrid.plans.benchmark import benchmark_layouts
from pulsegrid.plans.publish import publish_balanced
from pulsegrid.queries.stores import STUDY_REGION
from pulsegrid.session import new_scratch_path
from pulsegrid.sources.tables import read_table


def layout_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partition count and size skew of each candidate layout."""
    return layout_costs.partition_sizes(
        read_table(spark, data_dir, "shots"), _load_layouts(spark, data_dir)
    )


def layout_selectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cells, partitions and rows scanned with the rows matched, per layout and probe."""
    shots = read_table(spark, data_dir, "shots")
    probes = read_table(spark, data_dir, "probes")
    return layout_costs.compute_selectivity(
        shots, probes, _load_layouts(spark, data_dir)
    )


def layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the layouts by the number of rows and partitions the workload would scan."""
    shots = read_table(spark, data_dir, "shots")
    probes = read_table(spark, data_dir, "probes")
    return layout_costs.rank_layouts(shots, probes, _load_layouts(spark, data_dir))


def layout_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the study region in every layout and benchmark the workload on each."""
    shots = read_table(spark, data_dir, "shots")
    probes = read_table(spark, data_dir, "probes")
    return benchmark_layouts(
        shots,
        _load_layouts(spark, data_dir),
        probes,
        STUDY_REGION,
        new_scratch_path(spark, "benchmark"),
    )


def quadtree_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf cells of a quadtree built by recursively splitting tiles that exceed the shot limit."""
    return adaptive.build_quadtree(read_table(spark, data_dir, "shots"))


def balanced_spatial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shots as 32 spatial partitions of roughly equal size and return their bounding boxes."""
    return publish_balanced(
        read_table(spark, data_dir, "shots"), new_scratch_path(spark, "balanced")
    ).read("index")


def _load_layouts(spark: SparkSession, data_dir: str) -> layout_costs.Layouts:
    return layout_costs.load_layouts(read_table(spark, data_dir, "layouts"))
