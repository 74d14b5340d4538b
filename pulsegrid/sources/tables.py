"""Lazy scans of plain Parquet tables on any file system accessible to the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsegrid.session import scoped_settings
from pulsegrid.sources import schemas

# Spark holds all paths of a scan on the driver. Callers must split reads that exceed this limit.
MAX_PATHS_PER_READ = 2_000_000


def scan(
    spark: SparkSession,
    schema: StructType | str,
    *paths: str,
    base_path: str | None = None,
) -> DataFrame:
    """Read Parquet files or Hive-partitioned directories with the declared types and column order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(schema).option(
        "parquet.page.verify-checksum.enabled", True
    )
    if base_path and paths:
        reader = reader.option("basePath", base_path)
    # By default Spark runs one listing task per directory, and the task overhead exceeds the cost of the listing.
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    with scoped_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        df = reader.parquet(*paths)
    # Spark moves partition columns to the end and appends any that are not in the schema.
    declared = df.columns[: len(schema)]
    undeclared = df.columns[len(schema) :]
    if declared != schema.names:
        return df.select(*schema.names)
    return df.drop(*undeclared) if undeclared else df


def scan_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the 94-column point table from unpartitioned files or ``lon=/lat=/year=`` partitions."""
    return scan(spark, schemas.SHOTS, path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a known input table from ``<data_dir>/<name>.parquet``."""
    return scan(spark, schemas.TABLES[name], table_path(data_dir, name))
