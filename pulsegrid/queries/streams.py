"""Queries that run the streaming jobs until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.functions.grid import TILE_KEYS
from pulsegrid.functions.measures import mask_raw_value
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.operators.deliveries import DELIVERY_KEY
from pulsegrid.session import new_scratch_path
from pulsegrid.sources import schemas
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.store import PointStore
from pulsegrid.sources.tables import read_table, table_path
from pulsegrid.streaming import deliveries, shots
from pulsegrid.streaming.runner import read_file_stream


def stream_ingest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid height delivery into a tile-partitioned store exactly once, and return the stored rows."""
    output_dir = new_scratch_path(spark, "landing")
    deliveries.land_deliveries(
        _stream(spark, data_dir, "raw_heights"), output_dir
    ).awaitTermination()
    return (
        PointStore(spark, output_dir)
        .read()
        .select(*DELIVERY_KEY, "shot_time", "longitude", "latitude", *TILE_KEYS)
    )


def stream_upsert_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each shot into a table, and return the table."""
    output_dir = new_scratch_path(spark, "newest")
    deliveries.upsert_shots(
        _stream(spark, data_dir, "raw_heights"), output_dir
    ).awaitTermination()
    masked_cols = (
        mask_raw_value(name).alias(name) for name in ("longitude", "latitude", "rh95")
    )
    latest_shots = deliveries.read_latest_shots(spark, output_dir)
    return latest_shots.select(
        "shotnumber", "granule_id", "revision", "received_at", *masked_cols
    )


def stream_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the height stream to the canopy stream. Canopy columns are null if there is no match within a week."""
    output_dir = new_scratch_path(spark, "joined")
    heights = _stream(spark, data_dir, "raw_heights")
    canopy = _stream(spark, data_dir, "raw_canopy")
    deliveries.join_products(heights, canopy, output_dir).awaitTermination()
    return deliveries.read_joined_products(spark, output_dir)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, lateness and rejected rows for the height deliveries by acquisition date."""
    output_dir = new_scratch_path(spark, "monitor")
    deliveries.monitor_deliveries(
        _stream(spark, data_dir, "raw_heights"), output_dir
    ).awaitTermination()
    return Dataset(spark, output_dir).read("days")


def stream_tile_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the tile index and its statistics from incoming shots, and return the index."""
    output_dir = new_scratch_path(spark, "index")
    shots.maintain_tile_index(
        _stream(spark, data_dir, "shots"), output_dir
    ).awaitTermination()
    return Dataset(spark, output_dir).read("tiles")


def stream_area_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming shots to matching polygon areas, and count the routed shots per area and month."""
    output_dir = new_scratch_path(spark, "feed")
    areas = parse_valid_areas(read_table(spark, data_dir, "areas"))
    shots.start_area_feed(
        _stream(spark, data_dir, "shots"), areas, output_dir
    ).awaitTermination()
    return shots.summarize_feed(shots.read_feed(spark, output_dir))


def stream_overpasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming shots into instrument overpasses per tile."""
    output_dir = new_scratch_path(spark, "overpasses")
    shots.group_overpasses(
        _stream(spark, data_dir, "shots"), output_dir
    ).awaitTermination()
    return shots.overpass_table(spark, output_dir).read()


def _stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_file_stream(
        spark, schemas.TABLES[table_name], table_path(data_dir, table_name)
    )
