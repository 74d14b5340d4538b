"""Publish variants of the point table: tiled, repartitioned, balanced, or with a geometry column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import is_false_or_null
from pulsegrid.functions.geometry import Box, extent
from pulsegrid.functions.grid import TILE_KEYS, is_valid_position
from pulsegrid.layout import Layout
from pulsegrid.operators.adaptive import assign_balanced_chunks
from pulsegrid.operators.filters import filter_half_open
from pulsegrid.operators.tiles import describe_tiles, aggregate_tile_index
from pulsegrid.operators.values import assign_layout, decode_points, make_points
from pulsegrid.sources.dataset import Dataset, cluster_by_keys, spatial_order
from pulsegrid.sources.geoparquet import with_covering, write_geoparquet
from pulsegrid.sources.store import PointStore


def publish_tiled_store(points: DataFrame, store_dir: str) -> PointStore:
    """Write all rows partitioned by their existing tile and year keys, and index the output."""
    store = PointStore(points.sparkSession, store_dir)
    store.publish(points)
    return store


def load_tile_index(store: PointStore, base_url: str) -> DataFrame:
    """Return a tiled store's user-facing index, with the point count, bounds and URL of each tile-year."""
    return describe_tiles(aggregate_tile_index(store.index()), base_url)


def relayout(
    points: DataFrame, layout: Layout, store_dir: str, region: Box | None = None
) -> PointStore:
    """Write the points in another layout, deriving the partition keys from their position and time.

    With a ``region``, only the points inside it are written, excluding its east and north edges. Without one,
    rows with invalid coordinates go to the store's ``unplaced`` table.
    """
    store = PointStore(points.sparkSession, store_dir, layout)
    if region is None:
        # Checking for invalid coordinates reads only two columns, and usually avoids a second full scan.
        invalid_points = points.where(is_false_or_null(is_valid_position()))
        invalid_points = points.limit(0) if invalid_points.isEmpty() else invalid_points
        store.publish_in_one_pass(
            assign_layout(points, layout), "relayout", unplaced=invalid_points
        )
    else:
        store.publish_in_one_pass(
            assign_layout(filter_half_open(points, region), layout), "relayout"
        )
    return store


def publish_balanced(points: DataFrame, out_dir: str, n_chunks: int = 32) -> Dataset:
    """Write points with valid coordinates to ``data`` in balanced spatial chunks, and the chunk bounds to ``index``."""
    dataset = Dataset(points.sparkSession, out_dir)
    with dataset.new_version() as version:
        rows = cluster_by_keys(
            assign_balanced_chunks(points, n_chunks), ["chunk_id"], spatial_order()
        )
        dataset.write("data", version, rows, ["chunk_id"])
        by_chunk = dataset.read("data", version).groupBy("chunk_id")
        dataset.write(
            "index", version, by_chunk.agg(F.count("*").alias("n_shots"), *extent())
        )
    return dataset


def publish_geoparquet(
    points: DataFrame, out_dir: str, covering: bool = False
) -> Dataset:
    """Write all columns and a WKB point ``geometry`` to the GeoParquet table ``data``, partitioned by tile and year.

    With ``covering``, also add a ``bbox`` column that other tools can use for spatial filtering.
    """
    dataset = Dataset(points.sparkSession, out_dir)
    geometry_df = make_points(with_covering(points) if covering else points, wkb=True)
    with dataset.new_version() as version:
        write_geoparquet(geometry_df, dataset.path("data", version), TILE_KEYS)
        dataset.declare("data", version, geometry_df.schema)
    return dataset


def ingest_geoparquet(df: DataFrame, out_dir: str) -> Dataset:
    """Decode the ``geometry`` column to plain coordinates in one pass.

    Valid rows go to the ``outcome=accepted`` partition of the ``data`` table. Invalid rows go to
    ``outcome=quarantined`` with their status and raw geometry bytes.
    """
    is_valid = F.col("status") == "ok"
    outcome = F.when(is_valid, "accepted").otherwise("quarantined")
    decoded = decode_points(df).withColumns(
        {"geometry": F.when(~is_valid, F.col("geometry")), "outcome": outcome}
    )
    dataset = Dataset(df.sparkSession, out_dir)
    with dataset.new_version() as version:
        dataset.write("data", version, decoded, ["outcome"])
    return dataset
