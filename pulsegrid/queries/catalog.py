"""File inventory, statistics, STAC catalog and search queries for the geometry edition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.functions.geometry import BOUNDS
from pulsegrid.functions.names import Edition
from pulsegrid.operators import items
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.plans import catalog
from pulsegrid.session import new_scratch_path
from pulsegrid.sources.dictionary import load_fields
from pulsegrid.sources.stac import Collection, Provider, read_folder_overview
from pulsegrid.sources.tables import read_table

EDITION = Edition(
    prefix="lidar/ard/level2/points_v2/",
    suffix="shots.parquet",
    base_url="https://store.example/",
)
PUBLISHER = Provider(description="Point store host", url="https://store.example/")
EXTENSION = "https://store.example/schema.json"

_ITEM_COLUMNS = (
    "object_name",
    "item_id",
    "asset_key",
    "href",
    "size_bytes",
    "n_points",
    "start_time",
    "end_time",
    *BOUNDS,
)
_FOOTPRINT_COLUMNS = ("west", "south", "east", "north")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bucket's data files with their partition keys and sizes, flagging empty and unlisted files."""
    return items.file_inventory(*_read_listing_and_points(spark, data_dir), EDITION)


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count, time range and bounding box of each file."""
    return items.file_statistics(read_table(spark, data_dir, "geo_points"))


def stac_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog items with their names and whole-degree footprints, without writing any files."""
    footprint_exprs = (
        f"{bound} AS {name}"
        for name, bound in zip(_FOOTPRINT_COLUMNS, items.footprint())
    )
    return _load_catalog_items(spark, data_dir).selectExpr(
        *_ITEM_COLUMNS, *footprint_exprs
    )


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a self-contained STAC catalog of the point files and read its items back."""
    output_dir = new_scratch_path(spark, "catalog")
    collection = Collection(
        columns=tuple(load_fields(read_table(spark, data_dir, "field_specs")))
    )
    published_items = catalog.build_catalog(
        *_read_listing_and_points(spark, data_dir), EDITION, output_dir, collection
    )
    return published_items.select(*_ITEM_COLUMNS, *_FOOTPRINT_COLUMNS)


def collection_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog and read the features of its collection-level folder overview as a client would."""
    output_dir = new_scratch_path(spark, "catalog")
    catalog.build_catalog(
        *_read_listing_and_points(spark, data_dir), EDITION, output_dir
    )
    return read_folder_overview(spark, catalog.current_catalog(spark, output_dir))


def publish_item_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog for map clients with a GeoTIFF of all points per item, and return the file metadata."""
    output_dir = new_scratch_path(spark, "catalog")
    fields = load_fields(read_table(spark, data_dir, "field_specs"))
    collection = Collection(
        provider=PUBLISHER, extensions=(EXTENSION,), columns=tuple(fields)
    )
    catalog.build_catalog(
        *_read_listing_and_points(spark, data_dir),
        EDITION,
        output_dir,
        collection,
        overview_points=None,
    )
    return catalog.describe_item_overviews(spark, output_dir)


def collection_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collection's totals and its spatial and temporal extent."""
    return items.collection_extent(_load_catalog_items(spark, data_dir))


def overview_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GeoJSON overview of the items and read its features back."""
    features = catalog.publish_overview(
        _load_catalog_items(spark, data_dir), new_scratch_path(spark, "overview")
    )
    return features.drop("platform", "extension")


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items whose bounding box and time range overlap each area."""
    matches = items.search_items(
        _load_catalog_items(spark, data_dir),
        parse_valid_areas(read_table(spark, data_dir, "areas")),
    )
    return matches.select("area_id", "object_name", "size_bytes", "n_points")


def _read_listing_and_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "bucket_objects"), read_table(
        spark, data_dir, "geo_points"
    )


def _load_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.catalog_items(*_read_listing_and_points(spark, data_dir), EDITION)
