"""Host a store as static files, run remote bounding-box queries against it, and download its tiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pulsegrid.functions.geometry import BOUNDS, WORLD, Box, boxes_intersect, in_box
from pulsegrid.functions.grid import TILE_KEYS
from pulsegrid.functions.names import extract_partition_value
from pulsegrid.functions.time import MISSION_YEARS
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.operators.filters import Columns, resolve_columns
from pulsegrid.operators.salting import broadcast_or_salted_join
from pulsegrid.operators.subsets import area_subsets
from pulsegrid.operators.tiles import (
    tile_query,
    tiles_by_geometry,
    aggregate_tile_index,
)
from pulsegrid.plans.mirror import MANIFEST_SCHEMA, digest_files, mirror_tiles
from pulsegrid.region import Region
from pulsegrid.sources import schemas
from pulsegrid.sources.hosted import HostedTree, fetch_table, publish_table
from pulsegrid.sources.listing import list_folders
from pulsegrid.sources.remote import Remote
from pulsegrid.sources.row_groups import RowGroupScan, build_zone_maps
from pulsegrid.sources.store import PointStore
from pulsegrid.staging import materialize

_POSITION_COLUMNS = ("longitude", "latitude")


def prepare_hosting(store: PointStore) -> str:
    """Publish the index and chunk manifest for a tiled store's current files, and return the directory to serve.

    Any web server or bucket that supports range requests can serve it. Rerun this after updating the store.
    """
    spark = store.dataset.spark
    entries = store.index()
    data_dir = f"{store.dataset.folder.uri}/data"
    if entries.isEmpty() or not entries.where("n_deleted > 0").isEmpty():
        raise ValueError(
            "Clients read plain files, so a store must have rows and be compacted before it is hosted."
        )
    remote = Remote.of(spark, data_dir)
    partition_dirs = entries.selectExpr("'version=' || version || '/' || dir AS path")
    listing = list_folders(partition_dirs, remote.base)
    row_groups = build_zone_maps(
        listing.selectExpr("'/' || object_name AS dir", "size_bytes"), remote
    )
    files = row_groups.groupBy("dir", "size_bytes").agg(
        F.sum("n_rows").alias("n_points")
    )
    publish_table(digest_files(listing, remote), data_dir, "manifest")
    publish_table(
        files.withColumns(
            {key: extract_partition_value("dir", key) for key in TILE_KEYS}
        ),
        data_dir,
        "index",
    )
    return data_dir


def copy_hosted_tiles(
    spark: SparkSession,
    host: str | Remote,
    region: Region,
    out_dir: str,
    years: Iterable[int] = MISSION_YEARS,
    confirmed: bool = False,
) -> DataFrame:
    """Run ``mirror_tiles`` on the tiles intersecting a region, using the index and manifest from ``prepare_hosting``.

    Copies of files that the host has since replaced are not deleted, so read tiles from the paths in the report.
    """
    tree = HostedTree.open(spark, host)
    manifest = fetch_table(spark, tree.remote, "manifest", MANIFEST_SCHEMA)
    return mirror_tiles(
        tile_query(tree.entries, region, years),
        tree.remote,
        out_dir,
        confirmed,
        manifest=manifest,
    )


def query_hosted_box(
    tree: HostedTree,
    region: Region,
    years: Iterable[int] = MISSION_YEARS,
    columns: Columns = "reduced",
) -> DataFrame:
    """Return the undecoded rows in a region's envelope from the tiles it intersects. Data is fetched lazily."""
    selected_columns = resolve_columns(tree.schema.names, columns)
    pruned_tree = tree.narrowed(
        [*selected_columns, *_POSITION_COLUMNS], F.expr(in_box(region.envelope))
    )
    return pruned_tree.read(tile_query(tree.entries, region, years)).select(
        *selected_columns
    )


def query_hosted_files(
    host: str | Remote,
    index: DataFrame,
    areas: DataFrame,
    columns: Columns = "reduced",
    schema: str = schemas.SHOTS,
) -> DataFrame:
    """Return each valid area's bounding-box subset, with ``area_id``, the file's ``dir`` and the selected columns.

    Each area selects the files in ``index`` for its years and intersecting tiles, then matches their rows within
    its envelope. Only the selected files' footers are fetched. Their row groups are joined to the envelopes, and
    each intersecting row group is fetched once, even if several areas need it. A failed fetch fails the job.
    """
    tree = HostedTree.of(host, index, schema)
    selected_columns = resolve_columns(tree.schema.names, columns)
    selection = materialize(
        tiles_by_geometry(aggregate_tile_index(tree.entries), parse_valid_areas(areas))
    )
    files = tree.entries.join(selection, tree.keys, "left_semi")
    row_groups = materialize(
        build_zone_maps(
            files,
            tree.remote,
            StructType([tree.schema[axis] for axis in _POSITION_COLUMNS]),
        )
    )

    tile_year = F.struct(*TILE_KEYS).alias("tile_year")
    envelopes = selection.select(tile_year, *BOUNDS).distinct()
    intersects = boxes_intersect(_row_group_bbox(), Box.of_columns())
    matched_groups = broadcast_or_salted_join(
        row_groups.select("*", tile_year),
        envelopes,
        "tile_year",
        F.struct("dir", "row_group"),
        intersects,
        "semi",
    )

    fields = [
        *tree.narrowed([*selected_columns, *_POSITION_COLUMNS]).schema,
        StructField("dir", StringType()),
    ]
    points = RowGroupScan(
        matched_groups, tree.remote, StructType(fields), ["dir", *TILE_KEYS]
    ).read()
    return area_subsets(points, selection).select("area_id", "dir", *selected_columns)


def _row_group_bbox() -> Box:
    """Return a row group's bounding box, falling back to world bounds where the footer lacks min/max statistics."""
    zone_bounds = (
        f"zone_{axis}.{end}" for end in ("low", "high") for axis in _POSITION_COLUMNS
    )
    return Box(
        *(
            f"coalesce({bound}, {fallback}D)"
            for bound, fallback in zip(zone_bounds, WORLD)
        )
    )
