"""Run the jobs from a shell, or from a scheduler through ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid import queries
from pulsegrid.fields import PUBLISHED_FIELDS, Fields
from pulsegrid.functions.geometry import Box
from pulsegrid.functions.names import Edition
from pulsegrid.functions.time import MISSION_YEARS
from pulsegrid.layout import YEARLY_TILES, Layout
from pulsegrid.operators.rasters import OVERVIEW_POINTS
from pulsegrid.operators.tiles import tile_query
from pulsegrid.plans import (
    catalog,
    editions,
    export,
    hosted,
    ingest,
    maintenance,
    mirror,
    publish,
    requests,
    retrieval,
)
from pulsegrid.region import Region
from pulsegrid.session import build_session
from pulsegrid.sources import schemas
from pulsegrid.sources.dictionary import load_fields, read_dictionary_csv
from pulsegrid.sources.filesystem import S3Access
from pulsegrid.sources.footer_statistics import footer_statistics
from pulsegrid.sources.geoparquet import read_geoparquet, scan_geoparquet
from pulsegrid.sources.hosted import HostedTree
from pulsegrid.sources.listing import list_objects
from pulsegrid.sources.monthly_tree import MonthlyTree
from pulsegrid.sources.remote import TIMEOUT_SECONDS, Remote
from pulsegrid.sources.stac import Collection, Provider
from pulsegrid.sources.store import PointStore, Source, read_all
from pulsegrid.sources.tables import scan, scan_points
from pulsegrid.sources.tree import TileTree
from pulsegrid.staging import temporary_staging

Command = Callable[[SparkSession, Namespace], DataFrame]


def parse_layout(text: str) -> Layout:
    kind, width, height, grain = text.split(",")
    return Layout(kind, float(width), float(height), grain)


def parse_box(text: str) -> Box:
    return Box(*map(float, text.split(",")))


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.name.endswith("_sql")
    )
    modules = (importlib.import_module(f"{queries.__name__}.{name}") for name in names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


OPTIONS = {
    "points": {"required": True, "help": "a store, or Parquet files of shots"},
    "store": {"required": True, "help": "the folder of a store"},
    "heights": {"required": True, "help": "Parquet files of the raw height product"},
    "canopy": {"required": True, "help": "Parquet files of the raw canopy product"},
    "areas": {"required": True, "help": "a Parquet table of areas"},
    "sites": {"required": True, "help": "a Parquet table of sites in point lists"},
    "selection": {"required": True, "help": "a Parquet table of tile index rows"},
    "new": {
        "required": True,
        "help": "the newer edition: a store, or Parquet files of shots",
    },
    "probes": {"required": True, "help": "a Parquet table of discs with time ranges"},
    "listing": {"required": True, "help": "a Parquet table of object names and sizes"},
    "bucket": {
        "required": True,
        "help": "the root of the bucket with the GeoParquet files",
    },
    "out": {"required": True, "help": "the folder to write to"},
    "geometry": {
        "required": True,
        "help": "GeoJSON, or xmin,ymin,xmax,ymax as in --geometry=-2,3,7,6",
    },
    "base-url": {"required": True, "help": "the address in front of object names"},
    "name": {"required": True, "help": "the name of a function in pulsegrid.queries"},
    "data-dir": {"required": True, "help": "the folder with the input tables"},
    "to": {
        "required": True,
        "type": parse_layout,
        "help": "the new layout, such as grid,0.6,0.75,month",
    },
    "layout": {
        "type": parse_layout,
        "default": YEARLY_TILES,
        "help": "the store's layout, such as named,1,1,month",
    },
    "region": {"type": parse_box, "help": "write only xmin,ymin,xmax,ymax"},
    "srid": {"type": int, "default": 4326, "help": "the EPSG code of the geometry"},
    "years": {"type": int, "nargs": "+", "default": MISSION_YEARS},
    "columns": {
        "nargs": "+",
        "default": "reduced",
        "help": "all, reduced, names, or ranges like rh100:rh25",
    },
    "start": {"help": "an ISO date or time"},
    "end": {"help": "an ISO date or time"},
    "dictionary": {"help": "a column dictionary as CSV, in place of the built-in one"},
    "prefix": {
        "default": "",
        "help": "the edition's folder in the bucket, ending in a slash",
    },
    "suffix": {"default": ".parquet", "help": "how the names of data files end"},
    "index": {
        "help": "where the index lies if the points are another writer's tree; it is made on first use"
    },
    "extensions": {
        "nargs": "+",
        "default": (),
        "help": "the addresses of the STAC extensions that items declare",
    },
    "provider-name": {"default": Provider.name},
    "provider-description": {},
    "provider-roles": {"nargs": "+", "default": Provider.roles},
    "provider-url": {},
    "all-points": {
        "action": "store_true",
        "help": "draw overviews from all points and not from a sample",
    },
    "confirm": {
        "action": "store_true",
        "help": "export even more than ten million points",
    },
    "refresh": {"action": "store_true", "help": "update the catalog that is there"},
    "catalog": {"required": True, "help": "the folder that a catalog was built in"},
    "tiles": {
        "help": "a Parquet table of dir, lon, lat, year and n_points, if the host offers no index itself"
    },
    "where": {"required": True, "help": "a Spark SQL condition on the stored columns"},
    "manifest": {
        "help": "the publisher's table of chunk digests, as the digest command saves it"
    },
    "endpoint": {"help": "the address of an S3 service, in place of the session's"},
    "anonymous": {
        "action": "store_true",
        "help": "read the bucket without credentials",
    },
    "timeout": {
        "type": float,
        "default": TIMEOUT_SECONDS,
        "help": "the seconds after which a transfer ends",
    },
    "nan-free": {
        "action": "store_true",
        "help": "promise that no coordinate is NaN, so that footers suffice",
    },
    "footers": {
        "action": "store_true",
        "help": "build from the footers of files that have coordinate columns",
    },
    "covering": {
        "action": "store_true",
        "help": "add a bbox column by which other tools can filter",
    },
}

_CATALOG_OPTIONS = ("refresh", "all-points", "footers")
_HOST_OPTIONS = ("base-url", "endpoint", "anonymous", "timeout")
_PUBLISHER_OPTIONS = (
    "extensions",
    "provider-name",
    "provider-description",
    "provider-roles",
    "provider-url",
)

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("ingest", "heights", "canopy", "out", "dictionary")
def run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Filter, encode and tile raw granules into a store."""
    return ingest.ingest_granules(
        spark, args.heights, args.canopy, args.out, _fields(spark, args)
    ).index()


@command("merge", "heights", "canopy", "store", "dictionary")
def run_merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert raw deliveries into a store."""
    heights = scan(spark, schemas.RAW_HEIGHTS, args.heights)
    canopy = scan(spark, schemas.RAW_CANOPY, args.canopy)
    return ingest.merge_deliveries(
        PointStore(spark, args.store), heights, canopy, _fields(spark, args)
    )


@command("publish", "points", "out")
def run_publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write shots as an indexed store of 5-degree yearly tiles."""
    return publish.publish_tiled_store(_read_points(spark, args), args.out).index()


@command("relayout", "points", "to", "out", "region")
def run_relayout(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write shots to a store with a different partition layout."""
    return publish.relayout(
        _read_points(spark, args), args.to, args.out, args.region
    ).index()


@command("geoparquet", "points", "out", "covering")
def run_geoparquet(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish shots as GeoParquet."""
    edition = publish.publish_geoparquet(
        _read_points(spark, args), args.out, args.covering
    )
    return edition.read("data").groupBy(*YEARLY_TILES.keys).count()


@command("index", "points", "out", "suffix")
def run_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Index an external dataset partitioned by lon=/lat=/year= in place, and report on its files."""
    tree = TileTree(spark, args.points, args.out, args.suffix)
    tree.reindex()
    return tree.files()


@command("diff", "points", "new", "out", "columns")
def run_diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare two editions shot by shot, and write the change set."""
    return editions.diff_editions(
        _open_source(spark, args.points),
        _open_source(spark, args.new),
        args.out,
        args.columns,
    )


@command("repair", "store")
def run_repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move shots stored under the wrong tile or year to the correct partition."""
    return maintenance.repair_in_place(PointStore(spark, args.store))


@command("retract", "store", "where", "layout")
def run_retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete shots matching a condition from a store without rewriting any files."""
    store = PointStore(spark, args.store, args.layout)
    store.delete(F.expr(args.where))
    return store.index()


@command("tidy", "store", "layout")
def run_tidy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a store's appends and deletes into its partitions, and list obsolete directories."""
    store = PointStore(spark, args.store, args.layout)
    maintenance.compact_in_place(store)
    return maintenance.retired_folders(store)


@command("reindex", "store", "layout")
def run_reindex(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild a store's index from its rows without rewriting the data."""
    store = PointStore(spark, args.store, args.layout)
    store.reindex()
    return store.index()


@command("dedupe", "points", "out")
def run_dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove exact duplicate shots."""
    return maintenance.dedupe_store(_read_points(spark, args), args.out)


@command("compact", "bucket", "out", "prefix", "suffix")
def run_compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files in each directory."""
    return maintenance.compact_files(
        scan_geoparquet(spark, args.bucket, args.prefix, args.suffix), args.out
    )


@command("export-box", "points", "geometry", "out", "index", "srid", "years", "columns")
def run_export_box(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the shots in a geometry's envelope."""
    shots = export.export_subset(
        _resolve_source(spark, args),
        _parse_region(args),
        args.out,
        args.years,
        args.columns,
    )
    print(*export.export_paths(spark, args.out), sep="\n")
    return shots


@command(
    "export-tiles", "points", "geometry", "out", "index", "srid", "years", "confirm"
)
def run_export_tiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the complete tiles that intersect a geometry."""
    report = export.export_tiles(
        _resolve_source(spark, args),
        _parse_region(args),
        args.out,
        args.years,
        args.confirm,
    )
    print(*export.export_paths(spark, args.out), sep="\n")
    return report


@command("export-selection", "points", "selection", "out", "index", "confirm")
def run_export_selection(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sync an export directory with a table of tile-year partitions."""
    return export.export_selection(
        _resolve_source(spark, args),
        spark.read.parquet(args.selection),
        args.out,
        args.confirm,
    )


@command("serve", "points", "areas", "sites", "out", "index", "columns")
def run_serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the shots matching each polygon area, site and point list."""
    areas = scan(spark, schemas.AREAS, args.areas)
    sites = scan(spark, schemas.SITES, args.sites)
    return requests.serve_requests(
        _resolve_source(spark, args), areas, sites, args.out, args.columns
    )


@command("export-areas", "points", "areas", "out", "index", "columns")
def run_export_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the bounding-box subset for each area in a table."""
    areas = scan(spark, schemas.AREAS, args.areas)
    return export.export_area_subsets(
        _resolve_source(spark, args), areas, args.out, args.columns
    )


@command(
    "retrieve",
    "points",
    "geometry",
    "index",
    "layout",
    "srid",
    "start",
    "end",
    "columns",
)
def run_retrieve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrieve the complete 1-degree tiles and months that overlap a geometry and date range."""
    shots = retrieval.retrieve(
        _resolve_source(spark, args, args.layout),
        _parse_region(args),
        args.start,
        args.end,
        args.columns,
    )
    selection = retrieval.describe_selection(shots)
    print(f"{selection.n_rows} rows of {selection.schema.simpleString()}")
    return shots


@command("spacetime", "points", "probes", "index", "layout")
def run_spacetime(spark: SparkSession, args: Namespace) -> DataFrame:
    """Select exactly the shots within each search radius and time range."""
    return retrieval.select_discs(
        _resolve_source(spark, args, args.layout),
        scan(spark, schemas.PROBES, args.probes),
    )


@command(
    "catalog",
    "bucket",
    "base-url",
    "out",
    "prefix",
    "suffix",
    *_CATALOG_OPTIONS,
    *_PUBLISHER_OPTIONS,
)
def run_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build or refresh the STAC catalog of a bucket's GeoParquet files."""
    files = list_objects(spark, args.bucket, args.prefix, args.suffix)
    stats = (
        footer_statistics(files, Remote.of(spark, args.bucket))
        if args.footers and not args.refresh
        else None
    )
    job = (
        catalog.refresh_catalog
        if args.refresh
        else partial(catalog.build_catalog, statistics=stats)
    )
    points = (
        partial(read_geoparquet, bucket=args.bucket)
        if args.refresh
        else read_geoparquet(files, args.bucket)
    )
    edition = Edition(args.prefix, args.suffix, args.base_url.rstrip("/") + "/")
    provider = Provider(
        args.provider_name,
        args.provider_description,
        tuple(args.provider_roles),
        args.provider_url,
    )
    collection = Collection(provider=provider, extensions=tuple(args.extensions))
    sample_size = None if args.all_points else OVERVIEW_POINTS
    items = job(files, points, edition, args.out, collection, sample_size)
    print(f"{catalog.current_catalog(spark, args.out)}/catalog.json")
    return items


@command("inventory", "bucket", "prefix", "suffix", "endpoint", "anonymous", "nan-free")
def run_inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a bucket's point files with their row counts, time ranges and bounding boxes."""
    remote = Remote.of(spark, args.bucket, _get_s3_access(args))
    return footer_statistics(
        list_objects(spark, remote.base, args.prefix, args.suffix),
        remote,
        args.nan_free,
    )


@command(
    "audit",
    "catalog",
    "bucket",
    "prefix",
    "suffix",
    "endpoint",
    "anonymous",
    "nan-free",
)
def run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a catalog against the actual files in its bucket."""
    root = catalog.current_catalog(spark, args.catalog)
    edition = Edition(args.prefix, args.suffix, args.bucket)
    return catalog.audit_catalog(
        spark, root, args.bucket, edition, _get_s3_access(args), args.nan_free
    )


@command("host", "store")
def run_host(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish a store's index and digests alongside its files so any web server or bucket can serve it."""
    hosted_path = hosted.prepare_hosting(PointStore(spark, args.store))
    print(hosted_path)
    return HostedTree.open(spark, hosted_path).entries


@command("hosted-box", "tiles", "geometry", "srid", "years", "columns", *_HOST_OPTIONS)
def run_hosted_box(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query hosted files in place for the shots in a geometry's envelope."""
    return hosted.query_hosted_box(
        _open_hosted_tree(spark, args), _parse_region(args), args.years, args.columns
    )


@command("hosted-areas", "tiles", "areas", "columns", *_HOST_OPTIONS)
def run_hosted_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query hosted files in place for the bounding-box subset of each area in a table."""
    tree = _open_hosted_tree(spark, args)
    areas = scan(spark, schemas.AREAS, args.areas)
    return hosted.query_hosted_files(tree.remote, tree.entries, areas, args.columns)


@command("retrieve-areas", "points", "areas", "columns", "endpoint", "anonymous")
def run_retrieve_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrieve shots for a table of areas from an external dataset partitioned by tile=/year=/month=."""
    tree = MonthlyTree(spark, args.points, _get_s3_access(args))
    areas = scan(spark, schemas.AREAS, args.areas)
    selection, shots = retrieval.retrieve_areas(tree, areas, args.columns)
    print(f"{selection.n_rows} rows of {selection.schema.simpleString()}")
    return shots


@command("digest", "listing", "prefix", "suffix", *_HOST_OPTIONS)
def run_digest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a manifest of chunk digests so mirrors can sync incrementally."""
    return mirror.digest_files(_read_file_listing(spark, args), _remote(spark, args))


@command("mirror", "listing", "out", "prefix", "suffix", "manifest", *_HOST_OPTIONS)
def run_mirror(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy listed files from a site or bucket byte for byte, and repair the copies that differ."""
    return mirror.mirror_files(
        _read_file_listing(spark, args),
        _remote(spark, args),
        args.out,
        _read_manifest(spark, args),
    )


@command(
    "mirror-tiles",
    "tiles",
    "geometry",
    "out",
    "srid",
    "years",
    "confirm",
    "manifest",
    *_HOST_OPTIONS,
)
def run_mirror_tiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the hosted files for tiles that intersect a geometry, without decoding them."""
    if not args.tiles:
        return hosted.copy_hosted_tiles(
            spark,
            _remote(spark, args),
            _parse_region(args),
            args.out,
            args.years,
            args.confirm,
        )
    selection = tile_query(
        _open_hosted_tree(spark, args).entries, _parse_region(args), args.years
    )
    return mirror.mirror_tiles(
        selection,
        _remote(spark, args),
        args.out,
        args.confirm,
        manifest=_read_manifest(spark, args),
    )


@command("query", "name", "data-dir")
def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    available_queries = discover_queries()
    if args.name not in available_queries:
        raise ValueError(
            f"Unknown query {args.name!r}. Choose from: {', '.join(sorted(available_queries))}."
        )
    return available_queries[args.name](spark, args.data_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pulsegrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_staging(spark):
        try:
            result = args.run(spark, args)
        except (ValueError, FileNotFoundError, export.ConfirmationRequired) as error:
            parser.exit(2, f"{error}\n")
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=False)


def _open_source(
    spark: SparkSession, path: str, layout: Layout = YEARLY_TILES
) -> Source:
    store = PointStore(spark, path, layout)
    return store if store.exists() else scan_points(spark, path)


def _resolve_source(
    spark: SparkSession, args: Namespace, layout: Layout = YEARLY_TILES
) -> Source:
    return (
        TileTree(spark, args.points, args.index)
        if args.index
        else _open_source(spark, args.points, layout)
    )


def _read_points(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_all(_open_source(spark, args.points))


def _get_s3_access(args: Namespace) -> S3Access | None:
    return (
        S3Access(args.endpoint, anonymous=args.anonymous)
        if args.endpoint or args.anonymous
        else None
    )


def _remote(spark: SparkSession, args: Namespace) -> Remote:
    return Remote.of(spark, args.base_url, _get_s3_access(args), timeout=args.timeout)


def _open_hosted_tree(spark: SparkSession, args: Namespace) -> HostedTree:
    remote = _remote(spark, args)
    return (
        HostedTree.of(remote, spark.read.parquet(args.tiles))
        if args.tiles
        else HostedTree.open(spark, remote)
    )


def _read_file_listing(spark: SparkSession, args: Namespace) -> DataFrame:
    edition = Edition(args.prefix, args.suffix, args.base_url)
    return scan(spark, schemas.BUCKET_OBJECTS, args.listing).where(
        edition.is_data_file()
    )


def _read_manifest(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.manifest) if args.manifest else None


def _parse_region(args: Namespace) -> Region:
    if args.geometry.lstrip().startswith("{"):
        return Region.from_geojson(args.geometry, args.srid)
    return Region.box(*parse_box(args.geometry), srid=args.srid)


def _fields(spark: SparkSession, args: Namespace) -> Fields:
    return (
        load_fields(read_dictionary_csv(spark, args.dictionary))
        if args.dictionary
        else PUBLISHED_FIELDS
    )
