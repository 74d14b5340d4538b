"""Run batches of area, site and point-list queries against an indexed store.

Each request first selects its tile-years from the index. Only tile-years selected by at least one request are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.geometry import min_squared_distance
from pulsegrid.functions.grid import TILE_BOX, TILE_KEYS, is_valid_position
from pulsegrid.functions.measures import masked
from pulsegrid.functions.time import MISSION_YEARS
from pulsegrid.operators.areas import IS_POLYGON, parse_valid_areas, year_filter_sql
from pulsegrid.operators.filters import (
    Columns,
    filter_years,
    resolve_columns,
    union_selections,
)
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.operators.polygons import points_in_areas
from pulsegrid.operators.proximity import points_near_sites
from pulsegrid.operators.subsets import point_list_query
from pulsegrid.operators.tiles import (
    tiles_by_geometry,
    tiles_by_points,
    tiles_by_radius,
)
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.store import Source, narrowed, read_tiles, tile_index
from pulsegrid.staging import materialize, materialize_as_parquet

_REQUEST_KEY = ["kind", "request_id"]


def shots_for_areas(source: Source, areas: DataFrame) -> DataFrame:
    """Read the tile-years selected by any parsed area, as input for zonal statistics and other area joins."""
    return read_tiles(source, tiles_by_geometry(tile_index(source), areas))


def shots_for_sites(source: Source, sites: DataFrame) -> DataFrame:
    """Read the tile-years that intersect any site's search radius, as input for site joins."""
    return read_tiles(source, tiles_by_radius(tile_index(source), sites))


def serve_requests(
    source: Source,
    areas: DataFrame,
    sites: DataFrame,
    out_dir: str,
    columns: Columns = "reduced",
) -> DataFrame:
    """Write each request's matching rows to the ``data`` table, and return a report by ``kind`` and ``request_id``.

    A polygon *area* matches the rows it contains in its years and time window, a *site* those within its radius,
    and a *list* those in its sites' bounding box. A request only matches rows stored in its own selected tile-years.
    The report has the number of selected tile-years, their row count, and the count and ``rh95`` sum of the matches.

    Matches can outnumber the stored rows, so they are written without a further shuffle. Each file is sorted by
    request key, and a request's rows may span several files.
    """
    index = tile_index(source)
    sites = sites.where(is_valid_position("lon", "lat"))
    polygons = materialize(parse_valid_areas(areas).where(IS_POLYGON))
    tile_years = (
        tiles_by_geometry(index, polygons),
        tiles_by_radius(index, sites),
        tiles_by_points(index, sites),
    )
    selection = materialize_as_parquet(
        _union_by_request_kind(*tile_years, [*TILE_KEYS, "n_points"])
    )

    points = read_tiles(
        narrowed(source, None, columns, "shotnumber", "delta_time", "rh95"), selection
    )
    selected_columns = list(
        dict.fromkeys(
            [
                *resolve_columns(points.columns, columns),
                "shotnumber",
                "rh95",
                *TILE_KEYS,
            ]
        )
    )
    matches_by_kind = (
        _match_points_to_areas(points, polygons, selection),
        _match_points_to_sites(points, sites),
        point_list_query(points, sites),
    )
    matches = _union_by_request_kind(
        *matches_by_kind, selected_columns
    ).sortWithinPartitions(*_REQUEST_KEY)
    dataset = Dataset(areas.sparkSession, out_dir).save("requests", data=matches)

    metrics = union_selections(
        _union_by_request_kind(polygons, sites, sites, []),
        selection.select(
            *_REQUEST_KEY,
            F.lit(1).alias("n_tile_years"),
            F.col("n_points").alias("n_stored"),
        ),
        dataset.read("data").select(
            *_REQUEST_KEY, F.lit(1).alias("n_found"), masked("rh95").alias("rh95_sum")
        ),
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in metrics.drop(*_REQUEST_KEY).columns
    )
    return metrics.groupBy(*_REQUEST_KEY).agg(*sums)


def _match_points_to_areas(
    points: DataFrame, polygons: DataFrame, selection: DataFrame
) -> DataFrame:
    """Return the rows in each area that are stored in its selected years and tiles. Only the tiles need a lookup."""
    matches = points_in_areas(points, polygons, carry=["years"]).where(
        year_filter_sql()
    )
    area_tile = F.struct("area_id", "lon", "lat").alias("area_tile")
    tile_years = selection.where("kind = 'area'").withColumnRenamed(
        "request_id", "area_id"
    )
    tile_lookup = SkewAwareLookup.of(
        tile_years.groupBy(area_tile).agg(F.sum("n_points").alias("n_points")),
        "area_tile",
        "n_points",
    )
    return tile_lookup.select().join(
        matches.select("*", area_tile), F.col("shotnumber"), "left_semi"
    )


def _match_points_to_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the rows near each site whose stored partition keys satisfy the site's tile-year selection predicate."""
    intersects_tile = f"{min_squared_distance(TILE_BOX, 'disc_x', 'disc_y')} <= radius_deg * radius_deg"
    return points_near_sites(
        filter_years(points, MISSION_YEARS), sites, F.expr(intersects_tile)
    )


def _union_by_request_kind(
    areas: DataFrame, sites: DataFrame, lists: DataFrame, columns: list[str]
) -> DataFrame:
    dfs_by_kind = {"area": areas, "site": sites, "list": lists}
    tagged_dfs = (
        df.selectExpr(f"'{kind}' AS kind", f"{kind}_id AS request_id", *columns)
        for kind, df in dfs_by_kind.items()
    )
    return union_selections(*tagged_dfs)
