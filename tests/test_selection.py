"""Tests for regions, filters and spatial joins: edge cases, pruning, predicate pushdown and shuffles."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.functions.geometry import Box
from pulsegrid.layout import MONTHLY_TILES
from pulsegrid.operators import filters
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.operators.cover import time_blocks
from pulsegrid.operators.polygons import clip_polygon, points_in_areas
from pulsegrid.operators.salting import find_skewed_keys, salted_join
from pulsegrid.operators.subsets import bbox_query
from pulsegrid.operators.tiles import tile_query
from pulsegrid.operators.values import assign_layout
from pulsegrid.queries import downloads, joins, planning, selections
from pulsegrid.region import Region
from pulsegrid.sources.tables import scan_points
from tests.rows import (
    DAY,
    MID_2020,
    area,
    delta_time_to_datetime,
    row_multiset,
    explain_plan,
    ring,
    shot,
    table,
    utc,
)

GRID_POINTS = [(x, y) for x in range(9) for y in range(9)]


def exactly_contains(polygons, x, y):
    """Return whether a point is in or on any polygon, using even-odd ray casting with exact rational arithmetic."""
    for rings in polygons:
        crossings = 0
        for (x1, y1), (x2, y2) in (
            edge for coords in rings for edge in zip(coords, coords[1:])
        ):
            if y1 == y2 == y and min(x1, x2) <= x <= max(x1, x2):
                return True
            if y1 != y2 and min(y1, y2) <= y <= max(y1, y2):
                crossing_x = x1 + Fraction((x2 - x1) * (y - y1), y2 - y1)
                if crossing_x == x:
                    return True
                crossings += crossing_x > x and y < max(y1, y2)
        if crossings % 2:
            return True
    return False


@pytest.mark.parametrize(
    "build",
    [
        lambda: Region.box(2, 0, 1, 1),
        lambda: Region.box(0, 0, 1, 1, srid=3857),
        lambda: Region.box(0, 0, math.nan, 1),
        lambda: Region.from_geojson('{"type": "MultiPoint", "coordinates": [[0, 0]]}'),
        lambda: Region.from_geojson(
            {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}
        ),
        lambda: Region.from_geojson({"type": "Point", "coordinates": [0, 91]}),
        lambda: Region.from_geojson({"type": "Point"}),
        lambda: Region.from_geojson("{"),
        lambda: Region.point_list([]),
    ],
)
def test_invalid_regions_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_columns_resolve_from_names_ranges_and_presets():
    assert filters.resolve_columns("abcd", ["d", "a:c", "b"]) == list("dabc")
    assert filters.resolve_columns("abcd", "*") == list("abcd")
    assert filters.resolve_columns("abcd", "b") == ["b"]
    for invalid_spec in (["a", "z"], "a:z", "reduced", []):
        with pytest.raises(ValueError):
            filters.resolve_columns("abcd", invalid_spec)


def test_bbox_and_time_filters_support_inclusive_and_exclusive_bounds(spark):
    shots = table(spark, "shots", [shot(n, 1, n) for n in range(4)])

    def collect_times(df):
        return sorted(row.delta_time for row in df.collect())

    assert collect_times(filters.filter_bbox(shots, Box(0, 0, 2, 2))) == [0, 1, 2]
    assert collect_times(filters.filter_bbox(shots, Box(0, 0, 2, 2), edges=False)) == [
        1
    ]
    assert collect_times(
        filters.filter_time_range(
            shots, delta_time_to_datetime(0), delta_time_to_datetime(2)
        )
    ) == [1]
    assert collect_times(
        filters.filter_time_range(
            shots, "2018-01-01", delta_time_to_datetime(2), inclusive=True
        )
    ) == [0, 1, 2]
    assert collect_times(
        filters.filter_time_range(
            shots, delta_time_to_datetime(0.5), delta_time_to_datetime(2.5)
        )
    ) == [1, 2]


def test_tile_query_uses_exact_geometry(spark):
    index = spark.createDataFrame(
        [(x, y, 2020) for x in (-5, 0, 5) for y in (0, 5)], ["lon", "lat", "year"]
    )

    def select_tiles(region):
        return set(row_multiset(tile_query(index, region), "lon", "lat"))

    assert select_tiles(
        Region.polygon([(4, 4), (6, 4), (6, 4.5), (4.5, 4.5), (4.5, 6), (4, 6)])
    ) == {(0, 0), (5, 0), (0, 5)}
    assert select_tiles(Region.box(0, 1, 2, 2)) == {(-5, 0), (0, 0)}
    assert select_tiles(
        Region.from_geojson({"type": "LineString", "coordinates": [[-1, 1], [1, 4]]})
    ) == {(-5, 0), (0, 0)}
    assert select_tiles(Region.point_list([(-0.5, 1), (5, 5)])) == {(-5, 0), (5, 5)}


def test_eighteen_months_collapse_to_seven_blocks(spark):
    trapezoid = [ring((99, 20), (100, 20), (105, 21), (95, 21))]
    areas = table(
        spark,
        "areas",
        [area("Polygon", trapezoid, start_ts=utc(2020, 1, 1), end_ts=utc(2021, 6, 1))],
    )
    blocks = row_multiset(time_blocks(parse_valid_areas(areas)), "block")
    assert blocks == {
        (block,): 22 for block in ("2020", *(f"2021-0{month}" for month in range(1, 7)))
    }


def test_random_self_intersecting_polygons_match_exact_reference_across_scales(spark):
    rng = random.Random(5)
    shots = []
    areas = []
    expected = Counter()
    for exponent in (0, 2, 5, 8, 11):
        positions = {
            (x, y): (10 * exponent - 40 + x / 2**exponent, y / 2**exponent)
            for x, y in GRID_POINTS
        }
        shots_by_node = {node: shot(*position) for node, position in positions.items()}
        shots += shots_by_node.values()
        for _ in range(16):
            polygons = [
                [
                    ring(*rng.choices(GRID_POINTS, k=rng.choice([3, 4, 7, 30])))
                    for _ in range(rng.choice([1, 2]))
                ]
                for _ in range(rng.choice([1, 1, 3]))
            ]
            transformed = [
                [[positions[x, y] for x, y in coords] for coords in rings]
                for rings in polygons
            ]
            areas.append(area("MultiPolygon", transformed))
            contained_shots = (
                row
                for node, row in shots_by_node.items()
                if exactly_contains(polygons, *node)
            )
            expected.update(
                (areas[-1]["area_id"], row["shotnumber"]) for row in contained_shots
            )
    matched_df = points_in_areas(
        table(spark, "shots", shots), parse_valid_areas(table(spark, "areas", areas))
    )
    assert row_multiset(matched_df, "area_id", "shotnumber") == expected


@pytest.mark.parametrize("vertices", [4, 40])
def test_clip_polygon_is_exact_for_both_winding_orders(spark, vertices):
    coords = ring(*random.Random(vertices).choices(GRID_POINTS, k=vertices))
    shots = table(spark, "shots", [shot(x, y) for x, y in GRID_POINTS * 2])
    expected = Counter(
        point for point in GRID_POINTS * 2 if exactly_contains([[coords]], *point)
    )
    for outline in (coords, coords[::-1]):
        clipped_df = clip_polygon(shots, Region.polygon(outline))
        assert clipped_df.columns == shots.columns
        assert row_multiset(clipped_df, "longitude", "latitude") == expected


def test_bbox_query_prunes_partitions_and_columns_without_shuffle(spark, tmp_path):
    shots = table(spark, "shots", [shot(17.5, 6.5), shot(-30, 6.5)])
    shots.write.partitionBy("lon", "lat", "year").parquet(str(tmp_path / "tiles"))
    subset = bbox_query(
        scan_points(spark, str(tmp_path / "tiles")), downloads.BOW_TIE, [2020], ["rh95"]
    )
    plan = explain_plan(subset)
    assert re.search(r"PartitionFilters: .*year.*lon", plan)
    assert "GreaterThanOrEqual(longitude,12.0)" in plan
    assert "ReadSchema: struct<latitude:double,longitude:double,rh95:smallint>" in plan
    assert "Exchange" not in plan and "lambda" not in plan
    assert subset.count() == 1


def test_tile_and_month_filters_prune_monthly_partitions(spark, tmp_path):
    shots = table(
        spark,
        "shots",
        [
            shot(x, 7.2, MID_2020 + days * DAY)
            for x in (-1.5, 1.5)
            for days in (0, 200, 400)
        ],
    )
    assign_layout(shots, MONTHLY_TILES).write.partitionBy(*MONTHLY_TILES.keys).parquet(
        str(tmp_path / "monthly")
    )
    tile_df = filters.filter_tile_ids(
        spark.read.parquet(str(tmp_path / "monthly")), ["002W_07N"]
    )
    filtered_df = filters.filter_month_range(tile_df, "2020-07-31", "2021-01-01")
    assert re.search(r"PartitionFilters: .*tile.*month", explain_plan(filtered_df))
    assert row_multiset(filtered_df, *MONTHLY_TILES.keys) == {
        ("002W_07N", 2020, 7): 1,
        ("002W_07N", 2021, 1): 1,
    }


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (downloads.bbox_query, ["In(lon", "In(lat", "In(year"]),
        (planning.points_in_tiles, ["In(lon", "In(lat", "In(year"]),
        (joins.point_list_query, ["In(lon", "In(lat", "In(year"]),
        (
            downloads.spacetime_query,
            ["GreaterThanOrEqual(delta_time", "LessThanOrEqual(delta_time"],
        ),
        (
            selections.filter_cell_range,
            ["GreaterThanOrEqual(lon,-5)", "LessThan(lon,5)", "LessThan(lat,45)"],
        ),
    ],
)
def test_key_and_time_filters_are_pushed_down_to_unpartitioned_scan(
    spark, small_dir, query, pushed
):
    (filters_line,) = re.findall(
        "PushedFilters: .*", explain_plan(query(spark, small_dir))
    )
    assert [predicate for predicate in pushed if predicate not in filters_line] == []


def test_tile_and_month_filters_push_coordinate_and_time_bounds_to_unpartitioned_scan(
    spark, small_dir
):
    keyed_df = assign_layout(selections.scan_points(spark, small_dir), MONTHLY_TILES)
    plan = explain_plan(
        filters.filter_month_range(
            filters.filter_tile_ids(keyed_df, ["002W_07N"]), "2020-07-31", "2021-01-01"
        )
    )
    assert (
        "GreaterThanOrEqual(longitude,-2.0)" in plan
        and "LessThan(delta_time,97372800)" in plan
    )


def test_combined_disc_bbox_is_pushed_down(spark, small_dir):
    assert re.search(
        r"GreaterThanOrEqual\(longitude,1\d\.0\)",
        explain_plan(downloads.spacetime_query(spark, small_dir)),
    )


def test_time_bounds_are_pushed_down(spark, small_dir):
    plan = explain_plan(downloads.polygon_time_query(spark, small_dir))
    assert "GreaterThan(delta_time,63072000)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [joins.points_in_areas, joins.shots_outside_areas, joins.points_near_sites]
)
def test_shots_are_not_shuffled_for_small_index(spark, small_dir, query):
    assert not re.search(r"\bExchange|lambda", explain_plan(query(spark, small_dir)))


def test_polygon_join_codegen_stays_within_jit_method_size_limit(
    spark, small_dir, capsys
):
    pairs = joins.points_in_areas(spark, small_dir)
    assert pairs.collect()
    pairs.explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= 8000


def test_multipolygon_with_100k_vertices_matches_exact_reference(spark):
    rng, scale = np.random.default_rng(7), 2.0**-16

    def make_jagged_ring(center_x: int, radius: int, n_vertices: int) -> np.ndarray:
        directions = np.exp(2j * np.pi * np.arange(n_vertices) / n_vertices)
        offsets = radius * rng.uniform(0.98, 1, n_vertices) * directions
        return np.column_stack([center_x + offsets.real, offsets.imag]).astype(
            np.int64
        )[[*range(n_vertices), 0]]

    polygons = [
        [make_jagged_ring(0, 60_000, 50_000), make_jagged_ring(0, 30_000, 20_000)],
        [make_jagged_ring(50_000, 40_000, 30_000)],
    ]
    vertices = rng.choice(np.concatenate(sum(polygons, [])), 600)
    random_points = rng.integers(-60_000, 90_000, (300, 2))
    points = np.concatenate(
        [
            vertices[:50],
            vertices[:50],
            vertices + rng.integers(-9, 10, (600, 2)),
            random_points,
        ]
    )

    def contains_point(rings: list[np.ndarray], point: np.ndarray) -> bool:
        (x1, y1), (x2, y2) = (
            (np.concatenate([coords[endpoints] for coords in rings]) - point).T
            for endpoints in np.s_[:-1, 1:]
        )
        cross_product = x1 * y2 - x2 * y1
        on_boundary = (cross_product == 0) & (x1 * x2 <= 0) & (y1 * y2 <= 0)
        return (
            on_boundary.any()
            or np.count_nonzero(
                ((y1 > 0) != (y2 > 0)) & ((cross_product > 0) == (y2 > y1))
            )
            % 2
        )

    area_row = area(
        "MultiPolygon",
        [[(coords * scale).tolist() for coords in rings] for rings in polygons],
    )
    shots = table(
        spark,
        "delta_time long, longitude double, latitude double",
        [shot(*xy * scale) for xy in points],
    )
    matched_df = points_in_areas(
        shots, parse_valid_areas(table(spark, "areas", [area_row]))
    )
    expected = Counter(
        tuple(point * scale)
        for point in points
        if any(contains_point(rings, point) for rings in polygons)
    )
    assert row_multiset(
        matched_df, "longitude", "latitude"
    ) == expected and "lambda" not in explain_plan(matched_df)


def test_skewed_key_is_split_across_salt_buckets(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    skewed_keys = find_skewed_keys(df, lookup_df, "key")
    assert [(key, n_buckets >= 16) for key, n_buckets in skewed_keys.collect()] == [
        (0, True)
    ]
    joined_df = salted_join(
        df, lookup_df, "key", skewed_keys, F.xxhash64("id"), F.lit(True), "inner"
    )
    assert row_multiset(joined_df) == row_multiset(
        df.join(lookup_df, "key"), "key", "id", "value"
    )
