"""Tests that check sampling, sketches and adaptive layouts against bounds derived from exact results."""

import math
from collections import Counter
from itertools import combinations

import numpy as np

from pulsegrid.functions.geometry import Box
from pulsegrid.layout import MONTHLY_TILES, Layout
from pulsegrid.operators.adaptive import assign_balanced_chunks
from pulsegrid.operators.layout_costs import compute_selectivity
from pulsegrid.plans.benchmark import benchmark_layouts
from pulsegrid.plans.products import write_overviews
from pulsegrid.queries import canopy, joins, layouts, rasters
from pulsegrid.queries.common_sql import (
    AREAS,
    HAS_VALID_COORDS,
    SHOTS_IN_POLYGONS,
    cell,
    filter_intersecting_cells,
)
from pulsegrid.queries.rasters_sql import RASTERIZED_PIXELS
from pulsegrid.sources.tables import read_table
from tests import awkward
from tests.comparison import assert_matches_sql
from tests.rows import row_multiset, geo_point, shot, table


def test_sample_per_file_returns_source_rows_up_to_cap(spark, data_dir):
    columns = ("object_name", "shotnumber", "delta_time", "latitude", "rh95")
    source_rows = row_multiset(read_table(spark, data_dir, "geo_points"), *columns)
    rows_per_file = Counter(row[0] for row in source_rows.elements())
    samples = rasters.sample_per_file(spark, data_dir).collect()
    for cap in (5000, 50):
        rows = [row for row in samples if row.cap == cap]
        expected = [
            (name, rank, n)
            for name, n in rows_per_file.items()
            for rank in range(1, min(n, cap) + 1)
        ]
        assert sorted(
            (row.object_name, row.pick, row.n_points) for row in rows
        ) == sorted(expected)
        assert (
            Counter(tuple(row[name] for name in columns) for row in rows) <= source_rows
        )


def test_overviews_of_small_files_rasterize_all_points(spark, data_dir):
    expected_sql = f"""
        SELECT object_name, sum(n_points)::BIGINT AS n_points, sum(n_points)::BIGINT AS n_sampled, width, height,
               count(*) AS n_pixels, count(DISTINCT (pixel_row // 256, pixel_col // 256)) AS n_blocks
        FROM ({RASTERIZED_PIXELS}) GROUP BY ALL"""
    assert_matches_sql(
        rasters.overview_rasters(spark, data_dir), expected_sql, data_dir
    )


def test_overviews_of_large_files_rasterize_a_sample(spark, tmp_path):
    points = table(
        spark, "geo_points", [geo_point("file", n / 10, 0) for n in range(100)]
    )
    assert row_multiset(
        write_overviews(points, str(tmp_path), 10), "n_points", "n_sampled", "n_pixels"
    ) == {(100, 10, 10): 1}


def test_approx_quantiles_are_within_rank_error(spark, data_dir, sql):
    heights = sql(
        "SELECT lon, lat, year, rh95 FROM shots WHERE rh95 BETWEEN -21300 AND 21300"
    )
    groups = {
        key: np.sort(rows.rh95) for key, rows in heights.groupby(["lon", "lat", "year"])
    }
    actual = canopy.approx_height_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.n_shots for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        for quantile, value in zip((0.25, 0.5, 0.75, 0.98), row[4:]):
            min_rank = math.floor((quantile - 0.002) * row.n_shots)
            max_rank = math.ceil((quantile + 0.002) * row.n_shots)
            assert value in groups[row[:3]][max(min_rank - 1, 0) : max_rank + 1]


def test_approx_pixel_counts_are_within_tolerance(spark, data_dir, sql):
    cells = sql(
        f"SELECT lon, lat, year, {cell('1e-2')} FROM shots WHERE {HAS_VALID_COORDS}"
    )
    actual = canopy.approx_covered_pixels(spark, data_dir).collect()
    assert sum(row.n_shots for row in actual) == len(cells)
    for row in actual:
        tile = cells[(cells.lon == row.lon) & (cells.lat == row.lat)]
        for estimate, year_mask in (
            (row.pixels_year, tile.year == row.year),
            (row.pixels_to_date, tile.year <= row.year),
        ):
            exact_count = len(tile[year_mask].drop_duplicates(["cell_x", "cell_y"]))
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_area_counts_bound_exact_counts_at_cell_precision(spark, data_dir, sql):
    cells_sql = f"""
        SELECT area_id, filled, n, cell_x * 1e-1 - 1e-9 AS west, cell_y * 1e-1 - 1e-9 AS south, 1e-1 + 2e-9 AS size
        FROM usable, (SELECT {cell("1e-1")}, count(*) AS n FROM shots WHERE {HAS_VALID_COORDS} GROUP BY ALL)
        WHERE filled AND west BETWEEN xmin - 1 AND xmax AND south BETWEEN ymin - 1 AND ymax"""
    reference_counts = sql(
        f"""WITH {AREAS} SELECT area_id, coalesce(exact, 0) AS exact, coalesce(touched, 0) AS touched FROM usable
            LEFT JOIN (SELECT area_id, count(*) AS exact FROM {SHOTS_IN_POLYGONS} GROUP BY 1) USING (area_id)
            LEFT JOIN (SELECT area_id, sum(n) AS touched FROM {filter_intersecting_cells(cells_sql)} GROUP BY 1) USING (area_id) WHERE filled"""
    )
    actual = (
        joins.approx_area_counts(spark, data_dir)
        .toPandas()
        .merge(reference_counts, how="outer")
        .set_index("area_id")
    )
    assert actual.eval(
        "0 <= low_bound <= exact <= high_bound <= touched and low_bound <= estimate <= high_bound"
    ).all()
    # Four grid points lie strictly inside each of the two overlapping squares, as do both dense point clusters.
    assert actual.low_bound[awkward.AREAS[2]["area_id"]] >= 8 + 300 + 900
    assert abs(actual.estimate.sum() / actual.exact.sum() - 1) < 0.25


def test_balanced_files_are_evenly_sized_and_do_not_overlap(spark, data_dir, sql):
    positions = sql(f"SELECT longitude, latitude FROM shots WHERE {HAS_VALID_COORDS}")
    max_ties = max(positions[axis].value_counts().max() for axis in positions)
    chunks = layouts.balanced_spatial_files(spark, data_dir).collect()
    target_size = len(positions) / 32
    assert sum(chunk.n_shots for chunk in chunks) == len(positions)
    assert all(
        0 <= chunk.chunk_id < 32
        and abs(chunk.n_shots - target_size) <= target_size / 4 + max_ties
        for chunk in chunks
    )
    for a, b in combinations(chunks, 2):
        assert (
            a.xmax <= b.xmin or b.xmax <= a.xmin or a.ymax <= b.ymin or b.ymax <= a.ymin
        )


def test_sketch_based_split_points_balance_skewed_data(spark):
    extent_sql = "IF(id % 3 = 0, 0.001D, 80)"
    points = spark.range(200_000).selectExpr(
        f"rand(1) * {extent_sql} AS longitude", f"rand(99) * {extent_sql} AS latitude"
    )
    sizes = dict(
        assign_balanced_chunks(points, 6).groupBy("chunk_id").count().collect()
    )
    assert sorted(sizes) == list(range(6)) and all(
        abs(size * 6 / 200_000 - 1) < 0.1 for size in sizes.values()
    )


def test_benchmark_scan_metrics_match_cost_model(spark, tmp_path):
    shots = table(
        spark,
        "shots",
        [
            shot(x * 0.7, y * 0.7, 80_000_001)
            for x in range(-2, 3)
            for y in range(-2, 3)
        ],
    )
    probes = table(spark, "probes", awkward.PROBES[:2])
    candidates = {
        1: MONTHLY_TILES,
        2: Layout("grid", 1.0, 1.0),
        3: Layout("grid", 0.125, 0.125),
    }
    candidates[4] = Layout("named", 0.5, 0.5, "year")
    results = benchmark_layouts(
        shots, candidates, probes, Box(-5, -5, 5, 5), str(tmp_path)
    )
    metrics = ("partitions_read", "rows_read", "rows_kept")
    predicted = (
        compute_selectivity(shots, probes, candidates)
        .groupBy("layout_id")
        .sum(*metrics)
    )
    assert row_multiset(results, "layout_id", *metrics) == row_multiset(predicted)
    assert all(
        0 < row.median_extract_seconds < row.median_total_seconds
        for row in results.collect()
    )


def test_all_candidate_layouts_are_benchmarked_and_return_same_row_count(
    spark, small_dir
):
    results = layouts.layout_benchmark(spark, small_dir).collect()
    assert (
        len(results)
        == read_table(spark, small_dir, "layouts")
        .where("cell_lon > 0 AND cell_lat > 0")
        .count()
    )
    assert len({(row.n_probes, row.rows_kept) for row in results}) == 1
    assert all(
        row.rows_read >= row.rows_kept > 0 and row.median_extract_seconds > 0
        for row in results
    )
