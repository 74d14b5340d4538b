"""Small test cases with hand-calculated expected results."""

import pyarrow.parquet as pq
import pytest

from pulsegrid.functions.time import YEAR_SECONDS
from pulsegrid.operators.adaptive import build_quadtree
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.operators.coverage import area_coverage
from pulsegrid.operators.nearest import nearest_shots
from pulsegrid.operators.proximity import repeat_footprints
from pulsegrid.operators.terrain import terrain_grid
from pulsegrid.operators.tracks import find_track_runs
from pulsegrid.operators.values import quantize_with_status
from pulsegrid.queries import canopy, catalog, joins, layouts, planning
from tests.rows import (
    DAY,
    MID_2020,
    area,
    arrow_table,
    delta_time_to_datetime,
    row_multiset,
    canopy_row,
    geo_point,
    rectangle,
    ring,
    shot,
    site,
    table,
)


def test_nearest_shots_breaks_ties_by_shot_number_and_respects_max_distance(spark):
    points = {
        1: (10.375, 10.5),
        2: (9.75, 10),
        3: (10.25, 10),
        4: (11, 10),
        5: (11, 10.01),
    }
    shots = table(
        spark,
        "shots",
        [shot(*point, shotnumber=shot_number) for shot_number, point in points.items()],
    )
    nearest_df = nearest_shots(
        shots, table(spark, "sites", [site(10.0, 10.0), site(50.0, 50.0)])
    )
    expected = {(1, 2, 0.25), (2, 3, 0.25), (3, 1, 0.625), (4, 4, 1.0)}
    assert (
        set(row_multiset(nearest_df, "neighbour", "shotnumber", "distance_deg"))
        == expected
    )


def test_repeat_footprints_are_within_25_metres_and_at_least_30_days_apart(spark):
    # At the equator, 0.0002 degrees is 22.239 metres and 0.0003 degrees is 33.4 metres.
    first = shot(179.9999, 0, shotnumber=1, rh95=10000)
    revisit = shot(-179.9999, 0, MID_2020 + 30 * DAY, shotnumber=2, rh95=12500)
    too_soon = shot(179.9998, 0, MID_2020 + 30 * DAY - 1)
    too_far = shot(179.9996, 0, MID_2020 + 40 * DAY)
    (pair,) = repeat_footprints(
        table(spark, "shots", [first, first, revisit, too_soon, too_far])
    ).collect()
    assert (pair.shot_before, pair.shot_after, pair.distance_m, pair.rh95_change) == (
        1,
        2,
        22.239,
        0.25,
    )


def test_track_runs_split_at_shot_number_gaps(spark):
    shot_numbers = [2**60 + offset for offset in (-2, -1, 0, 0, 1, 3)]
    runs = find_track_runs(
        table(
            spark,
            "shots",
            [shot(1, 1, shotnumber=shot_number) for shot_number in shot_numbers],
        )
    )
    assert set(row_multiset(runs, "first_shot", "last_shot", "n_rows")) == {
        (2**60 - 2, 2**60 + 1, 5),
        (2**60 + 3, 2**60 + 3, 1),
    }


def test_quadtree_splits_only_cells_above_shot_threshold(spark):
    shots = table(spark, "shots", [shot(x, 1) for x in (0.5, 1, 2, 4, 7, 8)])
    leaves = row_multiset(
        build_quadtree(shots, min_shots=2), "depth", "cell_x", "size_deg", "n_shots"
    )
    assert set(leaves) == {
        (0, 1, 5.0, 2),
        (1, 1, 2.5, 1),
        (2, 0, 1.25, 2),
        (2, 1, 1.25, 1),
    }


def test_raster_gaps_are_filled_with_mean_of_observed_neighbours(spark, tmp_path):
    shots = table(
        spark, "shots", [shot(0.05, 0.05, rh95=10000), shot(0.25, 0.05, rh95=20000)]
    )
    shots.write.parquet(str(tmp_path / "shots.parquet"))
    filled_df = canopy.fill_raster_gaps(spark, str(tmp_path)).where(
        "cell_y = 0 AND cell_x BETWEEN -1 AND 3"
    )
    assert [cell.rh95 for cell in sorted(filled_df.collect())] == pytest.approx(
        [1.0, 1.0, 1.5, 2.0, 2.0]
    )


def test_coverage_counts_each_observed_pixel_once(spark):
    areas = parse_valid_areas(
        table(
            spark,
            "areas",
            [area("Polygon", [rectangle(1.001, 1.001, 1.039, 1.019)], area_id=1)],
        )
    )
    shots = table(
        spark,
        "shots",
        [
            shot(1.005, 1.005),
            shot(1.006, 1.006),
            shot(1.035, 1.015),
            shot(1.045, 1.015),
        ],
    )
    assert list(row_multiset(area_coverage(shots, areas))) == [(1, 8, 2, 0.25)]


def test_terrain_grid_applies_three_sigma_clipping_until_convergence(spark):
    # With nine zeros, a single nonzero value is exactly three standard deviations from the mean.
    cells = {0.05: [0] * 9 + [500], 0.15: [0] * 20 + [100, 100_000]}
    shots = [
        shot(x, 0.05, elev_lowestmode=elevation)
        for x, elevations in cells.items()
        for elevation in elevations
    ]
    grid = terrain_grid(table(spark, "shots", shots))
    assert set(row_multiset(grid, "cell_x", "n_kept", "n_rounds", "max_elevation")) == {
        (0, 10, 0, 5.0),
        (1, 20, 2, 0.0),
    }


def test_quantize_with_status_keeps_all_rows_and_reports_overflow_columns(spark):
    rows = [
        canopy_row(1),
        canopy_row(2, cover=None),
        canopy_row(3, cover=400.0, pai=float("inf")),
    ]
    encoded = quantize_with_status(table(spark, "raw_canopy", rows))
    assert row_multiset(encoded, "cover", "overflow") == {
        (4200, None): 1,
        (-32768, None): 1,
        (None, "cover,pai"): 1,
    }


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query and returns sorted, rounded rows. Input tables persist across calls."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            pq.write_table(arrow_table(name, rows), tmp_path / f"{name}.parquet")
        rows = zip(*query(spark, str(tmp_path)).toArrow().to_pydict().values())
        return sorted(
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    return run_query


def test_zonal_statistics_use_time_window_and_yearly_change_uses_requested_years(
    answer,
):
    time_filters = {
        "start_ts": delta_time_to_datetime(MID_2020 - 1),
        "end_ts": delta_time_to_datetime(MID_2020 + 1),
        "years": [2020, 2022],
    }
    areas = [
        area("Polygon", [rectangle(x, 0, x + 2, 2)], area_id=x, **time_filters)
        for x in (0, 50)
    ]
    shots = [
        shot(1, 1, rh95=height, cover=cover)
        for height, cover in ((1000, 2000), (2000, 4000), (9000, -32768))
    ]
    shots += [
        shot(2, 2, rh95=4000, cover=None),
        shot(1, 1, l2b_quality_flag=False),
        shot(2.001, 1),
    ]
    shots += [
        shot(1, 1, MID_2020 + years * YEAR_SECONDS, rh95=5000) for years in (1, 2)
    ]
    statistics = answer(joins.zonal_statistics, shots=shots, areas=areas)
    assert statistics == [(0, 4, 0.4, 0.3, 0.9, 30), (50, 0, None, None, None, None)]
    assert answer(joins.area_yearly_change) == [
        (0, 2020, 4, 0.4, None, None),
        (0, 2022, 1, 0.5, 2020, 0.1),
    ]


def test_line_buffer_has_round_caps_and_deduplicates_shots_near_vertices(answer):
    points = [
        (0.5, 0.004),
        (0.998, 0.003),
        (-0.003, -0.004),
        (-0.008, 0.008),
        (0.5, 0.011),
    ]
    shots = [
        shot(*point, shotnumber=shot_number) for shot_number, point in enumerate(points)
    ]
    matches = answer(
        joins.points_along_lines,
        shots=shots,
        areas=[area("LineString", [[0, 0], [1, 0], [1, 1]])],
    )
    assert [(row[1], row[3]) for row in matches] == [(0, 0.004), (1, 0.002), (2, 0.005)]


def test_site_matches_latest_shot_before_visit_and_breaks_ties_by_distance(answer):
    shots = [(1.0, -DAY), (1.25, -10), (1.125, -10), (1.0, 1), (1.75, 0)]
    shots = [
        shot(x, 1, MID_2020 + offset, shotnumber=shot_number)
        for shot_number, (x, offset) in enumerate(shots)
    ]
    sites = [site(1.0, 1.0, 0.5, site_id=1), site(1.0, 1.0, -1.0, site_id=2)]
    matches = answer(joins.site_latest_shot, shots=shots, sites=sites)
    assert matches == [
        (1, 2, delta_time_to_datetime(MID_2020 - 10), 1.5, 10),
        (2, None, None, None, None),
    ]


def test_planning_queries_select_by_envelope_or_exact_geometry(answer):
    # The hypotenuse lies on x + y = 9.9, so the triangle does not contain the tile corner (5, 5).
    july = {
        "start_ts": delta_time_to_datetime(MID_2020),
        "end_ts": delta_time_to_datetime(MID_2020),
        "years": [2020],
    }
    triangle = area(
        "Polygon", [ring((4.2, 4.2), (5.7, 4.2), (4.2, 5.7))], area_id=1, **july
    )
    shots = [
        shot(4.1, 4.1),
        shot(4.1, 4.1, MID_2020 + 40 * DAY),
        shot(1, 1),
        *[shot(5.9, 5.9)] * 2,
    ]
    shots += [shot(5.5, 4.5, MID_2020 + YEAR_SECONDS)]
    assert answer(planning.count_selection, shots=shots, areas=[triangle]) == [
        (1, 4, 2, 3)
    ]
    assert answer(planning.estimate_volume) == [(1, 1, 3, 3e-6, False)]
    assert answer(planning.tiles_by_bbox) == [(1, 0, 0, 2020, 3), (1, 5, 5, 2020, 2)]
    tiles = [(size, tile) for _, size, _, _, tile in answer(planning.cover_exact)]
    assert tiles == [
        (1, "004E_04N"),
        (1, "004E_05N"),
        (1, "005E_04N"),
        (3, "003E_03N"),
        (6, "000E_00N"),
    ]


def test_file_inventory_distinguishes_empty_and_unlisted_files(answer):
    names = [
        "lon=-5/lat=0/year=2020/a.b_shots.parquet",
        "x_shots.parquet",
        "y_shots.parquet",
        "z_SHOTS.parquet",
    ]
    populated, empty, unlisted, ignored = (
        catalog.EDITION.prefix + name for name in names
    )
    listing = [
        {"object_name": name, "size_bytes": 7} for name in (populated, empty, ignored)
    ]
    points = [
        geo_point(name, 1, 1) for name in (populated, populated, unlisted, ignored)
    ]
    assert answer(
        catalog.file_inventory, bucket_objects=listing, geo_points=points
    ) == [
        (populated, "lon=-5_lat=0_year=2020_a", -5, 0, 2020, 7, 2, "ok"),
        (empty, "x_shots", None, None, None, 7, 0, "empty"),
        (unlisted, "y_shots", None, None, None, None, 1, "unlisted"),
    ]


def test_layouts_are_ranked_by_rows_scanned_per_probe(answer):
    # The disc's envelope intersects cell (1, 1), but the disc itself is 0.07 degrees away from it.
    probe = {
        "probe_id": 1,
        "lon": 0.6,
        "lat": 0.6,
        "radius_deg": 0.5,
        "start_ts": delta_time_to_datetime(MID_2020),
        "end_ts": delta_time_to_datetime(MID_2020),
    }
    specs = [
        ("grid", 5.0, "none"),
        ("grid", 1.0, "none"),
        ("named", 1.0, "none"),
        ("named", 1.0, "year"),
    ]
    columns = "layout_id", "key_kind", "cell_lon", "cell_lat", "time_grain"
    candidates = [
        dict(zip(columns, (n, kind, size, size, grain)))
        for n, (kind, size, grain) in enumerate(specs)
    ]
    shots = [
        shot(0.5, 0.5),
        shot(0.5, 0.5, MID_2020 + YEAR_SECONDS),
        shot(1.5, 1.5),
        shot(4, 4),
    ]
    ranked = answer(
        layouts.layout_comparison, shots=shots, probes=[probe], layouts=candidates
    )
    costs = [(row[1], row[3], row[6], row[8]) for row in ranked]
    assert costs == [(1, 4, 1, 4), (3, 3, 2, 3), (3, 2, 1, 2), (4, 1, 1, 1)]


def test_computes_canopy_trend_and_revisit_intervals_per_cell(answer):
    # The visits are on 14 July of 2020, 2021 and 2023, and the height increases by 0.1 per year.
    times = [MID_2020 - 79_000 + years * YEAR_SECONDS for years in (0, 1, 3)]
    shots = [
        shot(0.15, 0.25, time, rh95=height)
        for time, height in zip(times, (10_000, 11_000, 13_000))
    ] * 4
    trends = answer(canopy.canopy_trend, shots=[*shots, shot(0.55, 0.25)])
    assert trends == [
        (
            1,
            2,
            12,
            delta_time_to_datetime(times[0]),
            delta_time_to_datetime(times[2]),
            1.133333333,
            0.1,
        )
    ]
    intervals = [(row[0], row[2], *row[5:]) for row in answer(canopy.revisit_intervals)]
    assert intervals == [(1, 3, 547.5, 730), (5, 1, None, None)]


def test_clustering_labels_tall_shots_as_core_border_or_noise(answer):
    points = [(1, 1), (1, 1.001), (1.001, 1), (1.001, 1.001), (1.0029, 1), (1.0048, 1)]
    shots = [
        *(shot(*point) for point in points),
        shot(1, 1),
        shot(1.004, 1, rh95=11_999),
    ]
    assignments = [row[2:] for row in answer(canopy.tall_shot_clusters, shots=shots)]
    assert assignments == [
        *((n, "core", 1, 1) for n in (4, 4, 5, 4)),
        (3, "border", 1, 1),
        (2, "noise", None, None),
    ]
