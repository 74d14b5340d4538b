"""Tests for polygon indexes too large to broadcast in full, including how much data their joins shuffle."""

import pytest

from pulsegrid.operators import cell_join
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.operators.polygons import points_outside_areas
from pulsegrid.sources.schemas import SHOTS
from pulsegrid.staging import BROADCAST_SETTING
from pulsegrid.streaming.runner import read_file_stream
from pulsegrid.streaming.shots import start_area_feed, read_feed
from tests.rows import area, row_multiset, rectangle, ring, shot, table

PLOTS = [(1 + (n + 0.4) / 128, 1 + 0.4 / 512) for n in range(100)]
POINTS_IN_PLOTS = [(x + 0.0001, y + 0.0001) for x, y in PLOTS[:10]]
IN_FOREST = (1.5, 1.9)
IN_TOOTH = (1.5055, 1.3015)
BETWEEN_TEETH = (1.505, 1.3018)
POINTS_OUTSIDE_PLOTS = [(1 + n / 200, 1.5) for n in range(200)]
FOREST, COMB = 100, 101


@pytest.fixture
def shots(spark):
    points = [
        *POINTS_IN_PLOTS,
        IN_FOREST,
        IN_TOOTH,
        BETWEEN_TEETH,
        *POINTS_OUTSIDE_PLOTS,
    ]
    return table(spark, "shots", [shot(*point) for point in points * 2])


@pytest.fixture
def areas(spark):
    """Tiny plots, a large forest and a many-edged comb in one square degree, each kind indexed on a different grid."""
    teeth = [(1.5 + n / 2000, 1.301 + n % 2 / 1000) for n in range(21)]
    outlines = [rectangle(x, y, x + 0.0002, y + 0.0002) for x, y in PLOTS]
    outlines += [rectangle(1.1, 1.8, 1.9, 1.95), ring(*teeth, (1.51, 1.3), (1.5, 1.3))]
    return parse_valid_areas(
        table(
            spark,
            "areas",
            [
                area("Polygon", [outline], area_id=n)
                for n, outline in enumerate(outlines)
            ],
        )
    )


@pytest.fixture
def merges(spark, monkeypatch):
    """Record the point and cell counts of each shuffle join, with only the plots' grid too large to broadcast."""
    counts, original_join = [], cell_join.salted_join

    def join_spy(points, cells, *args):
        counts.append((points.count(), cells.count()))
        return original_join(points, cells, *args)

    monkeypatch.setattr(cell_join, "salted_join", join_spy)
    spark.conf.set(BROADCAST_SETTING, "10000")
    yield counts
    spark.conf.unset(BROADCAST_SETTING)


def test_area_feed_shuffles_only_matching_shots_and_cells(
    spark, tmp_path, shots, areas, merges
):
    input_dir = str(tmp_path / "arrivals")
    feed_dir = str(tmp_path / "feed")
    shots.write.parquet(input_dir)
    start_area_feed(
        read_file_stream(spark, SHOTS, input_dir), areas, feed_dir
    ).awaitTermination()
    expected = [*enumerate(POINTS_IN_PLOTS), (FOREST, IN_FOREST), (COMB, IN_TOOTH)]
    assert row_multiset(
        read_feed(spark, feed_dir), "area_id", "longitude", "latitude"
    ) == {(n, *xy): 2 for n, xy in expected}
    assert merges == [(2 * len(POINTS_IN_PLOTS), len(POINTS_IN_PLOTS))]


def test_points_outside_areas_uses_one_shuffle_join(shots, areas, merges):
    outside_df = points_outside_areas(shots, areas)
    assert outside_df.columns == shots.columns
    assert row_multiset(outside_df, "longitude", "latitude") == dict.fromkeys(
        [BETWEEN_TEETH, *POINTS_OUTSIDE_PLOTS], 2
    )
    assert merges == [(2 * len(POINTS_IN_PLOTS), len(POINTS_IN_PLOTS))]
