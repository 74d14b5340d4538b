"""Tests for externally written partition trees: in-place indexing, partition pruning and batch requests."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.plans import export, requests, retrieval
from pulsegrid.region import Region
from pulsegrid.sources import monthly_tree
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.monthly_tree import MonthlyTree
from pulsegrid.sources.tree import TileTree
from tests.hosts import FakeHttpServer
from tests.rows import (
    DAY,
    MID_2020,
    area,
    arrow_table,
    delta_time_to_datetime,
    row_multiset,
    snapshot_files,
    parquet_bytes,
    rectangle,
    shot,
    site,
    table,
)

FILES = {
    "lon=0/lat=0/year=2020/a.parquet": [shot(1, 1, rh95=7), shot(4.9, 1, rh95=-32768)],
    "lon=0/lat=0/year=2021/a.parquet": [shot(1, 1, MID_2020 + 300 * DAY, rh95=10)],
    "lon=5/lat=0/year=2020/a.parquet": [shot(5.1, 1, rh95=100), shot(1, 1, lon=5)],
    "lon=5/lat=0/year=2020/empty.parquet": [],
    "lon=-60/lat=0/year=2020/a.parquet": [shot(-58, 1)],
    "lon=90/lat=0/year=2020/_hidden [1].parquet": [shot(91, 1)],
    "old/lon=90/lat=0/year=2020/deep/a.parquet": [shot(92, 1)],
    "lon=0/lat=0/backup/a.parquet": [shot(1, 1)],
}


@pytest.fixture
def tree(spark, tmp_path):
    for name, rows in FILES.items():
        (tmp_path / "tree" / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table("shots", rows).drop_columns(TileTree.keys),
            tmp_path / "tree" / name,
        )
    # These files are corrupted on purpose.
    partition_dir = tmp_path / "tree/lon=0/lat=0/year=2020"
    valid_bytes = (partition_dir / "a.parquet").read_bytes()
    for name, content in {
        "none": b"",
        "cut": valid_bytes[:-9],
        "zeroed": valid_bytes[:-64] + bytes(64),
    }.items():
        (partition_dir / f"{name}.parquet").write_bytes(content)
    (partition_dir / "a.parquet.tmp").write_bytes(valid_bytes)
    return TileTree(spark, str(tmp_path / "tree"), str(tmp_path / "index"))


def test_tree_is_indexed_once_without_modifying_source_files(spark, tree, tmp_path):
    files_before = snapshot_files(tmp_path / "tree")
    assert row_multiset(tree.files(), "status") == {
        ("ok",): 7,
        ("no_keys",): 1,
        ("unreadable",): 3,
    }
    assert row_multiset(tree.index().where("lon = 5"), "n_points", "xmin", "xmax") == {
        (2, 5, 10): 1,
        (0, 5, 10): 1,
    }
    valid_rows = [
        row for name, rows in FILES.items() if "year=" in name for row in rows
    ]
    assert row_multiset(tree.read()) == row_multiset(table(spark, "shots", valid_rows))
    with mock.patch("pulsegrid.sources.tree.MAX_PATHS_PER_READ", 3):
        assert row_multiset(tree.read()) == row_multiset(
            table(spark, "shots", valid_rows)
        )

    reopened = TileTree(spark, str(tmp_path / "tree"), str(tmp_path / "index"))
    assert reopened.index().count() == 7 and reopened.dataset.latest() == 1
    assert snapshot_files(tmp_path / "tree") == files_before


def test_selections_prune_partitions_by_tile_and_year(spark, tree, tmp_path):
    def get_scanned_partitions(df):
        return {
            file.partition("/tree/")[2].rpartition("/")[0] for file in df.inputFiles()
        }

    areas = parse_valid_areas(
        table(spark, "areas", [area("Polygon", [rectangle(1, 1, 2, 2)], years=[2021])])
    )
    assert get_scanned_partitions(requests.shots_for_areas(tree, areas)) == {
        "lon=0/lat=0/year=2021"
    }
    assert get_scanned_partitions(
        requests.shots_for_sites(tree, table(spark, "sites", [site(11.0, 1.0, 1.0)]))
    ) == {"lon=5/lat=0/year=2020"}
    bbox = Region.box(-59, 0.5, -57, 2)
    assert get_scanned_partitions(
        retrieval.select_polygon(tree, bbox, "2020-02-01")
    ) == {"lon=-60/lat=0/year=2020"}
    assert row_multiset(
        export.export_tiles(tree, bbox, str(tmp_path / "out")), "lon", "n_points"
    ) == {(-60, 1): 1}


def test_each_request_returns_only_shots_in_its_selection(spark, tree, tmp_path):
    areas = [
        area("Polygon", [rectangle(0.5, 0.5, 2, 2)], area_id=1, years=[2020]),
        area("Point", [1, 1], area_id=2),
    ]
    sites = [
        site(5.0, 1.0, 0.2, site_id=1, list_id=1),
        site(40.0, 40.0, -1.0, site_id=2, list_id=1),
        site(None, 0.0),
    ]
    output_dir = str(tmp_path / "served")
    report = requests.serve_requests(
        tree, table(spark, "areas", areas), table(spark, "sites", sites), output_dir
    )
    assert set(row_multiset(report)) == {
        ("area", 1, 1, 2, 1, 7),
        ("site", 1, 3, 5, 2, 100),
        ("site", 2, 0, 0, 0, 0),
        ("list", 1, 1, 2, 1, 100),
    }
    result_df = Dataset(spark, output_dir).read("data")
    assert result_df.count() == 4 and len(result_df.columns) == 2 + 34


MONTHS = {
    "tile=002W_07N/year=2020/month=7": [shot(-1.5, 7.5, rh95=-32768)] * 2,
    "tile=002W_07N/year=2020/month=9": [
        shot(-1.5, 7.5, MID_2020 + 60 * DAY, rh95=None)
    ],
    "tile=002W_07N/year=2021/month=5": [shot(-1.1, 7.1, MID_2020 + 300 * DAY)],
    "tile=001W_07N/year=2020/month=7": [shot(-0.5, 7.5, rh95=5000)],
}


@pytest.fixture
def months(spark, tmp_path):
    for partition_dir, rows in MONTHS.items():
        FakeHttpServer(tmp_path).put(
            f"{partition_dir}/part.parquet", parquet_bytes("shots", rows)
        )
    # These files are not valid Parquet, so any job that reads one will fail.
    for name in (
        "050E_07N/year=2020/month=7/a",
        "001W_07N/year=2020/month=8/a",
        "002W_07N/year=2020/month=7/_SUCCESS",
    ):
        FakeHttpServer(tmp_path).put(f"tile={name}", b"made up")
    return MonthlyTree(spark, str(tmp_path))


def test_monthly_tree_retrieval_matches_dataframe_retrieval(spark, months):
    shots = table(spark, "shots", sum(MONTHS.values(), []))
    bbox = Region.box(-3, 6, -1.2, 7)
    for dates in ((None, None), ("2020-07-31", "2020-08-01")):
        df = retrieval.retrieve(months, bbox, *dates, "delta_time:l2b_quality_flag")
        assert (
            row_multiset(df)
            == row_multiset(
                retrieval.retrieve(shots, bbox, *dates, "delta_time:l2b_quality_flag")
            )
            != {}
        )
    assert retrieval.retrieve(months, Region.box(80, 0, 81, 1)).collect() == []


def test_retrieve_areas_merges_overlapping_partitions_and_prunes_the_rest(
    spark, months, tmp_path
):
    july = {
        "start_ts": delta_time_to_datetime(MID_2020),
        "end_ts": delta_time_to_datetime(MID_2020),
    }
    areas = [
        area("Point", [-1.5, 7.5]),
        area(
            "Point", [-1.5, 7.5], start_ts=delta_time_to_datetime(MID_2020 + 40 * DAY)
        ),
    ]
    areas += [
        area("LineString", [[-1.5, 7.5], [0.5, 7.5]], **july),
        area("Point", [50.5, 7.5], srid=None),
    ]
    files_before = snapshot_files(tmp_path)
    with mock.patch.object(
        monthly_tree, "list_folders", wraps=monthly_tree.list_folders
    ) as list_spy:
        selection, df = retrieval.retrieve_areas(
            months, table(spark, "areas", areas), ["tile", "month", "rh95"]
        )
    assert set(row_multiset(list_spy.call_args.args[0])) == {
        ("tile=002W_07N",),
        ("tile=001W_07N/year=2020/month=7",),
    }
    assert selection == (5, df.schema)
    expected_west_rows = {
        ("002W_07N", 7, -32768 * 1e-4, 2): 2,
        ("002W_07N", 9, None, 2): 1,
        ("002W_07N", 5, 1.5, 2): 1,
    }
    assert row_multiset(df) == expected_west_rows | {("001W_07N", 7, 0.5, 1): 1}
    assert snapshot_files(tmp_path) == files_before
