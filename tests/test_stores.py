"""Tests for stores and exports: reruns, crash recovery, incremental updates and file pruning."""

import json
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from pulsegrid.layout import MONTHLY_TILES, YEARLY_TILES, Layout
from pulsegrid.operators import filters
from pulsegrid.plans import export, ingest, publish, retrieval
from pulsegrid.region import Region
from pulsegrid.session import ensure_checkpoint_dir
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.store import PointStore
from pulsegrid.staging import collect_bounded, materialize_as_parquet, temporary_staging
from tests.rows import (
    DAY,
    MID_2020,
    area,
    delta_time_to_datetime,
    row_multiset,
    canopy_row,
    snapshot_files,
    height_row,
    rectangle,
    shot,
    table,
)
from tests.stops import SimulatedCrash, stop_after_writing

DUPLICATE_SHOT = shot(-12, -1, shotnumber=4)
ROWS = [
    shot(1, 1, shotnumber=1),
    shot(7, 1, shotnumber=2),
    shot(7, 2, shotnumber=3),
    DUPLICATE_SHOT,
    DUPLICATE_SHOT,
]
FULL_EXTENT = Region.box(-20, -20, 20, 20)


@pytest.fixture
def shots(spark):
    return table(spark, "shots", ROWS)


def test_store_preserves_rows_and_schema_after_crash_and_rerun(shots, tmp_path):
    store = publish.publish_tiled_store(shots, str(tmp_path))
    before = snapshot_files(tmp_path)
    with pytest.raises(SimulatedCrash), stop_after_writing("index"):
        store.publish(shots.limit(1))
    assert row_multiset(store.read()) == row_multiset(shots)

    store.publish(shots)
    assert (
        row_multiset(store.read()) == row_multiset(shots)
        and store.read().dtypes == shots.dtypes
    )
    assert (tmp_path / "data/version=3/lon=-15/lat=-5/year=2020").is_dir()
    assert before.items() <= snapshot_files(tmp_path).items()
    assert len(store.scan_partition(lon=5, lat=0).inputFiles()) == 1
    assert store.scan_partition(lon=100).collect() == []


def test_corrupt_parquet_page_fails_checksum_on_read(shots, tmp_path):
    store = publish.publish_tiled_store(shots, str(tmp_path))
    (file,) = tmp_path.glob("data/version=1/lon=0/*/*/*")
    chunk = pq.read_metadata(file).row_group(0).column(0)
    content = bytearray(file.read_bytes())
    # Flip one bit to deliberately corrupt the file.
    content[chunk.data_page_offset + chunk.total_compressed_size - 1] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum"):
        store.read().collect()


def test_slower_concurrent_writer_fails_to_commit(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another job"), dataset.new_version(
        "slow"
    ), dataset.new_version("fast"):
        pass
    assert list(dataset.history()) == [(2, "fast")]


def test_latest_version_lookup_does_not_scan_history(spark, tmp_path):
    (tmp_path / "_versions").mkdir()
    for name in (
        *(f"{n}.{state}" for n in range(1, 701) for state in ("started", "committed")),
        "701.started",
    ):
        (tmp_path / "_versions" / name).touch()
    dataset = Dataset(spark, str(tmp_path))
    dataset.folder = mock.Mock(wraps=dataset.folder)
    assert dataset.latest() == 700
    assert len(dataset.folder.method_calls) < 25 and not dataset.folder.names.called


def test_merge_is_incremental_and_idempotent(spark, shots, tmp_path):
    store = publish.publish_tiled_store(shots, str(tmp_path))
    moved_row = height_row(1, longitude=8.0)
    rejected_row = height_row(4, sensitivity=0.5)
    heights = table(
        spark,
        "raw_heights",
        [moved_row, rejected_row, height_row(5, longitude=30.0), height_row(6)],
    )
    canopy = table(spark, "raw_canopy", [canopy_row(1), canopy_row(6, cover=400.0)])
    with pytest.raises(SimulatedCrash), stop_after_writing("data"):
        ingest.merge_deliveries(store, heights, canopy)

    report = ingest.merge_deliveries(store, heights, canopy)
    counts = row_multiset(
        report, "lon", "n_before", "n_removed", "n_updated", "n_inserted", "n_after"
    )
    assert set(counts) == {
        (-15, 2, 0, 0, 0, 2),
        (0, 1, 1, 0, 0, 0),
        (5, 2, 0, 1, 0, 3),
        (30, 0, 0, 0, 1, 1),
    }
    assert set(row_multiset(store.index(), "lon", "version")) == {
        (-15, 1),
        (5, 1),
        (5, 3),
        (30, 3),
    }
    quarantine = store.dataset.read_history("quarantine")
    assert row_multiset(quarantine, "shotnumber", "reason") == {
        (4, "low_sensitivity"): 1,
        (6, "overflow_cover"): 1,
    }

    merged_rows = row_multiset(store.read())
    ingest.merge_deliveries(store, heights, canopy)
    assert row_multiset(store.read()) == merged_rows


def test_geoparquet_files_include_geometry_metadata(shots, tmp_path):
    dataset = publish.publish_geoparquet(shots, str(tmp_path))
    assert row_multiset(dataset.read("data").drop("geometry")) == row_multiset(shots)
    files = list(tmp_path.glob("data/version=1/lon=*/lat=*/year=*/*.parquet"))
    assert len(files) == 3
    for file in files:
        geometry = json.loads(pq.read_metadata(file).metadata[b"geo"])["columns"][
            "geometry"
        ]
        assert (geometry["encoding"], geometry["crs"]["id"]["code"]) == ("WKB", 4326)


def test_subset_export_rerun_replaces_previous_output(spark, shots, tmp_path):
    store = publish.publish_tiled_store(shots, str(tmp_path / "store"))
    out = str(tmp_path / "out")
    for source in (shots, store):
        assert row_multiset(
            export.export_subset(
                source, Region.box(6, 0, 8, 1), out, [2020], "shotnumber"
            )
        ) == {(2,): 1}
    with pytest.raises(ValueError, match="height"):
        export.export_subset(store, FULL_EXTENT, out, columns=["height"])
    assert row_multiset(export.scan_export(spark, out)) == {(2,): 1}
    assert [
        pq.read_table(path.removeprefix("file:")).num_rows
        for path in export.export_paths(spark, out)
    ] == [1]
    assert export.export_subset(store, FULL_EXTENT, out, years=[1999]).collect() == []


def test_tile_export_requires_confirmation_and_resumes_after_crash(
    spark, shots, tmp_path
):
    store = publish.publish_tiled_store(shots, str(tmp_path / "store"))
    out = tmp_path / "out"
    with pytest.raises(export.ConfirmationRequired):
        export.export_tiles(store, FULL_EXTENT, str(out), limit=4)
    assert not out.exists()

    with pytest.raises(SimulatedCrash), stop_after_writing("data", times=2):
        export.export_tiles(store, FULL_EXTENT, str(out), limit=5, points_per_commit=1)
    report = export.export_tiles(store, FULL_EXTENT, str(out), confirmed=True, limit=4)
    assert row_multiset(report, "total_points", "needs_confirmation") == {(5, True): 3}
    assert row_multiset(export.scan_export(spark, str(out))) == row_multiset(shots)
    assert row_multiset(PointStore(spark, str(out)).index(), "version") == {
        (1,): 1,
        (3,): 2,
    }


def test_tile_export_rerun_syncs_store_and_region_changes(spark, shots, tmp_path):
    store = publish.publish_tiled_store(shots, str(tmp_path / "store"))
    out = str(tmp_path / "out")
    export.export_tiles(store, FULL_EXTENT, out)
    updated_df = table(spark, "shots", [{**ROWS[0], "rh95": 9000}])
    store.replace(updated_df.select(*store.keys), updated_df)

    report = export.export_selection(
        store, store.index().where("lon >= 0").select(*store.keys), out
    )
    assert dict(list(row_multiset(report, "lon", "action"))) == {
        -15: "dropped",
        0: "replaced",
        5: "kept",
    }
    paths = export.export_paths(spark, out)
    assert (
        set(paths) == {row.path for row in report.dropna().collect()}
        and "version=1/lon=5" in paths[0]
    )
    exported_rows = [
        row
        for path in paths
        for row in pq.read_table(path.removeprefix("file:")).to_pylist()
    ]
    assert sorted((row["shotnumber"], row["rh95"]) for row in exported_rows) == [
        (1, 9000),
        (2, 15000),
        (3, 15000),
    ]

    before = snapshot_files(out)
    assert (
        export.export_tiles(store, Region.box(1, 1, 6, 2), out).count() == 2
        and snapshot_files(out) == before
    )
    export.export_tiles(store, Region.box(-13, -2, -12, -1), out)
    assert row_multiset(export.scan_export(spark, out), "shotnumber") == {(4,): 2}


def test_area_export_quarantines_invalid_areas(spark, shots, tmp_path):
    store = publish.publish_tiled_store(shots, str(tmp_path / "store"))
    areas = [
        area("Polygon", [rectangle(6, 0, 8, 1.5)], area_id=1),
        area("Point", [1, 1], area_id=2, srid=3857),
    ]
    report = export.export_area_subsets(
        store, table(spark, "areas", areas), str(tmp_path / "out")
    )
    assert row_multiset(report) == {(1, 5, 0, 2020, 1, 2, 2): 1}
    assert row_multiset(
        Dataset(spark, str(tmp_path / "out")).read("rejected"), "area_id", "reason"
    ) == {(2, "bad_crs"): 1}


@pytest.mark.parametrize(
    "layout", [YEARLY_TILES, MONTHLY_TILES, Layout("grid", 0.6, 0.75)]
)
def test_selections_return_same_rows_for_every_partition_layout(
    spark, tmp_path, layout
):
    rows = [
        shot(x * 0.6, y * 0.75, MID_2020 + x * 20 * DAY)
        for x in range(-2, 3)
        for y in range(-1, 2)
    ]
    shots = table(spark, "shots", [*rows, shot(60, 0), shot(200, 0)])
    store = publish.relayout(shots, layout, str(tmp_path))
    assert store.dataset.read("unplaced").count() == 1

    start = delta_time_to_datetime(MID_2020 - 30 * DAY)
    end = delta_time_to_datetime(MID_2020 + 40 * DAY)
    triangle = Region.polygon([(-1.2, 0), (1.2, 0), (0, 0.75)])
    probe = {
        "probe_id": 1,
        "lon": 0.0,
        "lat": 0.0,
        "radius_deg": 1.2,
        "start_ts": start,
        "end_ts": end,
    }
    for select in (
        lambda source: retrieval.select_discs(source, table(spark, "probes", [probe])),
        lambda source: retrieval.select_polygon(source, triangle, start, end),
        lambda source: retrieval.retrieve(source, triangle, start, end),
    ):
        selected_df = select(store)
        assert (
            row_multiset(selected_df, "shotnumber")
            == row_multiset(select(shots), "shotnumber")
            != {}
        )
        assert len(selected_df.inputFiles()) < len(
            list(tmp_path.glob("data/**/*.parquet"))
        )

    cell_range_df = filters.filter_cell_range(store.read(), triangle.envelope, layout)
    pruned_df = retrieval.select_polygon(
        filters.filter_month_range(cell_range_df, start, end, layout),
        triangle,
        start,
        end,
    )
    assert row_multiset(pruned_df, "shotnumber") == row_multiset(
        retrieval.select_polygon(shots, triangle, start, end), "shotnumber"
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_staging_cleans_up_only_its_own_tables(spark):
    outer_df = materialize_as_parquet(spark.range(3))
    with temporary_staging(spark):
        inner_df = materialize_as_parquet(outer_df)
    exists = [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (outer_df, inner_df)
    ]
    assert exists == [True, False]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError):
        collect_bounded(spark.range(4), 3, "rows")
