"""Tests for incremental updates using deletion vectors and a checkpointed index log."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsegrid.plans import export, ingest, publish
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.index_log import IndexLog
from pulsegrid.sources.store import PointStore
from tests.rows import (
    row_multiset,
    snapshot_files,
    height_row,
    explain_plan,
    shot,
    table,
)
from tests.stops import SimulatedCrash

INDEXED_COLUMNS = (
    "shotnumber",
    "delta_time",
    "longitude",
    "latitude",
    "rh95",
    "lon",
    "lat",
    "year",
)


def count_rows_written(root, name, version):
    return sum(
        pq.read_metadata(file).num_rows
        for file in root.glob(f"{name}/version={version}/**/*.parquet")
    )


def make_shot_numbers_df(spark, values):
    return table(spark, "shotnumber long", [{"shotnumber": value} for value in values])


def test_updating_one_shot_in_largest_tile_writes_one_row(spark, tmp_path):
    dense_shots = [shot(1 + n / 1000, 1, shotnumber=n, rh95=10) for n in range(2000)]
    store = publish.publish_tiled_store(
        table(spark, "shots", [*dense_shots, shot(50, 1, shotnumber=10**6)]),
        str(tmp_path),
    )
    assert all(
        "lon=0" in file
        for file in store.find(make_shot_numbers_df(spark, [700, 5000])).inputFiles()
    )
    files_before = snapshot_files(tmp_path / "data")

    heights = table(spark, "raw_heights", [height_row(700, rh95=0.5)])
    report = ingest.merge_deliveries(store, heights, table(spark, "raw_canopy", []))
    assert row_multiset(report.where("lon = 0").drop(*store.keys)) == {
        (2000, 1, 1, 0, 2000, 1999 * 10 + 5000): 1
    }
    assert [
        count_rows_written(tmp_path, name, 2) for name in ("data", "deletions", "index")
    ] == [1, 1, 3]
    assert files_before.items() <= snapshot_files(tmp_path / "data").items()

    result_df = (
        store.read()
        .where("shotnumber BETWEEN 699 AND 701")
        .select("shotnumber", "rh95")
    )
    assert row_multiset(result_df) == {(699, 10): 1, (700, 5000): 1, (701, 10): 1}
    assert explain_plan(result_df).count(
        "GreaterThanOrEqual(shotnumber,699)"
    ) == 2 and "SortMergeJoin" not in explain_plan(result_df)
    with pytest.raises(ValueError, match="compact"):
        export.export_paths(spark, str(tmp_path))


def create_legacy_store(spark, tmp_path, rows):
    """Create a legacy-format store whose index has no change log, deletion vectors or height sums."""
    source_store = publish.publish_tiled_store(
        table(spark, "shots", rows).select(*INDEXED_COLUMNS), str(tmp_path / "model")
    )
    store = PointStore(spark, str(tmp_path / "old"))
    with store.dataset.new_version("publish") as version:
        store.dataset.write("data", version, source_store.read(), store.keys)
        store.dataset.write(
            "index",
            version,
            source_store.index().drop("rh95_sum", "n_deleted", "vectors"),
        )
    return store


def test_legacy_store_is_unchanged_by_reads_and_starts_index_log_on_first_delete(
    spark, tmp_path
):
    store = create_legacy_store(
        spark, tmp_path, [shot(n, 1, shotnumber=n, rh95=10) for n in (1, 2, 3, 50)]
    )
    files_before = snapshot_files(tmp_path / "old")
    assert (
        store.read().count() == 4 and snapshot_files(tmp_path / "old") == files_before
    )

    store.delete(F.col("shotnumber") == 3)
    stats_columns = "lon", "n_points", "n_deleted", "rh95_sum", "span_end"
    assert row_multiset(store.index(), *stats_columns) == {
        (0, 2, 1, 20, 3): 1,
        (50, 1, 0, 10, 50): 1,
    }
    store.reindex()
    assert row_multiset(store.index(), *stats_columns) == {
        (0, 2, 1, 20, 2): 1,
        (50, 1, 0, 10, 50): 1,
    }
    assert row_multiset(store.read(), "shotnumber") == {(1,): 1, (2,): 1, (50,): 1}
    assert files_before.items() <= snapshot_files(tmp_path / "old").items()


def test_commit_to_one_of_5000_partitions_writes_two_index_rows(spark, tmp_path):
    key_exprs = (
        "smallint(id % 50) AS lon",
        "smallint(id div 50) AS lat",
        "2020S AS year",
    )
    df = spark.range(5000).selectExpr(
        "id AS shotnumber",
        "id AS delta_time",
        "1D longitude",
        "1D latitude",
        *key_exprs,
    )
    store = PointStore(spark, str(tmp_path))
    store.publish_in_one_pass(df)
    changed_df = df.where("shotnumber = 77")
    store.replace(changed_df, changed_df.union(changed_df))
    assert [count_rows_written(tmp_path, "index", version) for version in (1, 2)] == [
        5000,
        2,
    ]
    reopened = PointStore(spark, str(tmp_path))
    assert row_multiset(reopened.index(), "version", "n_points") == {
        (1, 1): 4999,
        (2, 2): 1,
    }
    assert row_multiset(reopened.scan_partition(lon=28, lat=1)) == row_multiset(
        df.where("shotnumber = 78")
    )


def test_index_log_checkpoints_at_max_chain_length_and_ignores_failed_commit(
    spark, tmp_path
):
    def make_entries(start, stop, state):
        return spark.range(start, stop).withColumn("state", F.lit(state))

    dataset = Dataset(spark, str(tmp_path))
    log = IndexLog(dataset, ["id", "state"], longest_chain=3)
    expected = dict.fromkeys(range(5000), 0)
    with dataset.new_version() as version:
        log.checkpoint(version, make_entries(0, 5000, 0))
    with pytest.raises(SimulatedCrash), dataset.new_version() as version:
        log.change(version, make_entries(7, 8, 99), make_entries(0, 100, 0))
        raise SimulatedCrash

    for state, entry_id in enumerate([7, 7, 5000, 9], 1):
        with dataset.new_version() as version:
            log.change(
                version,
                make_entries(entry_id, entry_id + 1, state),
                log.read().where(F.col("id") == entry_id),
            )
        expected[entry_id] = state
        index_df = IndexLog(Dataset(spark, str(tmp_path)), ["id", "state"]).read()
        assert sorted(map(tuple, index_df.collect())) == sorted(expected.items())
    assert [
        count_rows_written(tmp_path, "index", version) for version in (3, 4, 5, 6)
    ] == [2, 2, 5001, 2]
    assert {file.partition("version=")[2][0] for file in index_df.inputFiles()} == {
        "5",
        "6",
    }
