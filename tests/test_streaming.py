"""Tests that streaming matches batch results with out-of-order rows, duplicates, multiple micro-batches and replays."""

import json
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulsegrid.functions.measures import mask_raw_value
from pulsegrid.operators.areas import parse_valid_areas
from pulsegrid.queries import streams_sql
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.schemas import TABLES
from pulsegrid.sources.store import IndexedTable, PointStore
from pulsegrid.sources.tables import read_table
from pulsegrid.streaming import deliveries, shots
from pulsegrid.streaming.runner import read_file_stream
from tests.awkward import EDGE_CASE_ROWS
from tests.comparison import assert_matches_sql
from tests.rows import (
    DAY,
    MID_2020,
    arrow_table,
    row_multiset,
    canopy_row,
    height_row,
    shot,
)
from tests.stops import stop_after_writing


class StreamingHarness:
    """Run streaming jobs against incrementally populated input directories and a single output directory."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.out = str(base_dir / "out")

    def add(self, name: str, rows: pa.Table | list[dict]) -> None:
        rows = rows if isinstance(rows, pa.Table) else arrow_table(name, rows)
        input_dir = self.folder / f"{name}.parquet"
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            rows,
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            write_statistics=False,
        )

    def catch_up(self, job, *names: str) -> None:
        streams = (
            read_file_stream(
                self.spark, TABLES[name], str(self.folder / f"{name}.parquet"), 1
            )
            for name in names
        )
        job(*streams, self.out).awaitTermination()

    def run_in_steps(self, job, *names: str) -> None:
        """Process two overlapping random batches, deleting the checkpoint commit log in between to force a replay."""
        for step in range(2):
            for seed, name in enumerate(names):
                rows = arrow_table(name, EDGE_CASE_ROWS[name])
                indices = np.random.default_rng(seed).permutation(len(rows))
                batch_size = len(rows) * 2 // 3
                self.add(
                    name,
                    rows.take(indices[-batch_size:] if step else indices[:batch_size]),
                )
            for commit_file in Path(self.out).glob("_checkpoint/commits/*"):
                commit_file.unlink()
            self.catch_up(job, *names)

    def assert_matches(self, result, sql: str) -> None:
        assert_matches_sql(result, sql, str(self.folder))


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_landing_stores_each_record_exactly_once(spark, arrivals):
    arrivals.run_in_steps(deliveries.land_deliveries, "raw_heights")
    store = PointStore(spark, arrivals.out)
    columns = (
        "shotnumber",
        "revision",
        "received_at",
        "shot_time",
        "longitude",
        "latitude",
        *store.keys,
    )
    arrivals.assert_matches(store.read().select(*columns), streams_sql.INGESTED_RECORDS)
    query_id = json.loads(Path(arrivals.out, "_checkpoint/metadata").read_text())["id"]
    assert dict(store.dataset.history()) == {
        1: f"batch-0-of-{query_id}",
        2: f"batch-1-of-{query_id}",
    }
    reasons = row_multiset(store.dataset.read_history("quarantine"), "reason")
    assert set(reasons) == {("unplaced",), ("untimed",), ("low_sensitivity",)}


def test_upsert_ignores_stale_revisions_even_after_crash(spark, arrivals):
    arrivals.add(
        "raw_heights", [height_row(1, 2, rh95=None), height_row(2), height_row(2**40)]
    )
    arrivals.catch_up(deliveries.upsert_shots, "raw_heights")
    arrivals.add(
        "raw_heights", [height_row(1, 1, day=9), height_row(2, day=1, rh95=0.2)]
    )
    with pytest.raises(StreamingQueryException), stop_after_writing("index"):
        arrivals.catch_up(deliveries.upsert_shots, "raw_heights")
    arrivals.catch_up(deliveries.upsert_shots, "raw_heights")
    masked_columns = (
        mask_raw_value(name).alias(name) for name in ("longitude", "latitude", "rh95")
    )
    latest_df = deliveries.read_latest_shots(spark, arrivals.out)
    latest_df = latest_df.select(
        "shotnumber", "granule_id", "revision", "received_at", *masked_columns
    )
    arrivals.assert_matches(latest_df, streams_sql.LATEST_SHOT_REVISIONS)


def test_products_join_regardless_of_arrival_order(spark, arrivals):
    arrivals.run_in_steps(deliveries.join_products, "raw_heights", "raw_canopy")
    arrivals.add("raw_heights", [height_row(70)])
    arrivals.add("raw_canopy", [canopy_row(51, day=7)])
    arrivals.catch_up(deliveries.join_products, "raw_heights", "raw_canopy")
    arrivals.assert_matches(
        deliveries.read_joined_products(spark, arrivals.out),
        streams_sql.JOINED_PRODUCTS,
    )


def test_daily_quality_counts_every_row_once(spark, arrivals):
    arrivals.run_in_steps(deliveries.monitor_deliveries, "raw_heights")
    arrivals.assert_matches(
        Dataset(spark, arrivals.out).read("days"), streams_sql.DAILY_QUALITY
    )


def test_tile_index_counts_every_row_once(spark, arrivals):
    arrivals.run_in_steps(shots.maintain_tile_index, "shots")
    arrivals.assert_matches(
        Dataset(spark, arrivals.out).read("tiles"), streams_sql.TILE_STATISTICS
    )


def test_feed_delivers_every_row_once(spark, arrivals):
    arrivals.add("areas", EDGE_CASE_ROWS["areas"])
    areas = parse_valid_areas(read_table(spark, str(arrivals.folder), "areas"))
    arrivals.run_in_steps(
        lambda stream, out: shots.start_area_feed(stream, areas, out), "shots"
    )
    arrivals.assert_matches(
        shots.summarize_feed(shots.read_feed(spark, arrivals.out)),
        streams_sql.FEED_SUMMARY,
    )


def test_late_arriving_shot_merges_two_overpasses(spark, arrivals):
    def count_tile_overpasses():
        return (
            shots.overpass_table(spark, arrivals.out).read().where("lon = 60").count()
        )

    arrivals.run_in_steps(shots.group_overpasses, "shots")
    initial_count = count_tile_overpasses()
    arrivals.add("shots", [shot(60, 60, 94_694_400 + 300)])
    arrivals.catch_up(shots.group_overpasses, "shots")
    assert count_tile_overpasses() == initial_count - 1
    arrivals.assert_matches(
        shots.overpass_table(spark, arrivals.out).read(), streams_sql.OVERPASSES
    )


def granule_shot_numbers(granule_index: int) -> list[int]:
    return [(granule_index << deliveries.BUCKET_BITS) + n for n in range(100)]


@pytest.mark.parametrize(
    ("job", "history", "late"),
    [
        (
            deliveries.land_deliveries,
            {
                "raw_heights": [
                    height_row(n)
                    for granule in range(10)
                    for n in granule_shot_numbers(granule)
                ]
            },
            {"raw_heights": [height_row(granule_shot_numbers(10)[0])]},
        ),
        (
            deliveries.upsert_shots,
            {
                "raw_heights": [
                    height_row(n)
                    for granule in range(10)
                    for n in granule_shot_numbers(granule)
                ]
            },
            {"raw_heights": [height_row(granule_shot_numbers(3)[5], revision=2)]},
        ),
        (
            deliveries.join_products,
            {
                "raw_heights": [
                    height_row(n)
                    for granule in range(10)
                    for n in granule_shot_numbers(granule)
                ],
                "raw_canopy": [],
            },
            {"raw_canopy": [canopy_row(granule_shot_numbers(3)[5])]},
        ),
        (
            shots.group_overpasses,
            {
                "shots": [
                    shot(5 * tile, 1, MID_2020 + n * DAY)
                    for tile in range(10)
                    for n in range(100)
                ]
            },
            {"shots": [shot(1, 1, MID_2020 + 60), shot(6, 1, MID_2020 + 200 * DAY)]},
        ),
    ],
    ids=["landing", "upsert", "product join", "overpasses"],
)
def test_small_batch_has_bounded_read_and_write_amplification(
    spark, arrivals, job, history, late
):
    original_read, rows_read = IndexedTable.read, []

    def read_spy(table, entries=None):
        df = original_read(table, entries)
        rows_read.append(df.count())
        return df

    for batch in (history, late):
        for name, rows in batch.items():
            arrivals.add(name, rows)
        with mock.patch.object(IndexedTable, "read", read_spy):
            arrivals.catch_up(job, *history)
    initial_count, rows_written = (
        Dataset(spark, arrivals.out).read("data", version).count() for version in (1, 2)
    )
    assert initial_count == 1000 and sum(rows_read) <= 100 and 1 <= rows_written <= 101
