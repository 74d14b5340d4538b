"""Streaming jobs for upstream deliveries. Results are independent of arrival order, batch sizes and restarts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.columns import all_of, is_false_or_null, first_failed_check
from pulsegrid.functions.grid import is_valid_position, tile_keys
from pulsegrid.functions.measures import mask_raw_value
from pulsegrid.functions.time import (
    WEEK_SECONDS,
    is_valid_delta_time,
    shot_date,
    shot_time,
)
from pulsegrid.operators.deliveries import (
    DELIVERY_KEY,
    basic_checks,
    current_rows,
    meets_min_sensitivity,
    rejected_shots,
)
from pulsegrid.operators.filters import union_selections
from pulsegrid.sources.store import IndexedTable, PointStore
from pulsegrid.staging import prepare_join_side, materialize_with_metrics
from pulsegrid.streaming.runner import start_versioned_sink, start_snapshot_sink

# Tables keyed by shot are partitioned into buckets of 2**bits consecutive shot numbers. Shot numbers increase over
# time, so a batch touches only its own granules' buckets, regardless of table size. The default is about one orbit.
# The value must not change after a table is created.
BUCKET_BITS = 44

_WEEK_MICROS = WEEK_SECONDS * 10**6
_JOINED_COLUMNS = (
    "shotnumber",
    "revision",
    "heights_received",
    "canopy_received",
    "rh95",
    "cover",
)


def land_deliveries(
    heights: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each valid record to a tiled ``PointStore`` exactly once, and write invalid ones to its ``quarantine``.

    Deduplication reads only the directories whose shot number range overlaps the batch's in the same tile-year.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        store = PointStore(batch_df.sparkSession, store_dir)
        valid_df = (
            batch_df.where(F.col("reason").isNull())
            .drop("reason")
            .dropDuplicates(list(DELIVERY_KEY))
        )
        tiled_df = valid_df.withColumns({"shot_time": shot_time(), **tile_keys()})
        store.append(
            _filter_new_records(tiled_df, store) if store.exists() else tiled_df,
            label,
            quarantine=rejected_shots(batch_df),
        )

    return start_versioned_sink(
        heights.withColumn("reason", first_failed_check(basic_checks())),
        store_dir,
        commit_batch,
        every,
    )


def upsert_shots(
    heights: DataFrame,
    out_dir: str,
    every: str | None = None,
    bucket_bits: int = BUCKET_BITS,
) -> StreamingQuery:
    """Upsert the latest revision of each shot. A batch rewrites only the directories that it overlaps."""

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        shot_table(batch_df.sparkSession, out_dir).absorb(batch_df, current_rows, label)

    return start_versioned_sink(
        heights.withColumn("bucket", _shot_bucket(bucket_bits)),
        out_dir,
        commit_batch,
        every,
    )


def read_latest_shots(spark: SparkSession, out_dir: str) -> DataFrame:
    return shot_table(spark, out_dir).read().drop("bucket")


def join_products(
    heights: DataFrame,
    canopy: DataFrame,
    out_dir: str,
    every: str | None = None,
    bucket_bits: int = BUCKET_BITS,
) -> StreamingQuery:
    """Join height and canopy rows that share a shot and revision and were received at most a week apart.

    An unmatched height row is stored with null canopy columns and replaced when its match arrives.
    Canopy rows are also stored, with null height columns, since a matching height row may arrive later.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        shot_table(batch_df.sparkSession, out_dir).absorb(
            batch_df, _rejoin_products, label
        )

    def select_join_columns(
        product_df: DataFrame, received_alias: str, measure: str
    ) -> DataFrame:
        value_columns = F.col("received_at").alias(received_alias), mask_raw_value(
            measure
        ).alias(measure)
        return product_df.select(
            _shot_bucket(bucket_bits).alias("bucket"),
            "shotnumber",
            "revision",
            *value_columns,
        )

    combined_df = union_selections(
        select_join_columns(heights, "heights_received", "rh95"),
        select_join_columns(canopy, "canopy_received", "cover"),
    )
    return start_versioned_sink(combined_df, out_dir, commit_batch, every)


def read_joined_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the current join result with a plain scan. Unmatched height rows have null canopy columns."""
    return (
        shot_table(spark, out_dir)
        .read()
        .where("heights_received IS NOT NULL")
        .select(*_JOINED_COLUMNS)
    )


def monitor_deliveries(
    heights: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``days`` table: counts of all rows, late rows and quality check failures per acquisition day."""
    is_late = F.unix_micros("received_at") - F.unix_micros(shot_time()) > _WEEK_MICROS
    daily_stats = (
        heights.where(is_valid_delta_time())
        .groupBy(shot_date().alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_late).alias("n_late"),
            F.count_if(is_false_or_null(is_valid_position())).alias("n_unplaced"),
            F.count_if(is_false_or_null(meets_min_sensitivity())).alias(
                "n_low_sensitivity"
            ),
            F.max("received_at").alias("last_received"),
        )
    )
    return start_snapshot_sink(daily_stats, out_dir, "days", every)


def shot_table(spark: SparkSession, out_dir: str) -> IndexedTable:
    """Return the target table of ``upsert_shots`` or ``join_products``."""
    return IndexedTable(spark, out_dir, ["bucket"], ["shotnumber"])


def _shot_bucket(bits: int) -> Column:
    return F.shiftright("shotnumber", bits)


def _filter_new_records(batch_df: DataFrame, store: PointStore) -> DataFrame:
    """Return the records not yet in the store. Stored rows are semi-joined to the batch to avoid shuffling them."""
    batch_df, shot_range = materialize_with_metrics(
        batch_df, first=F.min("shotnumber"), last=F.max("shotnumber")
    )
    existing_df = store.read(store.overlapping(batch_df)).where(
        F.col("shotnumber").between(shot_range["first"], shot_range["last"])
    )
    duplicates = existing_df.join(
        prepare_join_side(batch_df.select(*DELIVERY_KEY)),
        list(DELIVERY_KEY),
        "left_semi",
    )
    return batch_df.join(duplicates, list(DELIVERY_KEY), "left_anti").select(
        *batch_df.columns
    )


def _rejoin_products(rows: DataFrame) -> DataFrame:
    """Split existing and new rows into deduplicated height and canopy records, and recompute the join."""
    join_keys = ["bucket", "shotnumber", "revision"]
    heights = (
        rows.where("heights_received IS NOT NULL")
        .select(*join_keys, "heights_received", "rh95")
        .distinct()
    )
    canopy = (
        rows.where("heights_received IS NULL")
        .select(*join_keys, "canopy_received", "cover")
        .distinct()
    )
    within_week = (
        F.abs(F.unix_micros("heights_received") - F.unix_micros("canopy_received"))
        <= _WEEK_MICROS
    )
    renamed_canopy = canopy.withColumnsRenamed(
        {key: f"canopy_{key}" for key in join_keys}
    )
    joined_df = heights.join(
        renamed_canopy,
        all_of(F.col(key) == F.col(f"canopy_{key}") for key in join_keys) & within_week,
        "left",
    )
    return union_selections(joined_df.select(*rows.columns), canopy)
