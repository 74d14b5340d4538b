"""Streaming jobs for shots appended to the point table. Results are independent of arrival order and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.fields import PUBLISHED_FIELDS, REDUCED_COLUMNS
from pulsegrid.functions.grid import TILE_KEYS
from pulsegrid.functions.time import month_label, shot_date, shot_time
from pulsegrid.operators.areas import year_filter_sql
from pulsegrid.operators.polygons import PolygonIndex
from pulsegrid.operators.tracks import (
    OVERPASS_GAP_SECONDS,
    merge_overpasses,
    aggregate_overpass_slots,
)
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.store import IndexedTable, point_statistics
from pulsegrid.sources.tables import scan
from pulsegrid.staging import materialize
from pulsegrid.streaming.runner import start_versioned_sink, start_snapshot_sink

_FEED_SCHEMA = "area_id bigint, " + ", ".join(
    f"{name} {PUBLISHED_FIELDS[name].spark_type}" for name in REDUCED_COLUMNS
)


def maintain_tile_index(
    shots: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``tiles`` table: the row count, time range and bounding box of each tile-year."""
    return start_snapshot_sink(
        shots.groupBy(*TILE_KEYS).agg(*point_statistics()), out_dir, "tiles", every
    )


def start_area_feed(
    shots: DataFrame, areas: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Route each shot to every polygon area that contains it and whose year filter matches its stored year.

    The parsed ``areas`` are indexed once. The join is stateless, and each batch is committed exactly once.
    """
    index = PolygonIndex(areas, ["years"])

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        matched_df = index.join(batch_df, F.expr(year_filter_sql())).select(
            "area_id", *REDUCED_COLUMNS
        )
        Dataset(batch_df.sparkSession, out_dir).save(label, feed=matched_df)

    return start_versioned_sink(
        shots.select(*REDUCED_COLUMNS), out_dir, commit_batch, every
    )


def read_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    dataset = Dataset(spark, out_dir)
    return (
        dataset.read_history("feed") if dataset.exists() else scan(spark, _FEED_SCHEMA)
    )


def summarize_feed(feed: DataFrame) -> DataFrame:
    """Return the shot count and latest shot time per area and acquisition month."""
    by_area_month = feed.groupBy(
        "area_id", F.trunc(shot_date(), "month").alias("month")
    )
    summary_df = by_area_month.agg(
        F.count("*").alias("n_shots"), shot_time(F.max("delta_time")).alias("last_time")
    )
    return summary_df.withColumn(
        "month", month_label(F.year("month"), F.month("month"))
    )


def group_overpasses(
    shots: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each tile's shots into the ``overpass_table``. A late-arriving shot can merge two sessions.

    Each batch is pre-aggregated to a few rows per tile before sorting, so dense tiles do not cause skew. It is
    merged only with existing directories of the same tiles that are within the session gap of its time range.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        overpass_table(batch_df.sparkSession, out_dir).absorb(
            materialize(aggregate_overpass_slots(batch_df)), merge_overpasses, label
        )

    return start_versioned_sink(
        shots.select("lon", "lat", "delta_time", "beamname"),
        out_dir,
        commit_batch,
        every,
    )


def overpass_table(spark: SparkSession, out_dir: str) -> IndexedTable:
    session_span = (
        "unix_seconds(start_time)",
        f"unix_seconds(end_time) + {OVERPASS_GAP_SECONDS}",
    )
    return IndexedTable(spark, out_dir, ["lon", "lat"], ["start_time"], session_span)
