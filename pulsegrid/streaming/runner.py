"""Helpers for starting streaming queries that resume from their checkpoints.

Deliveries can arrive months late and must not be dropped, so no job uses a watermark. State bounded by the
spatial grid or the calendar is kept in Spark's state store. State that grows with the number of shots is kept in
the target table, where each batch reads only the directories that it overlaps.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsegrid.sources.dataset import Dataset


def read_file_stream(
    spark: SparkSession, schema: str, path: str, max_files: int = 10_000
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, with at most ``max_files`` files per batch."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    # The file source accepts a directory or a glob, but not a single file. A glob of the exact name handles both.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        parent + slash + "{" + re.sub(r"([,*?{}\[\]\\])", r"\\\1", name) + "}"
    )


def start(writer: DataStreamWriter, out_dir: str, every: str | None) -> StreamingQuery:
    """Start a query checkpointed in ``out_dir``. Without an interval such as ``"10 minutes"``, stop when caught up."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_versioned_sink(
    stream_df: DataFrame,
    out_dir: str,
    commit_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``commit_batch`` to write one labelled version per batch, skipping replays of a committed batch."""

    def commit_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"batch-{batch_id}-of-{query_id}"
        committed_labels = (
            name for _, name in Dataset(batch_df.sparkSession, out_dir).history()
        )
        if label != next(
            (name for name in committed_labels if name.endswith(query_id)), None
        ):
            commit_batch(batch_df, label)

    return start(stream_df.writeStream.foreachBatch(commit_once), out_dir, every)


def start_snapshot_sink(
    summary_df: DataFrame, out_dir: str, table_name: str, every: str | None
) -> StreamingQuery:
    """Write a full snapshot of a small streaming aggregate after each batch. A replay writes the same rows again."""

    def save_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        Dataset(batch_df.sparkSession, out_dir).save(
            f"batch-{batch_id}", **{table_name: batch_df}
        )

    return start(
        summary_df.writeStream.outputMode("complete").foreachBatch(save_snapshot),
        out_dir,
        every,
    )
