"""Write Parquet from tasks with Arrow, for directory layouts and footer metadata that Spark's writer cannot produce."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from pulsegrid.session import scoped_settings
from pulsegrid.sources.dataset import PARTITIONED_WRITE_SETTINGS
from pulsegrid.sources.filesystem import Location, whole_file
from pulsegrid.sources.row_groups import NAN_FREE_KEY
from pulsegrid.staging import run_for_side_effects

ROW_GROUP_ROWS = 250_000


def write_partitions(
    clustered_df: DataFrame,
    partition_dir: Column,
    columns: list[str],
    root_uri: str,
    metadata: Mapping[str, str] | None = None,
) -> None:
    """Write ``columns`` to each row's relative ``partition_dir``, producing one file per directory per task.

    Rows for the same directory must be contiguous within each partition of ``clustered_df``. Each footer lists the
    floating-point columns that contain no NaN, since Parquet statistics do not record this.
    """
    with scoped_settings(clustered_df.sparkSession, PARTITIONED_WRITE_SETTINGS):
        run_for_side_effects(
            write_and_read_back(
                clustered_df, partition_dir, columns, root_uri, [], metadata
            )
        )


def write_and_read_back(
    clustered_df: DataFrame,
    partition_dir: Column,
    columns: list[str],
    root_uri: str,
    read_back_columns: list[str],
    metadata: Mapping[str, str] | None = None,
) -> DataFrame:
    """Lazily write files as in ``write_partitions``, returning ``read_back_columns`` and a ``folder`` column.

    Each task reads the columns back immediately after closing a file, which avoids a listing and a second job.
    """
    schema = to_arrow_schema(clustered_df.select(*columns).schema).with_metadata(
        metadata or {}
    )
    target = Location.of(clustered_df.sparkSession, root_uri)
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = target.open()
        for folder, folder_batches in groupby(
            _split_by_folder(batches, schema), key=itemgetter(0)
        ):
            path, nan_free_columns = (
                f"{root_path}/{folder}/part-{TaskContext.get().partitionId():05d}.parquet",
                float_columns,
            )
            with whole_file(fs, path) as stream, pq.ParquetWriter(
                stream, schema, write_page_index=True
            ) as writer:
                for row_group in _iter_row_groups(
                    folder_batch for _, folder_batch in folder_batches
                ):
                    writer.write_table(row_group)
                    nan_free_columns = [
                        column
                        for column in nan_free_columns
                        if not pc.any(pc.is_nan(row_group[column])).as_py()
                    ]
                writer.add_key_value_metadata(
                    {NAN_FREE_KEY: json.dumps(nan_free_columns)}
                )
            if read_back_columns:
                with pq.ParquetFile(path, filesystem=fs) as file:
                    for batch in file.iter_batches(
                        columns=read_back_columns, use_threads=False
                    ):
                        yield batch.select(read_back_columns).append_column(
                            "folder", pa.repeat(folder, len(batch))
                        )

    output_schema = clustered_df.select(
        *read_back_columns, partition_dir.alias("folder")
    ).schema
    return clustered_df.select(partition_dir.alias("_folder"), *columns).mapInArrow(
        write_files, output_schema
    )


def _split_by_folder(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch.column(0))
        data_batch = pa.record_batch(batch.columns[1:], schema)
        start = 0
        for folder, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield folder, data_batch.slice(start, end - start)
            start = end


def _iter_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= ROW_GROUP_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
