"""Parquet reads with row group and column pruning: fetch the footers first, then only the required column chunks.

Each file is represented by a row with ``dir`` (its path relative to the remote's base URI) and, if known,
``size_bytes``. Its footer is expanded to one row per row group with a *zone map* of per-column min/max values.
Row groups can then be pruned with a filter or join, without collecting file metadata to the driver.
"""

from __future__ import annotations

import io
import json
import math
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid.sources.remote import Remote, map_concurrently
from pulsegrid.staging import (
    materialize_as_parquet_with_metrics,
    spread,
    target_parallelism,
)

# Footer metadata key under which this library's writer lists the floating-point columns that contain no NaN.
NAN_FREE_KEY = "pulsegrid.nan_free"

ROWS_PER_TASK = 4_000_000

_MAGIC = b"PAR1"
_TAIL_BYTES = 8
_ROW_GROUP_COLUMNS = ("dir", "size_bytes", "footer_crc", "row_group", "n_rows")

# Most writers exclude NaN from statistics. These versions sort it above all numbers, so it appears as the maximum.
_NAN_AWARE_WRITER_PATTERN = re.compile(r"parquet-mr version 1\.1[0-6]\.")


class CorruptFileError(ValueError):
    """The data was fetched successfully but is truncated or invalid Parquet."""


class FileChangedError(OSError):
    """A remote file was replaced while a job was reading it."""


class Zone(NamedTuple):
    """Min/max statistics for a column in a row group, with flags for possible nulls and NaNs."""

    low: Any
    high: Any
    has_null: bool = False
    may_hide_nan: bool = False


class RangedParquet:
    """Byte-range reader for a remote Parquet file. Opening it fetches only the footer.

    All ranges must come from the same file version; a size or version tag mismatch raises ``FileChangedError``.
    """

    def __init__(self, remote: Remote, name: str, size: int | None = None):
        self._remote, self._name = remote, name
        self.size = remote.state(name).size if size is None else size
        if self.size < _TAIL_BYTES:
            raise CorruptFileError(f"{name} is too short for a Parquet footer.")
        tail, self._state = remote.read_with_state(
            name, self.size - _TAIL_BYTES, self.size
        )
        footer_start = self.size - _TAIL_BYTES - int.from_bytes(tail[:4], "little")
        if (
            not tail.endswith(_MAGIC)
            or not len(_MAGIC) <= footer_start < self.size - _TAIL_BYTES
        ):
            raise CorruptFileError(f"{name} doesn't end in a Parquet footer.")
        footer = self._fetch((footer_start, self.size - _TAIL_BYTES))
        self.footer_crc = zlib.crc32(footer)
        try:
            self.footer = pq.read_metadata(pa.BufferReader(_MAGIC + footer + tail))
        except (OSError, pa.ArrowInvalid) as error:
            raise CorruptFileError(
                f"The footer of {name} is broken: {error}"
            ) from error
        self._leaves = {
            column.path: index for index, column in enumerate(self.footer.schema)
        }

    @property
    def groups(self) -> range:
        return range(self.footer.num_row_groups)

    def zone(self, row_group: int, column: str) -> Zone | None:
        """Return a column's statistics for a row group, or None if the footer has no valid min/max."""
        if column not in self._leaves:
            return None
        stats = self.footer.row_group(row_group).column(self._leaves[column]).statistics
        if stats is None or not stats.has_min_max or not stats.min <= stats.max:
            return None
        may_hide_nan = isinstance(stats.min, float) and not self._rules_out_nan(column)
        return Zone(stats.min, stats.max, stats.null_count != 0, may_hide_nan)

    def read(
        self, row_group: int, schema: pa.Schema, constants: Mapping | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Read a row group and cast it to ``schema``. Missing columns are null unless supplied in ``constants``."""
        constants = constants or {}
        read_columns = set(schema.names) - constants.keys()
        leaf_paths = [
            path for path in self._leaves if path.partition(".")[0] in read_columns
        ]
        n_rows = self.footer.row_group(row_group).num_rows
        batches = (
            self._decode(row_group, leaf_paths)
            if leaf_paths and n_rows
            else [pa.record_batch({"": pa.nulls(n_rows)})]
        )
        for batch in batches:
            for name in set(schema.names) - set(batch.schema.names):
                fill_value = pa.scalar(constants.get(name), schema.field(name).type)
                batch = batch.append_column(name, pa.repeat(fill_value, len(batch)))
            yield batch.select(schema.names).cast(schema)

    def _decode(
        self, row_group: int, leaf_paths: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch column chunks concurrently and decode them. Adjacent chunks are coalesced into one request."""
        chunks = (
            self.footer.row_group(row_group).column(self._leaves[path])
            for path in leaf_paths
        )
        byte_ranges = _merge_byte_ranges(map(_extent, chunks))
        buffers = {
            start: content
            for (start, _), content in zip(
                byte_ranges, map_concurrently(self._fetch, byte_ranges)
            )
        }
        try:
            sparse_file = _SparseFile(buffers, self.size)
            file = pq.ParquetFile(
                sparse_file,
                metadata=self.footer,
                pre_buffer=False,
                page_checksum_verification=True,
            )
            yield from file.iter_batches(
                row_groups=[row_group], columns=leaf_paths, use_threads=False
            )
        except (OSError, pa.ArrowInvalid) as error:
            raise CorruptFileError(
                f"Row group {row_group} of {self._name} is broken: {error}"
            ) from error

    def _fetch(self, byte_range: tuple[int, int]) -> bytes:
        content, state = self._remote.read_with_state(self._name, *byte_range)
        if any(
            None not in pair and pair[0] != pair[1] for pair in zip(state, self._state)
        ):
            raise FileChangedError(f"{self._name} was replaced during the read.")
        return content

    def _rules_out_nan(self, column: str) -> bool:
        nan_free_columns = json.loads(
            (self.footer.metadata or {}).get(NAN_FREE_KEY.encode(), "[]")
        )
        return column in nan_free_columns or bool(
            _NAN_AWARE_WRITER_PATTERN.match(self.footer.created_by or "")
        )


def build_zone_maps(
    files_df: DataFrame,
    remote: Remote,
    columns: StructType = StructType(),
    strict: bool = True,
) -> DataFrame:
    """Return one row per row group: the input columns, ``row_group``, ``n_rows`` and ``zone_<name>`` for ``columns``.

    A file with no row groups yields one row with a null ``row_group`` and ``n_rows`` of 0. A corrupt file fails the
    job unless ``strict`` is false, in which case it yields one row with both null. Fetch errors always fail the job.
    Later reads use ``footer_crc`` to verify that the row groups have not changed.
    """
    files_df = (
        files_df
        if "size_bytes" in files_df.columns
        else files_df.withColumn("size_bytes", F.lit(None).cast("long"))
    )
    zone_fields = [
        (f"zone_{f.name}", _zone_type(f.type)) for f in to_arrow_schema(columns)
    ]
    row_group_fields = (
        ("row_group", pa.int32()),
        ("n_rows", pa.int64()),
        ("footer_crc", pa.int64()),
    )
    schema = pa.schema(
        [*to_arrow_schema(files_df.schema), *row_group_fields, *zone_fields]
    )
    column_names = columns.names

    def read_row_group_stats(entry: dict) -> list[dict]:
        try:
            file = RangedParquet(remote, entry["dir"], entry["size_bytes"])
        except CorruptFileError:
            if strict:
                raise
            return [entry]
        return [
            entry
            | {"size_bytes": file.size, "footer_crc": file.footer_crc}
            | {
                "row_group": row_group,
                "n_rows": file.footer.row_group(row_group).num_rows,
            }
            | {f"zone_{name}": file.zone(row_group, name) for name in column_names}
            for row_group in file.groups
        ] or [entry | {"n_rows": 0}]

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_groups = chain.from_iterable(
                map_concurrently(read_row_group_stats, batch.to_pylist())
            )
            yield pa.RecordBatch.from_pylist(list(row_groups), schema)

    return spread(files_df, "dir").mapInArrow(read_footers, from_arrow_schema(schema))


class RowGroupScan:
    """A scan over a materialized selection of ``build_zone_maps`` rows. ``n_rows`` is computed from footers only.

    Columns of ``schema`` listed in ``keys`` are filled from the file's metadata row instead of read from the file.
    """

    def __init__(
        self,
        row_groups_df: DataFrame,
        remote: Remote,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        row_groups_df = row_groups_df.where("n_rows > 0").select(
            *dict.fromkeys([*_ROW_GROUP_COLUMNS, *keys])
        )
        self._groups, metrics = materialize_as_parquet_with_metrics(
            row_groups_df, n_rows=F.sum("n_rows")
        )
        self._remote, self._keys = remote, list(keys)
        self.schema = schema
        self.n_rows = metrics["n_rows"] or 0

    def read(self) -> DataFrame:
        """Read the selected rows. Large files are split by row group, and the task count scales with the row count."""
        remote = self._remote
        keys = self._keys
        schema = to_arrow_schema(self.schema)

        def read_row_groups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file, entry in open_row_groups(remote, batches):
                yield from file.read(
                    entry["row_group"], schema, {key: entry[key] for key in keys}
                )

        return repartition_row_groups(self._groups, self.n_rows).mapInArrow(
            read_row_groups, self.schema
        )


def repartition_row_groups(row_groups_df: DataFrame, n_rows: int) -> DataFrame:
    num_partitions = max(
        target_parallelism(row_groups_df), math.ceil(n_rows / ROWS_PER_TASK)
    )
    return row_groups_df.repartition(
        num_partitions, "dir", "row_group"
    ).sortWithinPartitions("dir", "row_group")


def open_row_groups(
    remote: Remote, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[RangedParquet, dict]]:
    """Yield each row group entry with its file, fetching the footer once for consecutive entries of the same file.

    Raises ``FileChangedError`` if the footer changed after pruning, since a stale selection could miss rows.
    """
    name = file = None
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if entry["dir"] != name:
            name = entry["dir"]
            file = RangedParquet(remote, entry["dir"], entry["size_bytes"])
        if file.footer_crc != entry["footer_crc"]:
            raise FileChangedError(
                f"{name} was replaced after its row groups were chosen; run the job again."
            )
        yield file, entry


class _SparseFile(io.RawIOBase):
    """A file-like object backed by prefetched byte ranges, keyed by offset."""

    def __init__(self, buffers: dict[int, bytes], size: int):
        self._pieces = buffers
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def read(self, size: int) -> bytes:
        start = max(offset for offset in self._pieces if offset <= self._position)
        content = self._pieces[start][
            self._position - start : self._position - start + size
        ]
        self._position += len(content)
        return content


def _zone_type(data_type: pa.DataType) -> pa.DataType:
    return pa.struct(zip(Zone._fields, (data_type, data_type, pa.bool_(), pa.bool_())))


def _extent(chunk: pq.ColumnChunkMetaData) -> tuple[int, int]:
    start = min(
        chunk.data_page_offset, chunk.dictionary_page_offset or chunk.data_page_offset
    )
    return start, start + chunk.total_compressed_size


def _merge_byte_ranges(byte_ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(byte_ranges):
        merged.append(
            (merged.pop()[0] if merged and start <= merged[-1][1] else start, stop)
        )
    return merged
