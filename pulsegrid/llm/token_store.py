"""Store a corpus as one stream of token ids in ascending ``doc_id`` order, in compressed plane files.

A single range shuffle sorts the texts. Each task then encodes its partition and writes its own files, using
deterministic names so that a retried task writes to the same paths. The manifest, a Parquet table with one row per
file, is written last, and readers see only the files that it lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import bounded_slices, counts_to_offsets
from pulsegrid.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from pulsegrid.llm.sharing import share
from pulsegrid.llm.text import (
    BATCH_BYTES,
    chunks,
    from_bytes,
    configure_arrow_batch_size,
)
from pulsegrid.llm.tokenizing import TokenEncoder
from pulsegrid.sources.filesystem import Folder, Location, whole_file
from pulsegrid.staging import materialize_as_parquet, spread

MAX_TOKENS_PER_FILE = 2**28
MAX_DOCUMENTS_PER_FILE = 2**21

_TOKENS_PER_BATCH = 2**20
_NULL_ID_SENTINEL = np.iinfo(np.int64).min
_MANIFEST_SCHEMA = (
    "file string, start long, n_tokens long, n_documents long, n_bytes long"
)


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    @property
    def manifest(self) -> DataFrame:
        """One row per ``file``, with its ``start`` offset in the token stream and its sizes."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def read(self, start: int = 0, stop: int = np.iinfo(np.int64).max) -> DataFrame:
        """Read the documents that overlap the token range ``[start, stop)``, or all documents by default.

        Each row has ``doc_id``, its own ``start`` offset, ``n_tokens``, and ``ids`` as little-endian 32-bit integers.
        """
        location = Location.of(self.spark, self.path)

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = location.open()
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                with fs.open_input_file(f"{root}/{row['file']}") as file:
                    yield from _documents(PlaneReader(file), row["start"], start, stop)

        matching_files = self.manifest.where(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        return spread(matching_files).mapInArrow(
            read_files, "doc_id long, start long, n_tokens long, ids binary"
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    layout: PlaneLayout = PlaneLayout(),
    file_ids: int = MAX_TOKENS_PER_FILE,
) -> TokenStore:
    """Tokenize each text without truncation or special tokens, append ``end_id``, and write the ids to a new folder.

    A null or empty text is encoded as just ``end_id``. Every row is written: rows with the same ``doc_id`` are adjacent
    and ordered by text hash, and rows with a null ``doc_id`` come first. Empty input produces an empty store. Other
    columns are ignored regardless of name.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} already holds a token store.")
    location = Location.of(spark, path)
    encoder = share(spark, TokenEncoder(tokenizer_file, end_id))

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = location.open()
        partition_id = TaskContext.get().partitionId()
        start = 0
        chunk_iter = (
            batch[rows]
            for batch in batches
            for rows in chunks(batch["text"], limit=BATCH_BYTES)
        )
        for file_index, first_chunk in enumerate(chunk_iter):
            file_name = f"ids-{partition_id:06d}-{file_index:04d}.planes"
            with whole_file(fs, f"{root}/{file_name}") as stream:
                writer = PlaneWriter(stream, encoder.value.id_type, layout)
                for chunk in chain([first_chunk], chunk_iter):
                    ids, counts = encoder.value.encode(chunk["text"])
                    writer.add(
                        chunk["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy(),
                        counts,
                        ids,
                    )
                    pa.default_memory_pool().release_unused()
                    if (
                        writer.n_ids >= file_ids
                        or writer.n_documents >= MAX_DOCUMENTS_PER_FILE
                    ):
                        break
                writer.finish()
                sizes = {
                    "n_tokens": writer.n_ids,
                    "n_documents": writer.n_documents,
                    "n_bytes": stream.tell(),
                }
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "file": file_name, "start": start, **sizes}]
            )
            start += writer.n_ids

    # The hash lets rows with the same id span partitions, without putting whole texts into the range bounds.
    sort_keys = "doc_id", F.xxhash64("text")
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    file_stats = materialize_as_parquet(
        ordered.mapInArrow(write_files, f"task long, {_MANIFEST_SCHEMA}")
    )
    _with_global_offsets(file_stats).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


def _with_global_offsets(file_stats: DataFrame) -> DataFrame:
    """Add the token count of all preceding tasks to each file's ``start``. There is one total per shuffle partition."""
    task_totals = file_stats.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    offsets = task_totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("base"),
    )
    return (
        file_stats.join(F.broadcast(offsets), "task")
        .withColumn("start", F.expr("start + base"))
        .drop("task", "base")
    )


def _documents(
    reader: PlaneReader, file_offset: int, start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    offsets = counts_to_offsets(reader.counts)
    matching_rows = np.flatnonzero(
        (file_offset + offsets[:-1] < stop) & (file_offset + offsets[1:] > start)
    )
    for batch_slice in bounded_slices(reader.counts[matching_rows], _TOKENS_PER_BATCH):
        rows = matching_rows[batch_slice]
        ids = reader.ids(offsets[rows[0]], offsets[rows[-1] + 1]).astype("<u4")
        doc_ids = reader.doc_ids[rows]
        counts = reader.counts[rows]
        packed = from_bytes(
            ids, ids.itemsize * counts_to_offsets(counts), pa.large_binary()
        ).cast(pa.binary())
        columns = [
            pa.array(doc_ids, mask=doc_ids == _NULL_ID_SENTINEL),
            file_offset + offsets[rows],
            counts,
            packed,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
