"""Create and repair a byte-for-byte mirror of remote files on the executors.

Files are split into chunks, one row each, so many tasks can hash and fetch a large file in parallel. Destination
digests are joined to a *manifest* of source digests, and only chunks that differ are fetched. The manifest either
comes from the publisher via ``digest_files``, or is built from digests that previous runs recorded for files whose
tag has not changed since. A chunk with no known digest is fetched once and then compared.

A copy appears at its final path atomically, once it is complete and verified. Nothing else in the mirror is written,
and only this run's staged chunks are deleted. Mirror metadata is stored in the ``_mirror`` directory.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid.operators.tiles import CONFIRMATION_THRESHOLD_POINTS
from pulsegrid.plans.export import ConfirmationRequired
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.filesystem import whole_file
from pulsegrid.sources.remote import REQUESTS_IN_FLIGHT, Remote, map_concurrently
from pulsegrid.staging import (
    materialize_as_parquet,
    materialize_as_parquet_with_metrics,
    spread,
    target_parallelism,
)

CHUNK_BYTES = 32 * 2**20
BYTES_PER_TASK = 2**30

# A run commits its progress after roughly this many bytes, which bounds what is refetched after an interruption.
BYTES_PER_COMMIT = 2**40

MANIFEST_SCHEMA = (
    "object_name string, size_bytes long, start long, stop long, digest binary"
)

_METADATA_DIR = "_mirror"
_FILE_COLUMNS = ["object_name", "size_bytes", "tag", "held_bytes"]
_CHUNK_COLUMNS = ["object_name", "size_bytes", "start", "stop"]
_PROBE_RESULT_SCHEMA = "tag string, held_bytes long, status string, error string"
_REPORT_COLUMNS = [
    "object_name",
    "size_bytes",
    "status",
    "sha256",
    "fetched_bytes",
    "error",
]


def mirror_files(
    listing: DataFrame,
    remote: Remote,
    out_dir: str,
    manifest: DataFrame | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> DataFrame:
    """Mirror each listed file to ``<out_dir>/<object_name>``, and return a per-file report.

    On success, ``status`` is *present* (an identical copy was left untouched), *repaired* (the copy differed) or
    *copied*, and the row has the copy's ``path`` and its ``sha256`` as read back. The failure statuses are *absent*,
    *wrong_size* (mismatch with a non-null ``size_bytes``), *timed_out*, and *failed* with an ``error``. Failures do not
    abort the run or modify an existing copy. Rerunning resumes an interrupted run and retries the failures.

    A ``manifest`` is only useful if it was built with the same ``chunk_bytes``.
    """
    spark = listing.sparkSession
    destination = Remote.of(spark, out_dir, attempts=1)
    metadata = Dataset(spark, f"{out_dir}/{_METADATA_DIR}")
    unique_files = (
        spread(listing, "object_name")
        .groupBy("object_name")
        .agg(F.max("size_bytes").alias("size_bytes"))
    )
    files, metrics = materialize_as_parquet_with_metrics(
        _apply_transfer_step(
            unique_files,
            _Transfer(remote, destination).probe,
            _PROBE_RESULT_SCHEMA,
            REQUESTS_IN_FLIGHT,
        ),
        n_bytes=F.expr("coalesce(sum(IF(status IS NULL, size_bytes, 0)), 0)"),
    )
    known_digests = _load_known_digests(files, metadata, manifest)
    n_batches = max(1, math.ceil(metrics["n_bytes"] / bytes_per_commit))
    n_tasks = _task_count_for_bytes(files, metrics["n_bytes"] / n_batches)

    reports = []
    for batch in range(n_batches):
        with _Transfer(remote, destination) as transfer, metadata.new_version(
            "mirror"
        ) as version:
            batch_files = files.where(
                F.pmod(F.xxhash64("object_name"), n_batches) == batch
            )
            chunks = _fetch_chunks(
                _chunks(batch_files.where("status IS NULL"), chunk_bytes, n_tasks),
                known_digests,
                transfer,
                n_tasks,
            )
            probe_failures = batch_files.where("status IS NOT NULL").select(
                "object_name", "size_bytes", "status", "error"
            )
            metadata.write(
                "report",
                version,
                _assemble_files(chunks, transfer, n_tasks).unionByName(
                    probe_failures, True
                ),
            )
            metadata.write(
                "manifest",
                version,
                chunks.where("fetched").select(*_CHUNK_COLUMNS, "tag", "digest"),
            )
        reports.append(metadata.read("report", version))
    path = F.when(
        F.col("sha256").isNotNull(),
        F.concat(F.lit(f"{destination.base.uri}/"), "object_name"),
    )
    return reduce(DataFrame.union, reports).withColumn("path", path)


def mirror_tiles(
    selection: DataFrame,
    remote: Remote,
    out_dir: str,
    confirmed: bool = False,
    limit: int = CONFIRMATION_THRESHOLD_POINTS,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Mirror the files referenced by the ``dir`` column of the selected tile index rows, without decoding them.

    Above ``limit`` points, nothing is fetched or written unless ``confirmed``.
    """
    size = F.col("size_bytes") if "size_bytes" in selection.columns else F.lit(None)
    files = selection.groupBy(F.regexp_replace("dir", "^/", "").alias("object_name"))
    files = files.agg(
        F.max(size.cast("long")).alias("size_bytes"),
        F.max("n_points").alias("n_points"),
    )
    files, metrics = materialize_as_parquet_with_metrics(
        files, n_files=F.count("*"), n_points=F.sum("n_points")
    )
    if (total := metrics["n_points"] or 0) > limit and not confirmed:
        raise ConfirmationRequired(
            f"The {metrics['n_files']} selected files hold {total:,} points; confirm to copy."
        )
    return mirror_files(files, remote, out_dir, manifest)


def digest_files(
    listing: DataFrame, remote: Remote, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build a manifest of the listed files, with each chunk's ``start``, ``stop`` and SHA-256 ``digest``.

    Publishers run this close to the data and serve the result with the listing. Unreadable files are omitted.
    """

    def hash_chunk(chunk: dict) -> dict:
        return {
            "digest": _sha256_digest(
                remote.read(chunk["object_name"], chunk["start"], chunk["stop"])
            )
        }

    files = listing.select("object_name", "size_bytes")
    chunks = _chunks(
        files,
        chunk_bytes,
        _task_count_for_bytes(files, files.agg(F.sum("size_bytes")).first()[0] or 0),
    )
    return _apply_transfer_step(chunks, hash_chunk, "digest binary").where(
        "digest IS NOT NULL"
    )


def _load_known_digests(
    files: DataFrame, metadata: Dataset, manifest: DataFrame | None
) -> DataFrame:
    if manifest is None and metadata.exists():
        manifest = metadata.read_history("manifest").join(
            files, ["object_name", "size_bytes", "tag"], "left_semi"
        )
    if manifest is None:
        manifest = _chunks(files.limit(0), 1, 1).withColumn(
            "digest", F.lit(None).cast("binary")
        )
    return manifest.groupBy(*_CHUNK_COLUMNS).agg(F.max("digest").alias("digest"))


def _chunks(files: DataFrame, chunk_bytes: int, n_tasks: int) -> DataFrame:
    """Split files into byte ranges, one row per chunk. An empty file yields one empty chunk."""
    starts = files.withColumn(
        "start",
        F.expr(f"explode(sequence(0L, greatest(size_bytes - 1, 0), {chunk_bytes}))"),
    )
    chunks = starts.withColumn(
        "stop", F.expr(f"least(start + {chunk_bytes}, size_bytes)")
    )
    return chunks.repartition(n_tasks, "object_name", "start")


def _fetch_chunks(
    chunks: DataFrame, known_digests: DataFrame, transfer: _Transfer, n_tasks: int
) -> DataFrame:
    """Fetch chunks as needed, and return all with ``held`` (destination digest), source ``digest`` and ``fetched``.

    Destination digests are materialized first, so a retried task can still tell what it has changed.
    """
    compared = materialize_as_parquet(
        _apply_transfer_step(chunks, transfer.digest_copy, "held binary").join(
            known_digests, _CHUNK_COLUMNS, "left"
        )
    )
    to_fetch = compared.where("(held = digest) IS NOT TRUE").repartition(
        n_tasks, "object_name", "start"
    )
    fetched = _apply_transfer_step(
        to_fetch, transfer.fetch, "fetched boolean, loose boolean"
    )
    return materialize_as_parquet(fetched).unionByName(
        compared.where("held = digest"), allowMissingColumns=True
    )


def _assemble_files(chunks: DataFrame, transfer: _Transfer, n_tasks: int) -> DataFrame:
    """Assemble each file in one task, as its whole-file digest requires. The chunk list takes 60 bytes per chunk."""
    files = (
        chunks.repartition(n_tasks, "object_name")
        .groupBy(*_FILE_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "stop", "digest", "loose"))
            ).alias("chunks"),
            F.expr(
                "bool_and((held = digest) IS TRUE) AND held_bytes <=> size_bytes AS unchanged"
            ),
            F.expr("sum(IF(fetched, stop - start, 0)) AS fetched_bytes"),
            F.max("status").alias("status"),
            F.max("error").alias("error"),
        )
    )
    return _apply_transfer_step(files, transfer.finish, "sha256 string").select(
        *_REPORT_COLUMNS
    )


def _task_count_for_bytes(files: DataFrame, n_bytes: float) -> int:
    return max(target_parallelism(files), math.ceil(n_bytes / BYTES_PER_TASK))


def _apply_transfer_step(
    df: DataFrame,
    step: Callable[[dict], dict],
    added_columns_ddl: str,
    concurrency: int = 1,
) -> DataFrame:
    """Merge the result of ``step`` into each row. An ``OSError`` sets the row's ``status`` and ``error`` instead."""
    schema = StructType(
        [*df.schema, *StructType.fromDDL(added_columns_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_row(row: dict) -> dict:
        try:
            return row | step(row)
        except OSError as error:
            return row | {
                "status": "timed_out" if isinstance(error, TimeoutError) else "failed",
                "error": str(error),
            }

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                map_concurrently(process_row, batch.to_pylist(), concurrency),
                arrow_schema,
            )

    return df.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class _Transfer:
    """Idempotent transfer steps that tasks run for each file or chunk."""

    source: Remote
    copies: Remote
    loose_folder: str = field(
        init=False, default_factory=lambda: f"{_METADATA_DIR}/chunks-{uuid.uuid4().hex}"
    )

    def __enter__(self) -> _Transfer:
        fs, root = self.copies.base.open()
        fs.create_dir(f"{root}/{self.loose_folder}")
        return self

    def __exit__(self, *error: object) -> None:
        """Delete the chunk staging directory, which this transfer created and owns."""
        fs, root = self.copies.base.open()
        fs.delete_dir(f"{root}/{self.loose_folder}")

    def probe(self, file: dict) -> dict:
        name = file["object_name"] or ""
        if (
            {"", ".", ".."} & set(name.split("/"))
            or "\0" in name
            or name.partition("/")[0] == _METADATA_DIR
        ):
            raise OSError("The name is not a plain relative path.")
        try:
            size, tag = self.source.state(name)
        except FileNotFoundError:
            return {"status": "absent"}
        if file["size_bytes"] not in (None, size):
            return {"status": "wrong_size", "error": f"The source has {size} bytes."}
        return {"size_bytes": size, "tag": tag, "held_bytes": self._held_bytes(name)}

    def digest_copy(self, chunk: dict) -> dict:
        if chunk["held_bytes"] is None or chunk["held_bytes"] < chunk["stop"]:
            return {}
        return {
            "held": _sha256_digest(
                self.copies.read(chunk["object_name"], chunk["start"], chunk["stop"])
            )
        }

    def fetch(self, chunk: dict) -> dict:
        """Fetch a chunk. Single-chunk files are written directly; other chunks are staged (``loose``) for assembly."""
        name, start = chunk["object_name"], chunk["start"]
        content = self.source.read(name, start, chunk["stop"])
        digest = _sha256_digest(content)
        is_partial = len(content) < chunk["size_bytes"]
        if chunk["digest"] not in (None, digest):
            raise OSError(
                f"The bytes from offset {start} are not those of the manifest."
            )
        if self.source.state(name) != (chunk["size_bytes"], chunk["tag"]):
            raise OSError("The source changed during the transfer.")
        if digest != chunk["held"]:
            self._write(
                self._loose_name(name, start) if is_partial else name, [content]
            )
        return {
            "digest": digest,
            "fetched": True,
            "loose": is_partial and digest != chunk["held"],
        }

    def finish(self, file: dict) -> dict:
        name, chunks = file["object_name"], file["chunks"]
        if file["status"]:
            return {}
        if (
            any(chunk["loose"] for chunk in chunks)
            or self._held_bytes(name) != file["size_bytes"]
        ):
            chunk_paths = (
                self._loose_name(name, chunk["start"]) if chunk["loose"] else name
                for chunk in chunks
            )
            self._write(name, map(self._read_checked, chunk_paths, chunks))
        file_hash = hashlib.sha256()
        for chunk in chunks:
            file_hash.update(self._read_checked(name, chunk))
        status = (
            "present"
            if file["unchanged"]
            else "copied" if file["held_bytes"] is None else "repaired"
        )
        return {"status": status, "sha256": file_hash.hexdigest()}

    def _held_bytes(self, name: str) -> int | None:
        try:
            return self.copies.state(name).size
        except FileNotFoundError:
            return None

    def _loose_name(self, name: str, start: int) -> str:
        return f"{self.loose_folder}/{_sha256_digest(name.encode()).hex()}-{start}"

    def _read_checked(self, name: str, chunk: dict) -> bytes:
        start = 0 if name.startswith(f"{self.loose_folder}/") else chunk["start"]
        content = self.copies.read(name, start, start + chunk["stop"] - chunk["start"])
        if _sha256_digest(content) != chunk["digest"]:
            raise OSError(
                f"The stored bytes from offset {chunk['start']} have changed."
            )
        return content

    def _write(self, name: str, chunks: Iterable[bytes]) -> None:
        fs, root = self.copies.base.open()
        with whole_file(fs, f"{root}/{name}") as stream:
            stream.writelines(chunks)


def _sha256_digest(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()
