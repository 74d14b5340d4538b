"""Write pages as gzipped WARC files, with revisit records for duplicate payloads and segments for large ones."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.text import chunks
from pulsegrid.llm.warc_records import format_record, build_http_response, sha1_base32
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.sources.filesystem import Folder, Location, whole_file
from pulsegrid.staging import prepare_join_side, materialize_as_parquet

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_LEVEL, _GZIP_FRAMING = 6, 31
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class ArchiveOptions:
    """WARC writer options. Blocks over ``segment_bytes`` are split into continuation records, which may span files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated.
    """

    file_bytes: int = 2**30
    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    min_revisit_bytes: int = 0
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_warc(
    pages: DataFrame, path: str, options: ArchiveOptions | None = None
) -> DataFrame:
    """Archive ``html`` as UTF-8 in a new directory. Return each ``file`` with its ``n_records`` and ``n_bytes``.

    Among pages with identical payloads, the one with the largest ``page_id`` is written as the response and the rest
    as revisits. Null html becomes an empty payload, a null url becomes ``about:blank``, and a null id is omitted from
    the headers and sorts lowest. Duplicate rows get the same record id, so readers can deduplicate them. Empty input
    produces no WARC files. Large pages are split into segments, and other columns are ignored regardless of name.
    """
    options = options or ArchiveOptions()
    folder = Folder(pages.sparkSession, path)
    if folder.names(""):
        raise FileExistsError(f"{path} is not empty.")
    location = Location.of(pages.sparkSession, path)
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    captures = captures.withColumn("digest", F.sha1("payload")).withColumn(
        "record_id", _record_id()
    )
    revisits = prepare_join_side(_find_revisits(captures, options.min_revisit_bytes))

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = location.open()
        rows = (
            row
            for batch in batches
            for chunk in chunks(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        records = chain.from_iterable(_serialize_capture(row, options) for row in rows)
        for file_index, first_record in enumerate(records):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            n_records = n_bytes = 0
            with whole_file(filesystem, f"{root}/{name}") as stream:
                for record in chain([first_record], records):
                    n_records += 1
                    n_bytes += stream.write(
                        zlib.compress(record, _GZIP_LEVEL, _GZIP_FRAMING)
                    )
                    if n_bytes >= options.file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "n_records": n_records, "n_bytes": n_bytes}]
            )

    # A retried task writes the same files, whether this join preserves scan order or sorts by record id.
    captures_to_write = captures.drop("digest").join(revisits, "record_id", "left")
    manifest = materialize_as_parquet(
        captures_to_write.mapInArrow(
            write_files, "file string, n_records long, n_bytes long"
        )
    )
    folder.create("_SUCCESS")
    return manifest


def _record_id() -> Column:
    return F.md5(F.to_json(F.struct("page_id", "url", "digest")))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``record_id`` of each capture with a duplicate payload, and the ``original`` record that stores it."""
    digests = captures.where(F.octet_length("payload") >= min_bytes).select(
        "page_id", "record_id", "digest"
    )
    digests = materialize_as_parquet(digests)
    groups = digests.groupBy("digest").agg(
        F.max(F.struct("page_id", "record_id"))["record_id"].alias("original"),
        F.count("*").alias("n_captures"),
    )
    duplicates = SkewAwareLookup.of(
        groups.where("n_captures > 1"), "digest", "n_captures"
    ).join(digests, F.col("record_id"))
    return (
        duplicates.where("record_id != original")
        .select("record_id", "original")
        .distinct()
    )


def _format_urn(hex_id: str, segment: int = 1) -> str:
    origin = uuid.UUID(hex_id, version=3)
    return f"<{(origin if segment == 1 else uuid.uuid5(origin, str(segment))).urn}>"


def _serialize_capture(capture: dict, options: ArchiveOptions) -> Iterator[bytes]:
    record_id = _format_urn(capture["record_id"])
    common_headers = {
        "WARC-Date": f"{options.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(capture["url"], _URI_PUNCTUATION),
    }
    headers = {
        "WARC-Record-ID": record_id,
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(capture['payload'])}",
    }
    if capture["page_id"] is not None:
        headers[PAGE_ID_HEADER] = capture["page_id"]
    if capture["original"]:
        revisit_headers = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_urn(capture["original"]),
        }
        yield format_record({"WARC-Type": "revisit", **headers, **revisit_headers}, b"")
        return

    headers = {
        "WARC-Type": "response",
        **headers,
        "Content-Type": "application/http; msgtype=response",
    }
    block = build_http_response(capture["payload"], options.chunk_bytes)
    size = options.segment_bytes
    if len(block) <= size:
        yield format_record(headers, block)
        return
    for segment, start in enumerate(range(0, len(block), size), 1):
        if segment > 1:
            id_headers = {
                "WARC-Record-ID": _format_urn(capture["record_id"], segment),
                "WARC-Segment-Origin-ID": record_id,
            }
            headers = {"WARC-Type": "continuation", **id_headers, **common_headers}
        length_header = (
            {"WARC-Segment-Total-Length": len(block)}
            if start + size >= len(block)
            else {}
        )
        yield format_record(
            {**headers, "WARC-Segment-Number": segment, **length_header},
            block[start : start + size],
        )
