"""Read WARC files and reassemble segmented records, even when their segments span files.

Each task streams whole files in a single pass, and the records are materialized. Unsegmented records are decoded
during the scan and never shuffled. Segments are counted per origin record, and those of complete records are sorted
and streamed through the decoder and the digest, so record length is unbounded.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulsegrid.llm.text import CHUNK_BYTES, configure_arrow_batch_size
from pulsegrid.llm.warc_records import SegmentStream, parse_records, iter_payload_chunks
from pulsegrid.llm.warc_writer import PAGE_ID_HEADER
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.session import scoped_settings
from pulsegrid.sources.filesystem import Location
from pulsegrid.sources.listing import list_objects
from pulsegrid.staging import materialize_as_parquet, spread

# Maximum payload size returned as a column value. Larger payloads are still fully decoded, measured and verified.
MAX_VALUE_BYTES = 256 * 2**20

_HEADER_BYTES = 512
_TEXT_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "original_id": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_HEADERS = {
    "page_id": PAGE_ID_HEADER.lower(),
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_IDENTITY_COLUMNS = ("record_type", "page_id", "url", "original_id", "stated_digest")
_BODY_SCHEMA = "payload binary, payload_bytes long, digest string"


def read_warc(
    spark: SparkSession, path: str, max_value_bytes: int = MAX_VALUE_BYTES
) -> DataFrame:
    """Read the response and revisit records from the ``.warc`` and ``.warc.gz`` files under a directory.

    Each row has ``record_id``, ``record_type``, ``page_id``, ``url``, ``original_id`` (the target of a revisit),
    ``n_segments``, ``status``, and the ``payload_bytes`` and ``payload_digest`` of the full decoded HTTP payload.
    ``payload`` is null for revisits and for payloads larger than ``max_value_bytes``.

    Corrupt records are kept, with a status of ``broken_framing``, ``wrong_digest`` or one of the error statuses of
    ``reassemble_segments`` instead of ``ok``. An invalid or truncated file fails the job with an error naming it.
    """
    configure_arrow_batch_size(spark)
    location = Location.of(spark, path)
    files = list_objects(spark, location).where(
        F.col("object_name").rlike(r"\.warc(\.gz)?\z")
    )
    with scoped_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        scanned = materialize_as_parquet(
            _scan(spread(files.select("object_name")), location, max_value_bytes)
        )
    unsegmented = scanned.where("segment IS NULL").withColumns(
        {"n_segments": F.lit(1), "status": F.lit("ok")}
    )
    reassembled = reassemble_segments(
        scanned.where("segment IS NOT NULL"), max_value_bytes
    )
    records = unsegmented.select(reassembled.columns).union(reassembled)
    return _with_validation_status(
        records.where("record_type IN ('response', 'revisit') OR record_type IS NULL")
    )


def reassemble_segments(
    segments: DataFrame, max_value_bytes: int = MAX_VALUE_BYTES
) -> DataFrame:
    """Return one row per origin record, with its first segment's headers and the body of its concatenated segments.

    Identical segments are deduplicated. The body is null unless ``status`` is ``ok``. The error statuses are
    ``missing_segments``, ``conflicting_segments`` and ``wrong_length``.
    """

    def decode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for record_id, segment_rows in groupby(rows, itemgetter(0)):
            blocks = (
                next(duplicates)[2]
                for _, duplicates in groupby(segment_rows, itemgetter(1))
            )
            yield {"record_id": record_id} | _parse_body(
                io.BufferedReader(SegmentStream(blocks)), max_value_bytes
            )

    origin_id = F.coalesce("origin_id", "record_id").alias("record_id")
    first_headers = F.when(F.col("segment") == 1, F.struct(*_IDENTITY_COLUMNS)).alias(
        "head"
    )
    fingerprint = F.octet_length("block").alias("size"), F.xxhash64("block").alias(
        "hash"
    )
    distinct_segments = segments.groupBy(
        origin_id, "segment", "total_length", *fingerprint
    ).agg(F.max(first_headers).alias("head"))
    records = distinct_segments.groupBy("record_id").agg(
        F.max("head").alias("head"),
        F.count("*").alias("n_segments"),
        F.count_distinct("segment").alias("n_numbers"),
        F.min("segment").alias("lowest"),
        F.max("segment").alias("highest"),
        F.sum("size").alias("size"),
        F.max("total_length").alias("total_length"),
    )
    status = (
        F.when(
            F.expr("lowest != 1 OR n_numbers != highest OR total_length IS NULL"),
            "missing_segments",
        )
        .when(F.expr("n_segments != n_numbers"), "conflicting_segments")
        .when(F.expr("size != total_length"), "wrong_length")
        .otherwise("ok")
    )
    records = records.select("record_id", "head", "n_segments", status.alias("status"))
    records = SkewAwareLookup.of(
        records, "record_id", "n_segments", may_broadcast=False
    )

    validity_lookup = records.select(
        F.expr("status = 'ok' AND head.record_type = 'response' AS sound")
    )
    valid_segments = (
        validity_lookup.join(
            segments.select(origin_id, "segment", "block"), F.col("segment")
        )
        .where("sound")
        .drop("sound")
    )
    sorted_segments = valid_segments.repartition("record_id").sortWithinPartitions(
        "record_id", "segment"
    )
    bodies = _map_rows(
        sorted_segments, decode_segments, f"record_id string, {_BODY_SCHEMA}"
    )
    return records.table.join(bodies.hint("merge"), "record_id", "left").select(
        "record_id", "head.*", "n_segments", "status", *bodies.columns[1:]
    )


def summarize_captures(records: DataFrame) -> DataFrame:
    """Return one row per distinct record from ``read_warc``, without its payload.

    A revisit gets the payload size of the response it references, and that response's page id as ``refers_to``.
    If that response is missing or its digest does not match, the revisit's status is ``missing_original``.
    """
    captures = materialize_as_parquet(
        records.drop("url", "n_segments", "payload").distinct()
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = captures.where(~is_revisit)
    revisits = captures.where(is_revisit)
    originals = responses.selectExpr(
        "record_id AS original_id",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest AS original_digest",
    )
    originals_lookup = revisits.groupBy("original_id").agg(
        F.count("*").alias("n_revisits")
    )
    originals_lookup = SkewAwareLookup.of(
        originals_lookup.join(originals, "original_id", "left"),
        "original_id",
        "n_revisits",
    )
    resolved = originals_lookup.join(revisits.drop("payload_bytes"), F.col("record_id"))
    status = F.when(
        F.col("payload_digest") == F.col("original_digest"), F.col("status")
    ).otherwise("missing_original")
    resolved = resolved.withColumn("status", status).drop(
        "original_digest", "n_revisits"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("original_id")


def _scan(files: DataFrame, location: Location, max_value_bytes: int) -> DataFrame:
    """Read the records of the listed files. Segments keep their raw ``block``; unsegmented responses are decoded."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for name in chain.from_iterable(
            batch["object_name"].to_pylist() for batch in batches
        ):
            for headers, block in _read_file_records(location, name):
                row = {
                    column: headers.get(header)
                    for column, header in _TEXT_HEADERS.items()
                }
                row |= {
                    column: int(headers[header])
                    for column, header in _NUMBER_HEADERS.items()
                    if header in headers
                }
                if "segment" in row:
                    row["block"] = block
                elif row["record_type"] == "response":
                    row |= _parse_body(io.BytesIO(block), max_value_bytes)
                yield row

    fields = [
        *(f"{name} string" for name in _TEXT_HEADERS),
        *(f"{name} long" for name in _NUMBER_HEADERS),
    ]
    return _map_rows(
        files, scan_partition, ", ".join([*fields, "block binary", _BODY_SCHEMA])
    )


def _map_rows(
    df: DataFrame, make_rows: Callable[[Iterable], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``make_rows`` to each partition and emit its rows in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in make_rows(batches):
            rows.append(row)
            if (
                size := size
                + len(row.get("block") or row.get("payload") or b"")
                + _HEADER_BYTES
            ) >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(batch_rows, schema)


def _read_file_records(
    location: Location, name: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    filesystem, root = location.open()
    try:
        with filesystem.open_input_stream(f"{root}/{name}") as stream:
            yield from parse_records(io.BufferedReader(stream, CHUNK_BYTES))
    except (OSError, ValueError) as error:
        raise ValueError(f"Cannot read {location.uri}/{name}: {error}") from error


def _parse_body(response: BinaryIO, max_value_bytes: int) -> dict:
    """Return a response's payload with its length and digest, or an empty dict if the framing is invalid."""
    digest = hashlib.sha1(usedforsecurity=False)
    chunks = []
    size = 0
    try:
        for chunk in iter_payload_chunks(response):
            digest.update(chunk)
            if (size := size + len(chunk)) <= max_value_bytes:
                chunks.append(chunk)
    except ValueError:
        return {}
    payload = b"".join(chunks) if size <= max_value_bytes else None
    return {
        "payload": payload,
        "payload_bytes": size,
        "digest": base64.b32encode(digest.digest()).decode(),
    }


def _with_validation_status(records: DataFrame) -> DataFrame:
    expected_digest = F.nullif(
        F.upper(F.regexp_extract("stated_digest", r"(?i)^sha1:([A-Z2-7]{32})$", 1)),
        F.lit(""),
    )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(
            (F.col("record_type") == "response") & F.col("digest").isNull(),
            "broken_framing",
        )
        .when(expected_digest != F.col("digest"), "wrong_digest")
        .otherwise("ok")
    )
    digest = F.coalesce("digest", expected_digest).alias("payload_digest")
    return records.select(
        "record_id",
        *_IDENTITY_COLUMNS[:-1],
        "n_segments",
        "payload",
        "payload_bytes",
        digest,
        status.alias("status"),
    )
