import base64
import gzip
from hashlib import sha1
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pulsegrid.llm import queries
from pulsegrid.llm.warc_reader import read_warc, summarize_captures
from pulsegrid.llm.warc_records import (
    format_record,
    parse_http_payload,
    build_http_response,
    parse_records,
)
from pulsegrid.llm.warc_writer import ArchiveOptions, write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    generate_long_text,
    generate_words,
)

PAGES_SCHEMA = "page_id long, url string, html string"
COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "status",
)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def expected_captures(pages: list[tuple]) -> set[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    original_ids = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    return {
        (page_id, len(payload), base64.b32encode(sha1(payload).digest()).decode())
        + (
            ("response", None, "ok")
            if original_ids[payload] == page_id
            else ("revisit", original_ids[payload], "ok")
        )
        for page_id, payload in payloads
    }


def test_archived_pages_match_input_pages(spark, medium_dir, given_rows):
    pages = given_rows(medium_dir, "pages", "page_id", "url", "html")
    assert row_multiset(queries.archived_pages(spark, medium_dir)) == row_multiset(
        expected_captures(pages)
    )


def test_round_trip_with_cross_file_segments_revisits_and_edge_cases(
    spark, tmp_path, nothing_broadcast
):
    rng = Random(15)
    output_dir = tmp_path / "with space"
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n0\r\n\r\n",
        "é" * 999,
        *["<p>hot</p>" * 90] * 200,
    ]
    htmls += [" ".join(generate_words(rng, size)) for size in range(0, 300, 10)]
    pages = [
        (i, rng.choice([None, "https://example.org/é\r\nWARC-Type: x"]), html)
        for i, html in enumerate(htmls)
    ]
    pages += [pages[6], pages[3], (None, None, "one")]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        {"payload": F.lit(1), "digest": F.lit(2)}
    )
    files = write_warc(
        pages_df,
        str(output_dir),
        ArchiveOptions(file_bytes=2000, segment_bytes=301, chunk_bytes=77),
    )
    first_types = {
        next(parse_records(gzip.open(output_dir / row.file)))[0]["warc-type"]
        for row in files.collect()
    }
    assert "continuation" in first_types

    records = read_warc(spark, str(output_dir))
    assert all(
        row.payload.decode() == (htmls[row.page_id] or "")
        for row in records.dropna(subset="payload").collect()
    )
    assert row_multiset(summarize_captures(records).select(*COLUMNS)) == row_multiset(
        expected_captures(pages)
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_corrupt_records_are_reported_not_dropped(spark, tmp_path):
    # Synthetic records; all but the first three cases are deliberately corrupted.
    def make_segments(
        record_id: str, payload: bytes = bytes(range(256)), extra_length: int = 0
    ) -> list[bytes]:
        block = build_http_response(payload, 100)
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Segment-Origin-ID": record_id,
        }
        last_headers = {
            **continuation_headers,
            "WARC-Segment-Number": 3,
            "WARC-Segment-Total-Length": len(block) + extra_length,
        }
        return [
            format_record(
                {
                    "WARC-Type": "response",
                    "WARC-Record-ID": record_id,
                    "WARC-Segment-Number": 1,
                },
                block[:50],
            ),
            format_record(
                {**continuation_headers, "WARC-Segment-Number": 2}, block[50:250]
            ),
            format_record(last_headers, block[250:]),
        ]

    def make_record(
        record_id: str, block: bytes, record_type: str = "response", **headers: str
    ) -> list[bytes]:
        return [
            format_record(
                {"WARC-Type": record_type, "WARC-Record-ID": record_id, **headers},
                block,
            )
        ]

    wrong_digest = {"WARC-Payload-Digest": "sha1:" + "A" * 32}
    cases = {
        ("reversed", "ok"): make_segments("reversed")[::-1],
        ("twice", "ok"): make_segments("twice") * 2,
        ("huge", "ok"): make_segments("huge", bytes(3_000_000)),
        ("gap", "missing_segments"): make_segments("gap")[::2],
        ("headless", "missing_segments"): make_segments("headless")[1:],
        ("endless", "missing_segments"): make_segments("endless")[:2],
        ("rival", "conflicting_segments"): make_segments("rival")
        + make_segments("rival", bytes(256))[1:2],
        ("length", "wrong_length"): make_segments("length", extra_length=1),
        ("framing", "broken_framing"): make_record(
            "framing", CHUNKED_RESPONSE_HEADERS + b"9\r\nshort"
        ),
        ("digest", "wrong_digest"): make_record(
            "digest", build_http_response(b"", 1), **wrong_digest
        ),
        ("orphan", "missing_original"): make_record(
            "orphan", b"", "revisit", **{"WARC-Refers-To": "gone"}
        ),
    }
    (tmp_path / "plain.warc").write_bytes(
        b"".join(sum(cases.values(), make_record("info", b"a: b", "warcinfo")))
    )
    records = read_warc(spark, str(tmp_path), max_value_bytes=5000)
    assert row_multiset(
        summarize_captures(records).select("record_id", "status")
    ) == row_multiset(cases)
    assert records.where("record_id = 'reversed'").first().payload == bytes(range(256))
    oversized = (
        records.where("record_id = 'huge'")
        .select("payload", "payload_bytes", "payload_digest")
        .first()
    )
    assert oversized == (
        None,
        3_000_000,
        base64.b32encode(sha1(bytes(3_000_000)).digest()).decode(),
    )

    (tmp_path / "cut.warc").write_bytes(make_segments("cut")[0][:-20])
    with pytest.raises(PythonException, match="cut.warc"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("response", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADERS
            + b"4;name=value\r\nWiki\r\nB\r\npedia \r\nin \r\n0\r\nTrailer: x\r\n\r\n",
            b"Wikipedia \r\nin ",
        ),
        (b"HTTP/1.0 200 OK\n\n4\r\nnot chunked", b"4\r\nnot chunked"),
        (CHUNKED_RESPONSE_HEADERS + b"4\r\nWiki\r\n", None),
        (CHUNKED_RESPONSE_HEADERS + b"3\r\nWiki\r\n0\r\n\r\n", None),
        (b"no head", None),
    ],
)
def test_transfer_framing(response, payload):
    assert parse_http_payload(response) == payload


def test_round_trip_with_very_long_page(spark, tmp_path):
    pages = [(1, "https://example.org/", generate_long_text(Random(1)))]
    write_warc(spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path))
    assert row_multiset(
        summarize_captures(read_warc(spark, str(tmp_path))).select(*COLUMNS)
    ) == row_multiset(expected_captures(pages))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write_warc(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none")
        ).count()
        == 0
    )
    assert summarize_captures(read_warc(spark, str(tmp_path / "none"))).count() == 0
