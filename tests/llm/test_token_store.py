import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from pulsegrid.llm import queries
from pulsegrid.llm.plane_files import PlaneLayout, PlaneReader, PlaneWriter
from pulsegrid.llm.token_store import write_tokens
from pulsegrid.llm.tokenizing import TokenEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, generate_words


def reference_token_ids(tokenizer_path, texts: list[str | None]) -> list[list[int]]:
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def test_fixture_data_round_trips_through_token_store(
    spark, small_dir, given_rows, tokenizer_dir
):
    doc_ids, texts = zip(*sorted(given_rows(small_dir, "documents", "doc_id", "text")))
    token_ids = reference_token_ids(tokenizer_dir / queries.TOKENIZER_FILE, texts)
    digests = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        digests,
    )
    assert row_multiset(queries.token_digests(spark, small_dir)) == row_multiset(
        expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_dir, name):
    rng = Random(12)
    fragments = [
        *" \n\t\r'.,_1é😀 \u0085 　᠎\x1c\x00",
        " ",
        " ",
        "s",
        "ll",
        "The",
        "word",
        "<|",
        "|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS, "a <|endoftext|> b."]
    encoder = TokenEncoder(str(tokenizer_dir / name), end_id=0, remembered_bytes=40_000)
    for batch in (texts[:1000], texts[:1000], texts[1000:], [None], texts[:5]):
        token_ids, counts = encoder.encode(pa.array(batch, pa.string()))
        assert [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(tokenizer_dir / name, batch)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_type", ["<u2", "<u4"])
def test_reader_supports_range_reads_and_detects_corruption(plane_bits, id_type):
    token_ids = np.random.default_rng(13).integers(
        0, np.iinfo(id_type).max, 1003, id_type, endpoint=True
    )
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(
        stream, token_ids.dtype, PlaneLayout(chunk_ids=100, plane_bits=plane_bits)
    )
    writer.add(np.array([4]), np.array([250]), token_ids[:250])
    writer.add(np.array([6, 9]), np.array([3, 750]), token_ids[250:])
    writer.finish()
    content = stream.getvalue().to_pybytes()
    reader = PlaneReader(pa.BufferReader(content))
    assert (reader.doc_ids.tolist(), reader.counts.tolist()) == (
        [4, 6, 9],
        [250, 3, 750],
    )
    for start, stop in [(0, 1003), (99, 101), (100, 200), (1002, 1003)]:
        assert np.array_equal(reader.ids(start, stop), token_ids[start:stop])

    # Deliberately corrupt the file, first by truncating it and then by flipping a bit.
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(content[:-1]))
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(
            pa.BufferReader(content[:15] + bytes([content[15] ^ 1]) + content[16:])
        ).ids(0, 1)


def test_edge_case_and_duplicate_rows_are_ordered_across_files(
    spark, tmp_path, tokenizer_dir
):
    tokenizer_path = str(tokenizer_dir / queries.TOKENIZER_FILE)
    long_text = " ".join(generate_words(Random(14), 50))
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        *[(50, "twice")] * 2,
        (2**62, long_text),
    ]
    store = write_tokens(
        documents(spark, reversed(rows)),
        str(tmp_path / "ids"),
        tokenizer_path,
        file_ids=1,
    )
    stored_rows = store.read().orderBy("start").collect()
    expected = reference_token_ids(tokenizer_path, [text for _, text in rows])
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert (
        store.read(stored_rows[8].start + 1, stored_rows[9].start + 1)
        .orderBy("start")
        .collect()
        == stored_rows[8:10]
    )
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), store.path, tokenizer_path)


def test_token_offsets_are_contiguous_across_files_and_tasks(
    spark, tmp_path, tokenizer_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    docs = session.sql("SELECT id AS doc_id, 'one two' AS text FROM range(300)")
    store = write_tokens(
        docs,
        str(tmp_path / "ids"),
        str(tokenizer_dir / queries.TOKENIZER_FILE),
        file_ids=100,
    )
    assert store.manifest.count() > 4
    assert row_multiset(store.read().select("doc_id", "start")) == row_multiset(
        (i, 3 * i) for i in range(300)
    )


def test_empty_input_produces_empty_store(spark, tokenizer_dir):
    assert (
        queries.stored_token_digests(documents(spark, []), str(tokenizer_dir)).count()
        == 0
    )
