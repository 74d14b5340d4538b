from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm.fingerprints import (
    BASE64_ALPHABET,
    compare_texts,
    fingerprint_texts,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_long_text,
    generate_words,
)
from tests.rows import explain_plan


def mix_hash(value: int) -> int:
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_fingerprint(text: str | None) -> str:
    """Fingerprint text with a bytewise rolling hash, doubling the block size until the signature is short enough."""
    window, hashes = 0, []
    for byte in (text or "").encode() + bytes(6):
        window = window >> 8 | byte << 48
        hashes.append(mix_hash((window + 0x9E3779B97F4A7C15) % 2**64))

    def compute_signature(block_size: int) -> str:
        signature, weighted_sum, length = "", 0, 0
        for position, hash_value in enumerate(hashes, 1):
            length += 1
            weighted_sum += hash_value * length
            if hash_value >> 32 < 2**32 // block_size or position == len(hashes):
                signature = (
                    signature + BASE64_ALPHABET[mix_hash(weighted_sum % 2**64) % 64]
                )
                weighted_sum = 0
                length = 0
        return signature

    size = 3
    while len(hashes) > 1024 * size or len(compute_signature(size)) > 64:
        size *= 2
    return ":".join(
        [
            str(size),
            compute_signature(size),
            compute_signature(2 * size),
            compute_signature(4 * size),
        ]
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def reference_similarity(*fingerprints: str) -> float:
    fields = [fingerprint.split(":") for fingerprint in fingerprints]
    left, right = (
        {int(size) << n: signature for n, signature in enumerate(signatures)}
        for size, *signatures in fields
    )
    pairs = [(left[size], right[size]) for size in sorted(left.keys() & right.keys())]
    if not any(
        a == b or any(a[i : i + 3] in b for i in range(len(a) - 2))
        for a, b in pairs[:1]
    ):
        return 0.0
    return 1 - sum(edit_distance(*pair) for pair in pairs) / sum(
        max(map(len, pair)) for pair in pairs
    )


def test_fingerprints_match_reference_regardless_of_batch_order():
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, "\0" * 500, "a line\n" * 900, generate_long_text(rng)]
    texts += [" ".join(generate_words(rng, int(1.4**power))) for power in range(26)]
    expected = [reference_fingerprint(text) for text in texts]
    assert fingerprint_texts(pa.array(texts)).to_pylist() == expected
    assert (
        fingerprint_texts(pa.array(texts[::-1], pa.large_string())[3:]).to_pylist()
        == expected[::-1][3:]
    )


def test_similarity_matches_reference_without_python_udfs(spark):
    rng = Random(2)
    words = generate_words(rng, 4000)
    texts = [
        " ".join(replace_random_words(rng, words[:n_words], n_words // 100))
        for n_words in (3, 9, 300, 500, 700, 1000, 2000, 4000)
    ]
    fingerprints = fingerprint_texts(
        pa.array([*texts, "", " ".join(generate_words(rng, 700))])
    ).to_pylist()
    pairs_df = spark.createDataFrame(
        [(a, b) for a in fingerprints for b in fingerprints], "a string, b string"
    )
    similarity_df = pairs_df.select("*", fingerprint_similarity("a", "b"))
    assert "Python" not in explain_plan(similarity_df).replace(
        "applySchemaToPythonRDD", ""
    )
    scores = {(a, b): score for a, b, score in similarity_df.collect()}
    assert scores == pytest.approx(
        {pair: reference_similarity(*pair) for pair in scores}
    )
    assert (
        all(scores[fingerprint, fingerprint] == 1 for fingerprint in fingerprints)
        and sum(0 < score < 1 for score in scores.values()) > 10
    )


def test_similarity_is_null_for_invalid_fingerprints(spark):
    pairs_df = spark.createDataFrame(
        [(None, "3:a:b:c"), ("", ""), ("text", "3:a:b:c"), ("0:a", "0:a")], ["a", "b"]
    )
    assert {
        score for score, in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    } == {None}


def test_similarity_decreases_with_edits_regardless_of_position(spark):
    rng = Random(3)
    rows = []
    for n_words in [150, 1000, 20_000] * 8:
        words = generate_words(rng, n_words)
        other_words = generate_words(rng, n_words)
        middle = n_words // 2
        variants = [
            words,
            ["new"] + words,
            words[:middle] + other_words[middle:],
            other_words[:middle] + words[middle:],
            other_words,
        ]
        rows.append([" ".join(variant) for variant in variants])
    variant_cols = ["shifted", "new_end", "new_start", "unrelated"]
    similarity_df = compare_texts(
        spark.createDataFrame(rows, ["text", *variant_cols]), *variant_cols
    )
    for shifted, new_end, new_start, unrelated in similarity_df.select(
        [f"near_{name}" for name in variant_cols]
    ).collect():
        assert (
            shifted > 0.85
            and 0.2 < new_end < 0.75
            and 0.2 < new_start < 0.75
            and unrelated < 0.2
        )


def test_preserves_edge_case_rows_and_matches_identical_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(Random(4))]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs_df = documents(spark, rows).withColumns(
        {"fingerprint": F.lit(1), "copy": F.coalesce("text", F.lit(""))}
    )
    result = compare_texts(docs_df, "copy").drop("text", "copy").collect()
    assert len(result) == len(rows) and {row.near_copy for row in result} == {1.0}
    assert len({row.fingerprint for row in result}) == len(
        {text or "" for _, text in rows}
    )
    assert {row[name] for row in result for name in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }
    assert compare_texts(documents(spark, []), "source").collect() == []
