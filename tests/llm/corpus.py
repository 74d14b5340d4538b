"""Synthetic documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.text import CHUNK_BYTES

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break space",
    "ÄÖÜ 😀 日本語 \x00 end",
    "x" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size rank node root anchor version row found key score leaks copies words host shard taken _key".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate a mix of common stop words (about 30%) and rare random words."""
    rare_words = (
        "".join(rng.choices("bcdfghaeiou", k=rng.randint(3, 9))) for _ in range(n_words)
    )
    return [
        rng.choice("the of and to in a".split()) if rng.random() < 0.3 else word
        for word in rare_words
    ]


def generate_long_text(rng: Random) -> str:
    """Generate text longer than ``CHUNK_BYTES``, the chunk size that tasks process."""
    text = "\n".join(" ".join(generate_words(rng, 200)) + "." for _ in range(1000))
    assert len(text) > CHUNK_BYTES
    return text


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    edit_positions = dict.fromkeys(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.getrandbits(32)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with extra columns to test name collisions."""
    df = spark.createDataFrame(
        [(*row, "web")[:3] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[i:] for i in range(n))))


def word_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return set(word_ngrams(words, min(5, len(words))))


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def near_duplicate_components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    """Cluster near-duplicates by the exact Jaccard similarity of every document pair that shares a shingle."""
    shingles_by_doc = {doc_id: word_shingles(text) for doc_id, text in rows}
    inverted_index, edges = defaultdict(list), []
    for a, shingles in shingles_by_doc.items():
        overlap_counts = Counter(
            b
            for shingle in shingles & inverted_index.keys()
            for b in inverted_index[shingle]
        )
        edges += [
            (a, b)
            for b, n in overlap_counts.items()
            if 100 * n >= 75 * (len(shingles) + len(shingles_by_doc[b]) - n)
        ]
        for shingle in shingles:
            inverted_index[shingle].append(a)
    return least_reachable(shingles_by_doc, edges)


def remove_repeated_spans(
    rows: list[tuple[int | None, str | None]], ngram_size: int
) -> list[tuple]:
    """Remove n-grams that occur under a lower doc ID; return (ID, word count, removed count, remaining text) rows."""
    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram.update(
            dict.fromkeys(word_ngrams(split_words(text), ngram_size), doc_id)
        )
    results = []
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                " ".join(w for i, w in enumerate(words) if i not in removed_positions),
            )
        )
    return results


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
