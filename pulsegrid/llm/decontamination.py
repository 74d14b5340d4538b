"""Detect test set contamination in training documents: retrieve candidates with BM25, then verify question and answer.

Test items are indexed, and every passage of every document is used as a query. Items are indexed in segments no
longer than the passage overlap, so each segment of a copied item is fully contained in at least one passage.
Executors build the index in size-bounded shards and write them to shared storage. Documents are scanned once
and never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.bm25 import CollectionStats
from pulsegrid.llm.item_shards import (
    SCORE_FIELDS,
    LeakRules,
    Segments,
    Shard,
    split_terms,
)
from pulsegrid.llm.sharing import share
from pulsegrid.llm.text import make_text_udf
from pulsegrid.session import new_scratch_path
from pulsegrid.sources.filesystem import Location
from pulsegrid.staging import materialize_as_parquet_with_metrics

SHARD_BYTES = 4 * 2**20

_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [*((name, pa.float64()) for name in SCORE_FIELDS), ("item_id", pa.int64())]
    )
)
_LEAKS_TYPE = f"array<struct<{', '.join(f'{name}: double' for name in SCORE_FIELDS)}, item_id: long>>"
_SHARD_STATS_SCHEMA = (
    "shard long, n_entries long, n_words long, terms array<long>, spreads array<long>"
)


@dataclass(frozen=True)
class ItemIndex:
    """The storage location and shard ids of a test item index."""

    folder: Location
    shards: tuple[int, ...]

    @cached_property
    def loaded(self) -> list[Shard]:
        """The lazily loaded shards. Workers reuse the broadcast index across tasks, so each loads a shard once."""
        return [Shard.load(self.folder, shard_id) for shard_id in self.shards]


def split_answers(items: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer is the text after the last ``Answer:``, or else the last sentence. A single sentence has no answer.
    """
    text = F.col("text")
    through_marker = F.regexp_extract(text, r"(?is)^(.*\banswer:)\s*\S", 1)
    question = F.coalesce(
        F.nullif(through_marker, F.lit("")),
        F.regexp_extract(text, r"(?s)^(.*[.?!])\s+\S", 1),
    )
    question = F.coalesce(F.nullif(question, F.lit("")), text)
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def index_items(items: DataFrame, shard_bytes: int = SHARD_BYTES) -> ItemIndex:
    """Index test items (``item_id``, ``question``, ``answer``) in shards of about ``shard_bytes`` of text.

    Null questions and answers become empty strings, null ids become -1, and rows are deduplicated. All shards use
    global collection statistics, so scores are independent of the shard count.
    """
    spark = items.sparkSession
    items = (
        items.select(F.col("item_id").cast("long"), "question", "answer")
        .fillna(-1)
        .fillna("")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[
            0
        ]
        or 1
    )
    index_dir = Location.of(spark, new_scratch_path(spark, "item-index"))

    def compute_stats(key: tuple, rows: pa.Table) -> pa.Table:
        segments = Segments(rows)
        if not len(segments.entries):
            return pa.table({})
        stats = CollectionStats.of(segments.entries, segments.hashes)
        return pa.Table.from_pylist(
            [
                {
                    "shard": key[0].as_py(),
                    **vars(stats),
                    "terms": stats.terms.view(np.int64),
                }
            ]
        )

    sharded = items.withColumn(
        "shard",
        F.pmod(F.xxhash64(*items.columns), math.ceil(total_bytes / shard_bytes)),
    )
    metrics = {"n_entries": F.sum("n_entries"), "n_words": F.sum("n_words")}
    shard_stats, totals = materialize_as_parquet_with_metrics(
        sharded.groupBy("shard").applyInArrow(compute_stats, _SHARD_STATS_SCHEMA),
        **metrics,
    )
    # Each term has at most one row per shard, which limits skew from frequent terms.
    doc_freqs = shard_stats.select("shard", F.inline(F.arrays_zip("terms", "spreads")))
    doc_freqs = doc_freqs.withColumn(
        "spreads", F.sum("spreads").over(Window.partitionBy("terms"))
    )

    def build_shard(key: tuple, rows: pa.Table, term_stats: pa.Table) -> pa.Table:
        if len(term_stats):
            terms = term_stats["terms"].to_numpy().view(np.uint64)
            global_stats = CollectionStats(
                **totals,
                terms=np.sort(terms),
                spreads=term_stats["spreads"].to_numpy()[np.argsort(terms)],
            )
            Shard.build(Segments(rows), global_stats).save(index_dir, key[0].as_py())
        return term_stats.select(["shard"])[:1]

    built_shards = (
        sharded.groupBy("shard")
        .cogroup(doc_freqs.groupBy("shard"))
        .applyInArrow(build_shard, "shard long")
        .collect()
    )
    return ItemIndex(index_dir, tuple(sorted(row.shard for row in built_shards)))


def find_leaks(
    docs: DataFrame, index: ItemIndex, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id`` and an array of ``leaks`` for each row of ``docs``, with leaks sorted by descending overlap.

    Each leak holds the text's coverage of the item, question and answer (null for an empty part), the best normalised
    ``bm25`` score and the ``item_id``; ties are broken by these fields in order, descending. Matching ignores case and
    punctuation, and texts are never truncated. Null or empty texts and an empty index produce no leaks. Ids are
    passed through unchanged, and other columns are ignored regardless of name.
    """
    return docs.select("doc_id", _leaks_column(docs, index, rules).alias("leaks"))


def drop_contaminated(
    docs: DataFrame, index: ItemIndex, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, leaving the rest unchanged."""
    return docs.where(F.size(_leaks_column(docs, index, rules)) == 0)


def _leaks_column(docs: DataFrame, index: ItemIndex, rules: LeakRules) -> Column:
    broadcast_index = share(docs.sparkSession, index)

    def search_shards(texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        leaks = [[] for _ in range(len(texts))]
        for shard in broadcast_index.value.loaded:
            for row, leak in shard.leaks(words, rules):
                leaks[row].append(leak)
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    return F.sort_array(make_text_udf(search_shards, _LEAKS_TYPE)("text"), asc=False)
