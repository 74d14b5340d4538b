"""Remove passages that appear verbatim in an earlier document, using sharded Aho-Corasick automata.

The set of repeated passages grows with the corpus, so it does not fit in one automaton, and sending every document
to every shard would be quadratic. Instead, each window is routed by its *anchor* (minimizer), the minimum hash of
the short word n-grams inside it. Identical windows have the same anchor, and adjacent windows usually do too.

1. Compute the anchors of all documents. An anchor that occurs only once cannot be part of a repeat. The others get
   a *route*, a partition key hashed from their locations and shared by adjacent anchors of a duplicated text. This
   splits the texts into a few long *segments* (``stretches`` in column names) that can only match within their route.
2. Group the windows of the segments by hash. Runs of repeated windows, taken from the first document that contains
   them, are the confirmed passages.
3. In each shard, compile the passage windows into word-level automata and stream the segments through them. Hashes
   only select candidates: every reported occurrence has been matched word by word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import is_false_or_null
from pulsegrid.llm.arrays import (
    bounded_slices,
    ngram_hashes,
    isin_sorted,
    to_list_array,
    mix64,
    counts_to_group_ids,
    concat_ranges,
    run_bounds,
    sliding_reduce,
    to_struct_array,
)
from pulsegrid.llm.text import Words, chunks, map_chunks, make_text_udf
from pulsegrid.operators.lookup import SkewAwareLookup, max_rows_per_key
from pulsegrid.operators.sparse_join import sparse_join
from pulsegrid.staging import prepare_join_side, materialize_as_parquet

DEFAULT_WINDOW = 50

# A route covers about 2**_ROUTE_BITS windows of a duplicated text.
_ROUTE_BITS = 10

# Indexing one window costs about as much as scanning this many windows with the automaton.
_SCANNED_TO_INDEXED_RATIO = 50

_ANCHOR_SCHEMA = "row long, anchor long, start int, stop int"
_SEGMENT_SCHEMA = (
    "doc_id long, row long, route long, start long, n_windows long, text string"
)
_OCCURRENCE_SCHEMA = "doc_id long, row long, start long, stop long, first_doc_id long"


@dataclass(frozen=True)
class RepeatConfig:
    """A repeat is ``window`` consecutive words. Each automaton holds about ``automaton_windows`` windows."""

    window: int = DEFAULT_WINDOW
    automaton_windows: int = 4_000


def locate_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Find every occurrence of a window shared by two documents, as word spans ``[start, stop)`` of ``doc_id``.

    ``first_doc_id`` is the smallest id of a document containing those windows. ``row`` is a hash of the id and text.
    """
    docs = _with_row_hash(docs).where(F.col("doc_id").isNotNull())
    segments = materialize_as_parquet(_route_segments(docs, config.window))
    passages = materialize_as_parquet(_find_repeated_passages(segments, config.window))
    shards = _assign_shards(passages, segments, config)
    return shards.mapInArrow(
        lambda batches: _search_shards(batches, config), _OCCURRENCE_SCHEMA
    )


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``text`` for each row of ``docs``.

    A word is removed if a window covering it also occurs in a document with a smaller id. Windows are matched against
    the original input, and repeats within one document are kept. Remaining words are joined by a single space; a null
    text becomes empty. Rows with the same id are not deduplicated against each other, and rows with a null id only
    have their whitespace normalized. Texts are never truncated, and other columns are ignored regardless of name.
    """
    duplicates = locate_repeats(docs, config).where("first_doc_id < doc_id")
    spans = duplicates.groupBy("doc_id", "row").agg(
        F.collect_set(F.struct("start", "stop")).alias("cuts")
    )
    docs_with_spans = sparse_join(
        _with_row_hash(docs), spans, ["doc_id", "row"], "left"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, "n_words long, n_removed long, text string"
    )
    return docs_with_spans.select(
        "doc_id", remove_spans_udf("text", "cuts").alias("left")
    ).select("doc_id", "left.*")


def _with_row_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row")
    )


def _route_segments(docs: DataFrame, window: int) -> DataFrame:
    def extract_segments(chunk: pa.RecordBatch) -> dict:
        rows = counts_to_group_ids(chunk["stretches"].value_lengths().to_numpy())
        route, start, stop = (
            field.to_numpy().astype(np.int64)
            for field in chunk["stretches"].flatten().flatten()
        )
        return _Windows(chunk["text"], window).pieces(
            chunk, rows, route, start, stop - start
        )

    anchors = materialize_as_parquet(
        map_chunks(docs, lambda chunk: _find_anchor_runs(chunk, window), _ANCHOR_SCHEMA)
    )
    anchor_routes = anchors.groupBy("anchor").agg(
        F.min(F.xxhash64("row", F.shiftright("start", _ROUTE_BITS))).alias("route"),
        F.count("*").alias("n_runs"),
    )
    anchor_routes = SkewAwareLookup.of(
        anchor_routes.where("n_runs > 1"), "anchor", "n_runs", may_broadcast=False
    )
    runs = anchor_routes.join(anchors, F.col("row")).groupBy("row")
    runs = runs.agg(
        F.sort_array(F.collect_set(F.struct("start", "stop", "route"))).alias("runs")
    )
    segment_bounds = runs.select(
        "row", _merge_adjacent_runs(F.col("runs")).alias("stretches")
    )
    return map_chunks(
        sparse_join(docs, segment_bounds, ["row"]), extract_segments, _SEGMENT_SCHEMA
    )


def _find_anchor_runs(chunk: pa.RecordBatch, window: int) -> dict:
    windows = _Windows(chunk["text"], window)
    run_starts, lengths = run_bounds(windows.rows, anchors := windows.anchors())
    start = windows.places[run_starts]
    bounds = {
        "start": start.astype(np.int32),
        "stop": (start + lengths).astype(np.int32),
    }
    return {
        "row": chunk["row"].take(windows.rows[run_starts]),
        "anchor": anchors[run_starts],
        **bounds,
    }


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge sorted runs of windows that are contiguous and share a route."""

    def is_boundary(left: Column, right: Column) -> Column:
        return is_false_or_null(
            (left["stop"] == right["start"]) & (left["route"] == right["route"])
        )

    first_runs = F.filter(runs, lambda run, i: is_boundary(F.get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: is_boundary(run, F.get(runs, i + 1)))
    return F.zip_with(
        first_runs,
        last_runs,
        lambda first, last: F.struct(first["route"], first["start"], last["stop"]),
    )


def _find_repeated_passages(segments: DataFrame, window: int) -> DataFrame:
    def hash_windows(chunk: pa.RecordBatch) -> dict:
        windows = _Windows(chunk["text"], window)
        return {
            name: chunk[name].take(windows.rows) for name in ("doc_id", "route")
        } | {"hash": windows.hashes()}

    def extract_passages(chunk: pa.RecordBatch) -> dict:
        windows = _Windows(chunk["text"], window)
        matches = windows.listed_in(chunk["recurring"])
        starts, lengths = run_bounds(
            matches - np.arange(len(matches)), windows.rows[matches]
        )
        rows = windows.rows[matches[starts]]
        return windows.pieces(
            chunk,
            rows,
            chunk["route"].to_numpy()[rows],
            windows.places[matches[starts]],
            lengths,
        )

    grouped = map_chunks(
        segments, hash_windows, "doc_id long, route long, hash long"
    ).groupBy("route", "hash")
    repeated = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    ).where("doc_id < last")
    first_docs = repeated.groupBy("doc_id", "route").agg(
        F.collect_list("hash").alias("recurring")
    )
    return map_chunks(
        segments.join(first_docs.hint("merge"), ["doc_id", "route"]),
        extract_passages,
        _SEGMENT_SCHEMA,
    )


def _assign_shards(
    passages: DataFrame, segments: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Partition and sort passages and segments by ``shard``, with the passages first in each shard.

    Each route maps to one shard unless it is too large. If it has too many repeated windows for one automaton, they
    are hash-partitioned, and each segment goes to the partitions of its own windows. If it has too many segments for
    one task, the segments are salted and the passages are replicated for every salt value.
    """

    def hash_windows(texts: pa.Array) -> pa.Array:
        windows = _Windows(texts, config.window)
        return to_list_array(
            windows.hashes(), np.bincount(windows.rows, minlength=len(texts))
        )

    def with_shard_key(df: DataFrame, is_segment: bool, salt: Column) -> DataFrame:
        df = df.join(skewed_routes, "route", "left").fillna(1, ["parts", "copies"])
        hashes = make_text_udf(hash_windows, "array<long>")(
            F.when(F.col("parts") > 1, F.col("text"))
        )
        part_ids = F.array_distinct(
            F.transform(hashes, lambda window: F.pmod(window, F.col("parts")))
        )
        df = df.withColumn("part", F.explode_outer(part_ids)).withColumn("copy", salt)
        shard = F.xxhash64("route", "part", "copy").alias("shard")
        return df.select(
            shard,
            F.lit(is_segment).alias("is_stretch"),
            *passages.drop("route").columns,
        )

    max_rows = max_rows_per_key(segments, segments.count())
    part_counts = passages.groupBy("route").agg(
        F.ceil(F.sum("n_windows") / config.automaton_windows).alias("parts")
    )
    salt_counts = segments.groupBy("route").agg(
        F.ceil(F.count("*") / max_rows).alias("copies")
    )
    skewed_routes = prepare_join_side(
        salt_counts.join(part_counts, "route", "left").where("parts > 1 OR copies > 1")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    segment_salt = F.pmod(F.xxhash64("row", "start"), F.col("copies"))
    sharded = with_shard_key(passages, False, all_salts).union(
        with_shard_key(segments, True, segment_salt)
    )
    return sharded.repartition("shard").sortWithinPartitions("shard", "is_stretch")


def _search_shards(
    batches: Iterable[pa.RecordBatch], config: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Search sorted shards, a bounded number of windows at a time. Small shards share an automaton."""
    passages = None
    for batch in batches:
        is_segment, n_windows = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_stretch", "n_windows")
        )
        costs = np.where(
            is_segment, 1 + n_windows // _SCANNED_TO_INDEXED_RATIO, n_windows
        )
        for rows in bounded_slices(costs, config.automaton_windows):
            chunk = batch[rows]
            carryover = (
                []
                if passages is None
                else [passages.filter(pc.equal(passages["shard"], chunk["shard"][0]))]
            )
            passages = pa.concat_batches([*carryover, chunk.filter(~is_segment[rows])])
            segments = chunk.filter(
                pc.and_(
                    chunk["is_stretch"], pc.is_in(chunk["shard"], passages["shard"])
                )
            )
            if len(segments):
                yield _Automaton(passages, config.window).search(segments)


class _Automaton:
    """Aho-Corasick automaton over passage windows. Each distinct word maps to one character to keep the trie small."""

    _STRANGER, _FIRST_CODE = 1, 0x10000

    def __init__(self, passages: pa.RecordBatch, window: int):
        words = Words.by_space(passages["text"])
        encoded = words.strings.dictionary_encode()
        if len(encoded.dictionary) + self._FIRST_CODE > sys.maxunicode:
            raise ValueError(
                "An automaton has more distinct words than characters; lower automaton_windows."
            )
        self._window = window
        self._words = encoded.dictionary
        self._first_docs = passages["doc_id"].to_numpy()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        encoded_text = self._spell(encoded.indices.to_numpy() + self._FIRST_CODE)
        starts = words.gram_starts(window)
        for start, passage_index in zip(
            starts.tolist(), words.text_of[starts].tolist()
        ):
            self._automaton.add_word(
                encoded_text[start : start + window], passage_index
            )
        self._automaton.make_automaton()

    def search(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        """Find all matches in one scan of the concatenated segments, merging matches one word apart into one row."""
        words = Words.by_space(segments["text"])
        codes = pc.add(
            pc.index_in(words.strings, self._words), self._FIRST_CODE
        ).fill_null(self._STRANGER)
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(self._spell(codes.to_numpy()))),
            np.int64,
        )
        ends = matches[::2]
        first_doc = self._first_docs[matches[1::2]]
        within_segment = words.text_of[ends] == words.text_of[ends - self._window + 1]
        ends = ends[within_segment]
        first_doc = first_doc[within_segment]
        run_starts, lengths = run_bounds(
            ends - np.arange(len(ends)), words.text_of[ends], first_doc
        )
        rows = words.text_of[ends[run_starts]]
        start = (
            segments["start"].to_numpy()[rows]
            + ends[run_starts]
            - self._window
            + 1
            - words.first[rows]
        )
        spans = {
            "start": start,
            "stop": start + lengths + self._window - 1,
            "first_doc_id": first_doc[run_starts],
        }
        return pa.record_batch(
            {name: segments[name].take(rows) for name in ("doc_id", "row")} | spans
        )

    @staticmethod
    def _spell(codes: np.ndarray) -> str:
        return codes.astype("<u4").tobytes().decode("utf-32-le")


class _Windows:
    """Sliding word windows over texts. ``rows`` holds each window's text index and ``places`` its word offset."""

    def __init__(self, texts: pa.Array, window: int):
        self._window = window
        self._words = Words.by_space(texts)
        self._starts = self._words.gram_starts(window)
        self.rows = self._words.text_of[self._starts]
        self.places = self._starts - self._words.first[self.rows]

    def hashes(self) -> np.ndarray:
        return ngram_hashes(self._words.hashes, self._window)[self._starts].view(
            np.int64
        )

    def anchors(self) -> np.ndarray:
        ngram_size = max(self._window // 3, 1)
        min_hashes = sliding_reduce(
            ngram_hashes(self._words.hashes, ngram_size),
            self._window - ngram_size + 1,
            np.minimum,
        )
        return min_hashes[self._starts].view(np.int64)

    def listed_in(self, hash_lists: pa.ListArray) -> np.ndarray:
        """Return the indices of windows whose hash appears in the hash list for their text."""

        def to_keys(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return hashes.view(np.uint64) ^ mix64(rows.view(np.uint64))

        keys = to_keys(
            hash_lists.flatten().to_numpy(),
            counts_to_group_ids(hash_lists.value_lengths().to_numpy()),
        )
        return np.flatnonzero(
            isin_sorted(to_keys(self.hashes(), self.rows), np.sort(keys))
        )

    def pieces(
        self,
        chunk: pa.RecordBatch,
        rows: np.ndarray,
        route: np.ndarray,
        start: np.ndarray,
        n_windows: np.ndarray,
    ) -> dict:
        """Extract runs of windows, with their text, from the given rows of the chunk."""
        n_words = np.clip(
            self._words.counts[rows] - start, 0, n_windows + self._window - 1
        )
        text = self._words.joined(
            concat_ranges(self._words.first[rows] + start, n_words), n_words
        )
        keys = {name: chunk[name].take(rows) for name in ("doc_id", "row")}
        return {
            **keys,
            "route": route,
            "start": start,
            "n_windows": n_windows,
            "text": text,
        }


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_spans(texts[rows], cuts[rows]) for rows in chunks(texts)]
    )


def _remove_spans(texts: pa.Array, cuts: pa.ListArray) -> pa.StructArray:
    words = Words.by_space(texts)
    offsets = words.first[
        counts_to_group_ids(cuts.value_lengths().fill_null(0).to_numpy())
    ]
    start_counts, stop_counts = (
        np.bincount(offsets + bounds.to_numpy(), minlength=len(words.starts) + 1)
        for bounds in cuts.flatten().flatten()
    )
    kept_indices = np.flatnonzero(np.cumsum(start_counts - stop_counts)[:-1] == 0)
    n_kept = np.diff(np.searchsorted(kept_indices, words.first))
    return to_struct_array(
        n_words=words.counts,
        n_removed=words.counts - n_kept,
        text=words.joined(kept_indices, n_kept),
    )
