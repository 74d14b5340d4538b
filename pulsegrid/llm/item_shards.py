"""Benchmark item index shards: tokenized items, a BM25 index over their segments, and candidate verification."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs

from pulsegrid.llm.arrays import (
    Vocabulary,
    ngram_hashes,
    isin_sorted,
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    run_bounds,
)
from pulsegrid.llm.bm25 import BlockMaxIndex, CollectionStats
from pulsegrid.llm.text import Words, byte_view
from pulsegrid.sources.filesystem import Location, whole_file

SEGMENT_WORDS = 32
PASSAGE_WORDS = 96

# Questions and answers shorter than this are not distinctive enough to index on their own.
MIN_PART_WORDS = 8

SCORE_FIELDS = ("overlap", "question_overlap", "answer_overlap", "bm25")

_STRIDE = PASSAGE_WORDS - SEGMENT_WORDS

# Matches characters from scripts written without spaces, and their full-width punctuation.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[！-／：-＠［-｀｛-･]"
_SENTENCE_END = re.compile(rb"[.!?:]\s|\n|\xe3\x80\x82")


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting benchmark items leaked into a document.

    An item is a candidate if a passage scores at least ``bm25_share`` of the self-score of one of its segments.
    It is a leak if shared n-grams of ``gram_words`` words cover at least ``overlap`` of its question, its answer or
    both combined, and at least ``min_words`` words. Shorter items must be fully covered. Items shorter than one
    n-gram must also start and end on sentence boundaries, to avoid chance matches in ordinary prose.
    """

    bm25_share: float = 0.35
    gram_words: int = 4
    overlap: float = 0.5
    min_words: int = MIN_PART_WORDS


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts, ignoring case and punctuation. Scripts without spaces yield one word per character."""
    if byte_view(texts)[0].max(initial=0) >= 0xE0:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    return Words.by_letters(texts)


class Segments:
    """A batch of items split into word segments for indexing.

    Questions and answers are segmented separately so that either can be retrieved on its own. A short item is also
    indexed as a single segment if one of its parts is too short to index separately.
    """

    def __init__(self, items: pa.Table):
        items = items.sort_by(
            [(name, "ascending") for name in ("item_id", "question", "answer")]
        )
        parts = pa.concat_arrays([*items["question"].chunks, *items["answer"].chunks])
        self.item_ids = items["item_id"].to_numpy()
        self.words = words = split_terms(
            parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel())
        )
        sizes = words.counts.reshape(-1, 2)
        long_parts = np.flatnonzero(words.counts >= MIN_PART_WORDS)
        short_items = np.flatnonzero(
            ((0 < sizes) & (sizes < MIN_PART_WORDS)).any(1)
            & (sizes.sum(1) <= SEGMENT_WORDS)
        )
        starts = words.first[np.append(long_parts, 2 * short_items)]
        lengths = np.append(words.counts[long_parts], sizes.sum(1)[short_items])

        n_segments = -(-lengths // SEGMENT_WORDS)
        span_ids = counts_to_group_ids(lengths)
        self.item_of = np.append(long_parts // 2, short_items)[
            counts_to_group_ids(n_segments)
        ]
        self.entries = (
            counts_to_offsets(n_segments)[span_ids]
            + concat_ranges(0, lengths) * n_segments[span_ids] // lengths[span_ids]
        )
        self.hashes = words.hashes[concat_ranges(starts, lengths)]


class Shard:
    """An index shard. In ``words``, item ``i`` starts at ``bounds[2 * i]``, its answer at ``bounds[2 * i + 1]``."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays
        self._index = BlockMaxIndex(
            **{field.name: arrays[field.name] for field in fields(BlockMaxIndex)}
        )
        self._vocabulary = Vocabulary(self._index.terms)

    @classmethod
    def build(cls, segments: Segments, collection_stats: CollectionStats) -> Shard:
        index = BlockMaxIndex.build(segments.entries, segments.hashes, collection_stats)
        item_arrays = {
            "item_ids": segments.item_ids,
            "words": segments.words.hashes,
            "bounds": segments.words.first,
        }
        return cls(item_arrays | {"item_of": segments.item_of} | vars(index))

    @classmethod
    def load(cls, folder: Location, number: int) -> Shard:
        """Load a shard. On a mounted filesystem, arrays are memory-mapped so workers on the same host share them."""
        fs, root = folder.open()
        path = f"{root}/shard-{number}.arrow"
        source = (
            pa.memory_map(path)
            if isinstance(fs, pafs.LocalFileSystem)
            else fs.open_input_file(path)
        )
        batch = pa.ipc.open_file(source).get_batch(0)
        return cls(
            {name: batch[name].flatten().to_numpy() for name in batch.schema.names}
        )

    def save(self, folder: Location, number: int) -> None:
        batch = pa.record_batch(
            {
                name: to_list_array(values, [len(values)])
                for name, values in self._arrays.items()
            }
        )
        fs, root = folder.open()
        with whole_file(fs, f"{root}/shard-{number}.arrow") as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)

    def leaks(self, words: Words, rules: LeakRules) -> Iterator[tuple[int, dict]]:
        rows, items, scores = self._candidates(words, rules)
        for start, count in zip(*run_bounds(rows)):
            row = rows[start]
            doc_ngrams = np.sort(
                ngram_hashes(
                    words.hashes[words.first[row] : words.first[row + 1]],
                    rules.gram_words,
                )
            )
            for item, score in zip(
                items[start : start + count], scores[start : start + count]
            ):
                if overlaps := self._verify(item, words, row, doc_ngrams, rules):
                    yield row, dict(
                        zip(SCORE_FIELDS, (*overlaps, min(score, 1.0))),
                        item_id=self._arrays["item_ids"][item],
                    )

    def _candidates(
        self, words: Words, rules: LeakRules
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text, item) pairs retrieved by BM25, each with its best passage score."""
        positions, terms = self._vocabulary.find(words.hashes)
        n_passages = -(-words.counts // _STRIDE)
        passage_idx, offset = np.divmod(
            positions - words.first[words.text_of[positions]], _STRIDE
        )
        passages = counts_to_offsets(n_passages)[words.text_of[positions]] + passage_idx
        also_in_previous = (passage_idx > 0) & (offset < SEGMENT_WORDS)
        passages, segments, scores = self._index.search(
            np.concatenate([passages, passages[also_in_previous] - 1]),
            np.concatenate([terms, terms[also_in_previous]]),
            rules.bm25_share,
        )
        rows = counts_to_group_ids(n_passages)[passages]
        items = self._arrays["item_of"][segments]
        order = np.lexsort((-scores, items, rows))
        best = order[run_bounds(rows[order], items[order])[0]]
        return rows[best], items[best], scores[best]

    def _verify(
        self,
        item: int,
        words: Words,
        row: int,
        doc_ngrams: np.ndarray,
        rules: LeakRules,
    ) -> list | None:
        """Return the item, question and answer overlap ratios, or None if none meets the leak threshold."""
        start, answer_start, stop = self._arrays["bounds"][2 * item : 2 * item + 3]
        item_words = self._arrays["words"][start:stop]
        if len(item_words) < rules.gram_words:
            covered = np.full(
                len(item_words), _has_standalone_phrase(item_words, words, row)
            )
        else:
            covered = np.convolve(
                isin_sorted(ngram_hashes(item_words, rules.gram_words), doc_ngrams),
                np.ones(rules.gram_words, bool),
            )
        coverage = [
            (np.count_nonzero(part), len(part))
            for part in (covered, *np.split(covered, [answer_start - start]))
        ]
        if all(
            count < max(min(rules.min_words, len(item_words)), rules.overlap * size)
            for count, size in coverage
        ):
            return None
        return [count / size if size else None for count, size in coverage]


def _has_standalone_phrase(phrase: np.ndarray, words: Words, row: int) -> bool:
    """Return whether the text contains ``phrase`` with a sentence or text boundary on both sides."""
    start, stop = words.first[row : row + 2]

    def is_boundary(position: int) -> bool:
        if position in (start, stop):
            return True
        return bool(
            _SENTENCE_END.search(
                words.data[words.ends[position - 1] : words.starts[position]].tobytes()
            )
        )

    matches = np.flatnonzero(
        ngram_hashes(words.hashes[start:stop], len(phrase))
        == ngram_hashes(phrase, len(phrase))
    )
    return any(
        is_boundary(position) and is_boundary(position + len(phrase))
        for position in matches + start
    )
