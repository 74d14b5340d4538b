"""A BM25 inverted index that retrieves all entries above a threshold using block-max WAND (Ding and Suel, 2011).

Scores are normalised by each entry's self-score, so one threshold works for entries of any length. Entry ids are
grouped into blocks of 16. For each block a term occurs in, its posting list stores the maximum impact, a 16-bit
mask of the matching entries, and their impacts. Search is vectorised across queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pulsegrid.llm.arrays import (
    bounded_slices,
    distinct,
    counts_to_offsets,
    concat_ranges,
    run_bounds,
)

K1, B = 1.2, 0.75
BLOCK_SIZE = 16

# Terms found in more than this fraction of entries are stop words, except in entries with too few rarer terms.
STOP_WORD_SHARE = 0.05
STOP_WORD_MIN_ENTRIES = 8
MIN_TERMS_PER_ENTRY = 8

_BLOCKS_PER_BATCH = 2**18
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CollectionStats:
    """Collection statistics: entry and word counts, sorted terms, and their document frequencies (``spreads``)."""

    n_entries: int
    n_words: int
    terms: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, words: np.ndarray) -> CollectionStats:
        terms, term_ids = np.unique(words, return_inverse=True)
        doc_freqs = np.bincount(distinct(entries * len(terms) + term_ids) % len(terms))
        return cls(int(entries.max()) + 1, len(words), terms, doc_freqs)


@dataclass(frozen=True)
class BlockMaxIndex:
    """Block-max inverted index. The posting blocks of term ``t`` are ``first_block[t]:first_block[t + 1]``."""

    terms: np.ndarray
    term_max: np.ndarray
    first_block: np.ndarray
    block_number: np.ndarray
    block_max: np.ndarray
    block_mask: np.ndarray
    first_impact: np.ndarray
    impacts: np.ndarray

    @classmethod
    def build(
        cls,
        entries: np.ndarray,
        words: np.ndarray,
        stats: CollectionStats | None = None,
    ) -> BlockMaxIndex:
        """Build an index from non-empty parallel arrays holding the entry id and hash of each word occurrence.

        When indexing a shard, pass the full collection's ``stats`` to get the same scores as an unsharded index.
        """
        entry, word, impact = bm25_impacts(entries, words, stats)
        order = np.lexsort((entry, word))
        entry = entry[order]
        word = word[order]
        impact = impact[order]
        block_starts, _ = run_bounds(word, entry // BLOCK_SIZE)
        term_starts, n_blocks = run_bounds(word[block_starts])
        block_max = np.maximum.reduceat(impact, block_starts)
        return cls(
            terms=word[block_starts[term_starts]],
            term_max=np.maximum.reduceat(block_max, term_starts),
            first_block=counts_to_offsets(n_blocks),
            block_number=entry[block_starts] // BLOCK_SIZE,
            block_max=block_max,
            block_mask=np.bitwise_or.reduceat(1 << entry % BLOCK_SIZE, block_starts),
            first_impact=block_starts,
            impacts=impact,
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, entry id and score of every match. Queries are given as (query id, term id) pairs."""
        threshold -= _ROUNDING_TOLERANCE
        queries, terms = np.divmod(
            distinct(queries * len(self.terms) + terms), len(self.terms)
        )
        is_candidate = (np.bincount(queries, self.term_max[terms]) >= threshold)[
            queries
        ]
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        n_blocks = self.first_block[terms + 1] - self.first_block[terms]
        _, n_terms = run_bounds(queries)
        query_offsets = counts_to_offsets(n_terms)
        matches = [(queries[:0], queries[:0], self.impacts[:0])]
        for batch in bounded_slices(
            np.diff(counts_to_offsets(n_blocks)[query_offsets]), _BLOCKS_PER_BATCH
        ):
            rows = slice(query_offsets[batch.start], query_offsets[batch.stop])
            cursors = concat_ranges(self.first_block[terms[rows]], n_blocks[rows])
            matches.extend(
                self._wand(np.repeat(queries[rows], n_blocks[rows]), cursors, threshold)
            )
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _wand(
        self, queries: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run WAND on each (query, block) group. A cursor tracks a posting block and its unread entries.

        A group is pruned once the sum of its cursors' block maxima is below the threshold, usually in the first
        iteration. Otherwise the pivot is the first entry whose cumulative upper bound reaches the threshold. If no
        cursor is behind the pivot, it is scored and the cursors move past it; otherwise lagging cursors advance to it.
        """
        n_entry_blocks = int(self.block_number.max()) + 1
        group_keys, group_ids = np.unique(
            queries * n_entry_blocks + self.block_number[cursors], return_inverse=True
        )
        unread_mask = self.block_mask[cursors]
        while True:
            active_groups = (
                np.bincount(
                    group_ids,
                    self.block_max[cursors] * (unread_mask != 0),
                    len(group_keys),
                )
                >= threshold
            )
            if not active_groups.any():
                return
            active_cursors = active_groups[group_ids] & (unread_mask != 0)
            group_keys = group_keys[active_groups]
            group_ids = (np.cumsum(active_groups) - 1)[group_ids[active_cursors]]
            cursors = cursors[active_cursors]
            unread_mask = unread_mask[active_cursors]

            lower_bits = (unread_mask & -unread_mask) - 1
            positions = np.bitwise_count(lower_bits).astype(np.int64)
            upper_bounds = np.bincount(
                group_ids * BLOCK_SIZE + positions,
                self.block_max[cursors],
                len(group_keys) * BLOCK_SIZE,
            )
            upper_bounds = upper_bounds.reshape(-1, BLOCK_SIZE).cumsum(axis=1)
            pivot = (upper_bounds < threshold).sum(axis=1)
            aligned = (upper_bounds > 0).argmax(axis=1) == pivot

            to_score = np.flatnonzero(
                aligned[group_ids] & (positions == pivot[group_ids])
            )
            impact_offsets = np.bitwise_count(
                self.block_mask[cursors[to_score]] & lower_bits[to_score]
            )
            impacts = self.impacts[
                self.first_impact[cursors[to_score]] + impact_offsets
            ]
            scores = np.bincount(group_ids[to_score], impacts, len(group_keys))
            hits = np.flatnonzero(scores >= threshold)
            query, block_number = np.divmod(group_keys[hits], n_entry_blocks)
            yield query, block_number * BLOCK_SIZE + pivot[hits], scores[hits]
            unread_mask = unread_mask & -(1 << pivot + aligned)[group_ids]


def bm25_impacts(
    entries: np.ndarray, words: np.ndarray, stats: CollectionStats | None = None
) -> tuple[np.ndarray, ...]:
    """Return the entry, word and BM25 weight of each posting, excluding stop words. Weights sum to 1 per entry."""
    stats = stats or CollectionStats.of(entries, words)
    vocabulary, terms = np.unique(words, return_inverse=True)
    postings, term_freq = np.unique(
        entries * len(vocabulary) + terms, return_counts=True
    )
    entry, term = np.divmod(postings, len(vocabulary))
    doc_freq = stats.spreads[np.searchsorted(stats.terms, vocabulary)][term]
    idf = np.log1p((stats.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = np.bincount(entries)[entry] * stats.n_entries / stats.n_words
    weight = (
        idf * term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * relative_length))
    )

    rank = np.empty(len(entry), np.int64)
    rank[np.lexsort((doc_freq, entry))] = concat_ranges(0, np.bincount(entry))
    keep_mask = (
        doc_freq <= max(STOP_WORD_MIN_ENTRIES, STOP_WORD_SHARE * stats.n_entries)
    ) | (rank < MIN_TERMS_PER_ENTRY)
    entry = entry[keep_mask]
    term = term[keep_mask]
    weight = weight[keep_mask]
    return entry, vocabulary[term], weight / np.bincount(entry, weight)[entry]
