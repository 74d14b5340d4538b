"""Fagin's threshold algorithm (Fagin, Lotem and Naor, 2003) for top-k integer inner products within score windows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The minimum and maximum score of a hit, inclusive.
ScoreWindow = tuple[float, float]
ANY_SCORE: ScoreWindow = (-math.inf, math.inf)

INITIAL_DEPTH = 8
DEPTH_GROWTH = 3


class SearchResult(NamedTuple):
    """The top ``rows`` and their ``scores`` for each window, and the total number of rows scored."""

    rows: list[np.ndarray]
    scores: list[np.ndarray]
    n_scored: int


class SortedLists:
    """A block of integer vectors, indexed by one sorted list of rows per dimension.

    ``reach`` bounds the absolute value of query vector components. Scores must fit in 64 bits.
    """

    def __init__(self, vectors: np.ndarray, reach: int):
        ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._lists = np.stack([ascending[:, ::-1], ascending])
        self._vectors = vectors.astype(
            _select_exact_dtype(
                vectors.shape[1] * int(np.abs(vectors).max()) * max(reach, 1)
            )
        )

    def search(
        self,
        query: np.ndarray,
        eligible: np.ndarray,
        windows: Sequence[ScoreWindow],
        k: int,
    ) -> SearchResult:
        """Return the top ``k`` eligible rows in each score window, breaking ties by ascending row index.

        Each list is scanned in the direction given by the sign of the query component, and every row visited is fully
        scored. No unseen row can exceed the *threshold*, the score of the last components read. The search stops once
        the threshold is strictly below every window's last hit, since an equal score could still win the tie-break.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, np.int64)
        directions = (query[dimensions] < 0).astype(np.int64)
        weights = query.astype(self._vectors.dtype)
        unseen = eligible.copy()
        rows = scores = np.empty(0, np.int64)
        hits, cutoffs = [rows] * len(windows), [low for low, _ in windows]
        depth = 0
        while unseen.any():
            start = depth
            depth = min(max(INITIAL_DEPTH, DEPTH_GROWTH * depth), len(unseen))
            scanned_rows = self._lists[directions, dimensions, start:depth]
            visited = np.zeros(len(unseen), bool)
            visited[scanned_rows] = True
            new_rows = np.flatnonzero(visited & unseen)
            unseen[new_rows] = False
            new_scores = (self._vectors.take(new_rows, axis=0) @ weights).astype(
                np.int64
            )

            hit_idx = np.unique(np.concatenate(hits))
            qualifies = new_scores >= min(cutoffs)
            rows, scores = np.append(rows[hit_idx], new_rows[qualifies]), np.append(
                scores[hit_idx], new_scores[qualifies]
            )
            order = np.lexsort((rows, -scores))
            rows, scores = rows[order], scores[order]
            hits = [
                np.flatnonzero((low <= scores) & (scores <= high))[:k]
                for low, high in windows
            ]
            cutoffs = [
                int(scores[top_k[-1]]) if len(top_k) == k else low
                for top_k, (low, _) in zip(hits, windows)
            ]
            threshold = int(
                self._vectors[scanned_rows[:, -1], dimensions] @ weights[dimensions]
            )
            if threshold < min(cutoffs):
                break
        n_scored = np.count_nonzero(eligible) - np.count_nonzero(unseen)
        return SearchResult(
            [rows[top_k] for top_k in hits], [scores[top_k] for top_k in hits], n_scored
        )


def _select_exact_dtype(max_sum: int) -> type:
    """Return the fastest dtype that holds integer sums up to ``max_sum`` without rounding or overflow."""
    limits = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**63}
    return next((dtype for dtype, limit in limits.items() if max_sum < limit), object)
