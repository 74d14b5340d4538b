import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsegrid.llm.hard_negatives import MiningConfig, mine_hard_negatives
from pulsegrid.llm.threshold_search import ANY_SCORE, SortedLists
from tests.llm.corpus import row_multiset
from tests.rows import explain_plan

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    """Mine triplets by brute force, scoring every anchor against every valid row."""
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e9 for x in vector
        ):
            row = label, [math.floor(256 * x) for x in vector]
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    triplets = []
    for anchor, (label, query) in valid_rows.items():
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), i)
            for i, (_, vector) in valid_rows.items()
        )
        positives = [
            (i, -score)
            for score, i in ranked
            if valid_rows[i][0] == label and i != anchor
        ]
        negative_candidates = [
            (i, -score) for score, i in ranked if valid_rows[i][0] != label
        ]
        for positive, positive_score in positives[
            : 5 if anchor % anchor_stride == 0 else 0
        ]:
            negatives = [
                (i, score)
                for i, score in negative_candidates
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            triplets += [
                (anchor, positive, rank, i, positive_score, score)
                for rank, (i, score) in enumerate(negatives[:3], 1)
            ]
    return triplets


def run_mining(
    spark,
    rows: list[tuple],
    anchor_stride: int,
    config: MiningConfig = MiningConfig(),
    schema: str = EMBEDDINGS_SCHEMA,
):
    conflicting_cols = {
        name: F.lit("extra")
        for name in ("pool", "vector", "score", "rank", "row", "is_anchor", "n_rows")
    }
    embeddings_df = spark.createDataFrame(rows, schema).withColumns(conflicting_cols)
    return mine_hard_negatives(
        embeddings_df, F.col("vec_id") % anchor_stride == 0, config
    )


@pytest.mark.parametrize(
    ("width", "spread"),
    [(1, 2), (3, 3), (16, 200), (4, 10**6), (2, 10**9), (9, 10**9 + 10**8)],
)
def test_search_matches_brute_force_top_k(width, spread):
    rng = np.random.default_rng(width)
    vectors = rng.integers(-spread, spread + 1, (700, width)) * (
        rng.random((700, width)) < 0.7
    )
    index = SortedLists(vectors, spread)
    for anchor in [*vectors[:25], np.zeros(width, np.int64)]:
        eligible, scores = rng.random(700) < 0.8, (vectors @ anchor).tolist()
        score_ranges = [
            ANY_SCORE,
            *(sorted(rng.choice(scores, 2).tolist()) for _ in range(3)),
        ]
        for query_ranges in (
            score_ranges,
            score_ranges[:1],
            [(max(scores) // 2, max(scores))],
        ):
            result = index.search(anchor, eligible, query_ranges, 4)
            for (low, high), rows, top_scores in zip(
                query_ranges, result.rows, result.scores
            ):
                expected = sorted(
                    (-scores[row], row)
                    for row in np.flatnonzero(eligible)
                    if low <= scores[row] <= high
                )
                assert list(zip((-top_scores).tolist(), rows.tolist())) == expected[:4]


def test_search_terminates_early():
    vectors = np.random.default_rng(5).normal(0, 1000, (50_000, 3)).astype(np.int64)
    anchor = np.array([40, -25, 0])
    result = SortedLists(vectors, 40).search(
        anchor, np.ones(len(vectors), bool), [ANY_SCORE], 5
    )
    assert result.scores[0].tolist() == sorted(vectors @ anchor, reverse=True)[:5]
    assert result.n_scored < len(vectors) / 20


def test_search_continues_on_threshold_tie():
    result = SortedLists(np.ones((500, 2), np.int64), 1).search(
        np.array([1, 1]), np.ones(500, bool), [ANY_SCORE], 3
    )
    assert result.rows[0].tolist() == [0, 1, 2]


@pytest.mark.parametrize("block_components", [2**20, 150])
def test_triplets_match_brute_force_regardless_of_block_size(
    spark, nothing_broadcast, block_components
):
    rng = Random(6)
    shared_vector = [0.3, -0.2, 0.1, 0.4, 0.0, -0.1]
    vectors = [
        (
            shared_vector
            if rng.random() < 0.33
            else [rng.gauss(0, 0.3) for _ in shared_vector]
        )
        for _ in range(400)
    ]
    rows = [
        (i, vector, rng.choice([0, 0, 1, 2, 3]))
        for i, vector in enumerate(vectors, -40)
    ]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 6,
        [0.5],
        [0.2] * 9,
        [None, 1.0],
        [math.nan],
        [math.inf, 1.0],
        [1e30] * 6,
        [9e4] * 6,
    ]
    rows += [
        (1000 + 5 * i, vector, i % 2) for i, vector in enumerate(edge_case_vectors)
    ]
    rows += [
        (None, shared_vector, 1),
        (2000, shared_vector, None),
        (2005, shared_vector, 77),
        rows[0],
        rows[0],
        (5, [0.9] * 6, -1),
    ]

    triplets_df = run_mining(
        spark, rows, 5, MiningConfig(block_components=block_components)
    )
    assert row_multiset(triplets_df) == row_multiset(reference_triplets(rows, 5))
    assert not any(
        operator in explain_plan(triplets_df)
        for operator in ("Cartesian", "NestedLoop")
    )


def test_supports_string_labels_and_inclusive_score_bounds(spark):
    scores = {1: 100, 2: 96, 3: 95, 4: 50, 5: 49}
    rows = [
        (0, [1 / 256], "a"),
        *((i, [score / 256], "a" if i == 1 else "b") for i, score in scores.items()),
    ]
    triplets_df = run_mining(
        spark, rows, 50, schema=EMBEDDINGS_SCHEMA.replace("int", "string")
    )
    assert row_multiset(triplets_df) == row_multiset(
        [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]
    )


def test_returns_no_triplets_for_empty_input_or_no_anchors(spark):
    assert (
        run_mining(spark, [], 5).collect()
        == run_mining(spark, [(1, [1.0], 0), (2, [1.0], 1)], 5).collect()
        == []
    )
