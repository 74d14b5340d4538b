from random import Random
from unittest import mock

import numpy as np
import pytest

from pulsegrid.llm import near_duplicates
from pulsegrid.llm.components import connected_components
from pulsegrid.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pulsegrid.llm.odd_sketch import (
    OddSketcher,
    least_difference,
    parity_sketch,
    sketch_distance,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    replace_random_words,
    least_reachable,
    near_duplicate_components,
    generate_words,
    word_shingles,
)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    roots = near_duplicate_components(rows)
    return [
        (doc_id, len(word_shingles(text)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, text in rows
    ]


def test_large_groups_chains_and_borderline_pairs_match_brute_force(
    spark, nothing_broadcast
):
    rng = Random(5)
    base_words = generate_words(rng, 120)
    chain_words = generate_words(rng, 900)
    borderline_words = [f"w{i}" for i in range(104)]
    texts = [
        replace_random_words(rng, base_words, rng.randint(0, 7)) for _ in range(150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 600, 12)]
    texts += [
        borderline_words,
        borderline_words[:79],
        borderline_words[::-1],
        borderline_words[::-1][:78],
        *[generate_words(rng, 40)] * 200,
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "two words more",
        "É",
        "é",
    ]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts))
    result = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(tile_nodes=4)
    )
    assert row_multiset(result) == row_multiset(expected_groups(rows))


def test_distinct_pages_sharing_a_template_skip_pairwise_comparison(spark):
    # Any two pages share 96 of 144 shingles. Pages 0 to 9 each have a near-duplicate that differs by one word.
    template = [f"t{position}" for position in range(100)]
    pages = [
        template + [f"p{page}x{position}" for position in range(24)]
        for page in range(3000)
    ]
    rows = [
        *enumerate(map(" ".join, pages)),
        *((-n - 1, " ".join([*pages[n][:-1], "new"])) for n in range(10)),
    ]
    with mock.patch.object(
        near_duplicates, "_tiles", wraps=near_duplicates._tiles
    ) as tiles_spy:
        groups_df = near_duplicate_groups(documents(spark, rows))
    assert row_multiset(
        groups_df.where("NOT kept").select("doc_id", "component_id")
    ) == row_multiset((n, -n - 1) for n in range(10))
    assert tiles_spy.call_args.args[0].count() < 2 * len(pages)


def test_deduplication_handles_duplicate_rows_shared_ids_and_null_ids(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (None, "same"),
        (3, "left"),
        (5, "left"),
        (5, "right"),
        (4, "right"),
    ]
    docs = documents(spark, [*rows, (6, None), (7, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        [(1, "same"), (None, "same"), (3, "left"), (6, None), (7, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("similarity", "error"), [(0.75, 0.02), (0.95, 0.009)])
def test_sketches_estimate_high_similarities_precisely(similarity, error):
    sketcher = OddSketcher()
    n_exclusive = round(200 * (1 - similarity) / 2)
    unions = np.random.default_rng(6).integers(0, 2**64, (400, 200), np.uint64)
    left, right = (
        sketcher.minhashes(list(sets))
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    distance = sketch_distance(sketcher.sketches(left), sketcher.sketches(right))
    estimates = sketcher.similarity(distance)
    assert (
        estimates.mean() == pytest.approx(similarity, abs=0.003)
        and estimates.std() < error
    )
    assert (
        distance.max()
        < sketcher.distance_limit(0.75)
        < sketcher.expected_distance(0.65)
    )
    assert (sketcher.band_keys(left) == sketcher.band_keys(right)).any(axis=1).all()


@pytest.mark.parametrize("size", [3, 60, 140, 1100, 20_000])
def test_parity_sketches_give_tight_lower_bound_on_symmetric_difference(size):
    shingles = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    left = shingles[size // 5 :]
    right = shingles[: size - size // 20]
    difference = size // 5 + size // 20
    assert (
        0.9 * difference - 2
        <= least_difference(parity_sketch(left), parity_sketch(right))
        <= difference
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(7)
    edges = (
        [(i, i + 1) for i in range(60)] + [(999, i) for i in range(300, 600)] + [(5, 5)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert row_multiset(result) == row_multiset(
        (node, root) for node, root in roots.items() if node != root
    )
