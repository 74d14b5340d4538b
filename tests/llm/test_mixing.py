import math
from collections import Counter
from random import Random

import pytest

from pulsegrid.llm import queries
from pulsegrid.llm.mixing import (
    ParetoSampling,
    cyclic_weights,
    document_sizes,
    plan_mix,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, row_multiset, documents, split_words


def redistribute_targets(sizes: dict, budget: float = 1.5) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(scale * weights.pop(source), 2 * sizes[source])
    return targets


def assert_meets_targets(result: list, rows: list[tuple]):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = redistribute_targets(source_sizes)
    assert row_multiset((row.doc_id, row.size) for row in result) == row_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in result:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def test_source_mix_meets_targets_on_fixture_data(spark, medium_dir, given_rows):
    rows = given_rows(medium_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, medium_dir).collect(), rows)


def test_mix_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, nothing_broadcast
):
    rng = Random(1)
    sources = ["hot"] * 4 + ["Z", "a", "é", "～", "😀", None]
    rows = [(i, "w " * rng.randint(1, 90), rng.choice(sources)) for i in range(900)]
    rows += [(1000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "a"),
        (2000, None, "silent"),
        *[(2001, "said twice", "hot")] * 2,
    ]
    docs = documents(spark, rows)
    mix = queries.plan_weighted_mix(sizes_df := document_sizes(docs))
    result = mix.allocate(sizes_df).collect()
    assert_meets_targets(result, rows)

    repartitioned_df = document_sizes(documents(spark, reversed(rows), partitions=7))
    assert row_multiset(
        queries.plan_weighted_mix(repartitioned_df).allocate(repartitioned_df)
    ) == row_multiset(result)
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df.select("doc_id")) == row_multiset(
        (row.doc_id,) for row in result for _ in range(row.copies)
    )


def test_sample_meets_target_when_rows_tie_at_cutoff(spark):
    rows = [(1, "one and the same", "a")] * 400 + [
        (None, f"no id {i}", None) for i in range(101)
    ]
    rows += [
        (None, None, None),
        *((10 + i, "w " * (1 + i % 5), "b") for i in range(50)),
    ]
    weights_df = spark.createDataFrame(
        [("a", 1600.0), (None, 303.0), ("b", 150.0)], "source string, weight double"
    )

    def count_copies(docs) -> Counter:
        result = plan_mix(
            document_sizes(docs), weights_df, budget=1.3, max_copies=2
        ).apply(docs)
        assert result.columns == docs.columns
        return row_multiset(result.select("text", "source"))

    copies = count_copies(documents(spark, rows))
    assert copies["one and the same", "a"] == 520
    assert Counter(n for (_, source), n in copies.items() if source is None) == {
        1: 71,
        2: 30,
    }
    assert (
        abs(
            sum(
                n * len(split_words(text))
                for (text, source), n in copies.items()
                if source == "b"
            )
            - 195
        )
        <= 2.5
    )
    assert count_copies(documents(spark, reversed(rows), partitions=7)) == copies


def test_fixed_size_sample_follows_unequal_inclusion_probabilities(spark):
    rows = [(i, "w " * (1, 2, 4)[i % 3], "web") for i in range(6000)] + [
        (-1, "left out", "unweighted")
    ]
    sizes_df = document_sizes(documents(spark, rows))
    weights_df = spark.createDataFrame([("web", 1.0)], "source string, weight double")
    sampling = ParetoSampling(priority=lambda size: size, unit="documents", seed=7)
    result = (
        plan_mix(sizes_df, weights_df, budget=0.6, sampling=sampling)
        .allocate(sizes_df)
        .toPandas()
        .set_index("doc_id")
    )
    assert result.copies[-1] == 0 and result.copies.sum() == round(
        result.inclusion.sum()
    )
    sampling_rates = result.drop(-1).groupby("size").copies.mean()
    assert sampling_rates.tolist() == pytest.approx([0.2, 0.4, 0.8], abs=0.03)


def test_samples_documents_in_pareto_rank_order(spark):
    rows = [(i, "w " * Random(i).randint(1, 60), "web") for i in range(700)]
    sizes_df = document_sizes(documents(spark, rows))
    weights_df = spark.createDataFrame([("web", 1.0)], ["source", "weight"])
    mix = plan_mix(sizes_df, weights_df, budget=1.3, max_copies=2)
    copies = dict(mix.allocate(sizes_df).select("doc_id", "copies").collect())

    hashed_rows = sizes_df.selectExpr(
        "doc_id", "size", "xxhash64(0, doc_id, size)"
    ).collect()
    remaining_budget = 0.3 * sum(size for _, size, _ in hashed_rows)
    scale = remaining_budget / sum(
        size * math.log1p(size) for _, size, _ in hashed_rows
    )

    def odds_ratio(row: tuple) -> float:
        uniform = row[2] % 2**64 / 2**64
        inclusion = scale * math.log1p(row[1])
        return uniform / (1 - uniform) / (inclusion / (1 - inclusion))

    for doc_id, size, _ in sorted(hashed_rows, key=odds_ratio):
        assert copies[doc_id] == 1 + (size / 2 <= remaining_budget)
        remaining_budget -= size


def test_empty_input_returns_empty_mix(spark):
    sizes_df = document_sizes(documents(spark, []))
    assert (
        plan_mix(sizes_df, cyclic_weights(sizes_df, [1])).allocate(sizes_df).count()
        == 0
    )
