from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from pulsegrid.llm import queries
from pulsegrid.staging import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_long_text,
    near_duplicate_components,
    split_words,
)


def run_stages(spark, docs, data_dir: str) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize_as_parquet(stage(spark, docs, data_dir))
        assert name == "token_ids" or result.dtypes == docs.dtypes
        results.append((docs := result).collect())
    return results


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    return run_stages(
        spark, queries.read_corpus_table(spark, small_dir, "documents"), small_dir
    )


def test_each_stage_transforms_previous_stage_output(
    spark, stages, small_dir, given_rows
):
    non_toxic, deduplicated, decontaminated, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in stages
    )
    scores = queries.toxicity_scores(spark, small_dir).collect()
    assert non_toxic == Counter(row.doc_id for row in scores if not row.predicted)
    assert deduplicated == Counter(
        set(
            near_duplicate_components(
                [(row.doc_id, row.text) for row in stages[0]]
            ).values()
        )
    )
    benchmark_items = [text for text, in given_rows(small_dir, "benchmark", "text")]
    assert decontaminated == Counter(
        row.doc_id
        for row in stages[1]
        if not any(item in row.text for item in benchmark_items)
    )
    assert (
        200 > len(non_toxic) > len(deduplicated) > len(decontaminated)
        and mixed.keys() <= decontaminated.keys()
        and encoded == mixed
    )
    words_before_mix, words_after_mix = (
        sum(len(split_words(row.text)) for row in rows) for rows in stages[2:4]
    )
    assert max(mixed.values()) == 2 and words_after_mix == pytest.approx(
        1.5 * words_before_mix, rel=0.05
    )


def test_run_returns_final_stage_output(spark, stages, small_dir):
    assert row_multiset(corpus_pipeline.run(spark, small_dir)) == row_multiset(
        stages[-1]
    )


def test_all_stages_handle_edge_case_rows(spark, small_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (20, "no source", None),
    ]
    n_non_toxic, n_deduplicated, n_decontaminated, n_mixed, n_encoded = map(
        len, run_stages(spark, documents(spark, rows), small_dir)
    )
    assert (n_non_toxic, n_deduplicated, n_decontaminated) == (
        10,
        9,
        9,
    ) and n_encoded == n_mixed > 0


def test_stages_do_not_truncate_long_texts(spark, small_dir, given_rows):
    text, ((benchmark_item,), *_) = generate_long_text(Random(1)), given_rows(
        small_dir, "benchmark", "text"
    )
    rows = [
        (1, text),
        (2, f"{text} and more"),
        (3, f"{generate_long_text(Random(2))} {benchmark_item}"),
    ]
    *stage_outputs, encoded = run_stages(spark, documents(spark, rows), small_dir)
    assert [{row.doc_id for row in output} for output in stage_outputs] == [
        {1, 2, 3},
        {1, 3},
        {1},
        {1},
    ]
    assert stage_outputs[-1][0].text == text and encoded[0].n_tokens > len(
        split_words(text)
    )


def test_all_stages_handle_empty_input(spark, small_dir):
    assert run_stages(spark, documents(spark, []), small_dir) == [[]] * 5
