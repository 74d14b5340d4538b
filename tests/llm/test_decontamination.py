import re
from random import Random

import numpy as np
import pytest

from pulsegrid.llm import queries
from pulsegrid.llm.bm25 import BlockMaxIndex, bm25_impacts
from pulsegrid.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    index_items,
    split_answers,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    replace_random_words,
    generate_long_text,
    generate_words,
    word_ngrams,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.15, 0.4, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(10)
    entries = np.repeat(np.arange(300), rng.integers(1, 30, 300))
    terms = (rng.zipf(1.2, len(entries)) % 700).astype(np.uint64)
    index = BlockMaxIndex.build(entries, terms)
    entry_ids, term_ids, impacts = bm25_impacts(entries, terms)
    weights = np.zeros((len(index.terms), 300))
    weights[np.searchsorted(index.terms, term_ids), entry_ids] = impacts
    query_term_mask = rng.random((200, len(index.terms))) < rng.random((200, 1)) ** 3
    expected_scores = query_term_mask @ weights

    query_ids, entry_ids, scores = index.search(*np.nonzero(query_term_mask), threshold)
    assert len(query_ids) and sorted(zip(query_ids, entry_ids)) == sorted(
        zip(*np.nonzero(expected_scores >= threshold - 1e-9))
    )
    assert np.allclose(scores, expected_scores[query_ids, entry_ids])


def test_impacts_match_bm25_formula():
    entry_ids, term_ids, impacts = bm25_impacts(
        np.array([0, 0, 0, 1]), np.array([7, 7, 8, 8], np.uint64)
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_score = np.log(2) * 2 * 2.2 / (2 + length_norm)
    common_score = np.log(1.2) * 2.2 / (1 + length_norm)
    assert list(zip(entry_ids, term_ids)) == [(0, 7), (0, 8), (1, 8)]
    assert np.allclose(
        impacts,
        [*np.array([rare_score, common_score]) / (rare_score + common_score), 1],
    )


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir, given_rows
):
    items = [text for text, in given_rows(medium_dir, "benchmark", "text")]
    rows = given_rows(medium_dir, "documents", "doc_id", "text")
    result_df = queries.benchmark_leaks(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert row_multiset(result_df) == row_multiset(
        (doc_id, any(item in text for item in items)) for doc_id, text in rows
    )


def test_sharded_index_detects_shifted_and_perturbed_items(spark):
    rng = Random(11)
    qa_pairs = [
        (generate_words(rng, rng.choice([12, 30, 150])), generate_words(rng, 10))
        for _ in range(130)
    ]
    items = [
        (i, " ".join(question), " ".join(answer))
        for i, (question, answer) in enumerate(qa_pairs)
    ]
    items += [items[0], (200, "the", "of"), (201, None, None), (None, "", "")]
    index = index_items(spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=20_000)
    assert len(index.shards) > 1

    rows = [
        (i, " ".join(generate_words(rng, i) + q + a + generate_words(rng, 99)))
        for i, (q, a) in enumerate(qa_pairs)
    ]
    question, answer = qa_pairs[
        long_item_id := next(
            i for i, pair in enumerate(qa_pairs) if len(pair[0]) == 150
        )
    ]
    perturbed_texts = [
        ", ".join(question + answer).upper(),
        " ".join(replace_random_words(rng, question + answer, 12)),
    ]
    perturbed_texts += [
        " ".join(question),
        " ".join(generate_words(rng, 30_000) + question + answer),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(rng.sample(question, 150)),
        " ".join(question[:7]),
        " ".join(generate_words(rng, 5000)),
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            *enumerate(perturbed_texts, 1000),
            *enumerate(clean_texts, 2000),
            *[(None, "no id")] * 2,
        ],
    )
    leaks = {row.doc_id: row.leaks for row in find_leaks(docs_df, index).collect()}

    assert all(
        [(leak.item_id, leak.overlap) for leak in leaks[i]] == [(i, 1.0)]
        for i in range(len(qa_pairs))
    )
    assert [leaks[doc_id][0].item_id for doc_id in range(1000, 1004)] == [
        long_item_id
    ] * 4
    assert (leaks[1002][0].question_overlap, leaks[1002][0].answer_overlap) == (
        1.0,
        0.0,
    )
    assert row_multiset(drop_contaminated(docs_df, index)) == row_multiset(
        docs_df.where("doc_id >= 2000 OR doc_id IS NULL")
    )


def reference_leaks(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    """Find leaks by brute force, checking 4-gram coverage for every (document, item) pair."""
    leaks = set()
    ngrams_by_doc = [
        (doc_id, set(word_ngrams(re.findall(r"[^\W_]+", text.lower()), 4)))
        for doc_id, text in rows
    ]
    for item_id, *parts in items:
        question, answer = (re.findall(r"[^\W_]+", part.lower()) for part in parts)
        item_ngrams, n_words = word_ngrams(question + answer, 4), len(question) + len(
            answer
        )
        for doc_id, doc_ngrams in ngrams_by_doc:
            covered = {
                start + offset
                for start, ngram in enumerate(item_ngrams)
                if ngram in doc_ngrams
                for offset in range(4)
            }
            spans = range(n_words), range(len(question)), range(len(question), n_words)
            if any(
                len(covered.intersection(span)) >= max(min(8, n_words), len(span) / 2)
                for span in spans
            ):
                leaks.add((doc_id, item_id, len(covered) / n_words))
    return leaks


def test_leaks_match_brute_force_regardless_of_shard_count(
    spark, small_dir, large_dir, given_rows
):
    items_df = split_answers(queries.read_corpus_table(spark, large_dir, "benchmark"))
    items, rows = items_df.collect(), given_rows(
        small_dir, "documents", "doc_id", "text"
    )
    rows += enumerate(
        (
            f"{rows[n][1][:300]} {part} so"
            for n, item in enumerate(items)
            for part in item[1:]
        ),
        10_000,
    )
    unsharded, sharded = (
        row_multiset(
            find_leaks(
                documents(spark, rows), index_items(items_df, shard_bytes)
            ).selectExpr("doc_id", "inline(leaks)")
        )
        for shard_bytes in (10**9, 9000)
    )
    assert unsharded == sharded
    assert {
        (doc_id, item_id, overlap) for doc_id, overlap, *_, item_id in unsharded
    } == reference_leaks(rows, items)


def test_detects_short_and_cjk_items_and_breaks_ties_by_highest_id(spark):
    english_item = ("What is the capital of Australia?", "Canberra")
    chinese_item = ("澳大利亚的首都是哪里？", "堪培拉")
    index = index_items(
        spark.createDataFrame(
            [
                (1, *english_item),
                (2, *english_item),
                (3, *chinese_item),
                (4, "2+2?", "4"),
            ],
            ITEMS_SCHEMA,
        )
    )
    expected = {
        f"{generate_long_text(Random(1))} Quiz: what is the capital of Australia? Canberra, of course": [
            2,
            1,
        ],
        "What is the capital of Austria? Not Canberra.": [],
        "今天的问题是澳大利亚的首都是哪里?堪培拉是正确答案。": [3],
        "澳大利亚的天气很好": [],
        "Try it. 2 + 2? 4. Next one": [4],
        "they won 2 2 4 in the end": [],
    }
    leaks_df = (
        find_leaks(documents(spark, enumerate(expected)), index)
        .orderBy("doc_id")
        .select("leaks.item_id")
    )
    assert [ids for ids, in leaks_df.collect()] == list(expected.values())


def test_splits_text_into_question_and_answer(spark):
    texts = ["Why? So. ANSWER: a. b.", "One. Two?\nThree.", "Alone.", None]
    split_df = split_answers(
        spark.createDataFrame(enumerate(texts), "item_id long, text string")
    ).drop("item_id")
    expected = [
        ("Why? So. ANSWER:", " a. b."),
        ("One. Two?", "\nThree."),
        ("Alone.", ""),
        (None, None),
    ]
    assert row_multiset(split_df) == row_multiset(expected)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    index = index_items(spark.createDataFrame([], ITEMS_SCHEMA))
    assert drop_contaminated(documents(spark, [(1, "text")]), index).count() == 1
    assert find_leaks(documents(spark, []), index).collect() == []
