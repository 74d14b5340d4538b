from random import Random

from pulsegrid.llm.repeats import RepeatConfig, locate_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    replace_random_words,
    generate_long_text,
    generate_words,
    remove_repeated_spans,
)


def test_frequent_passage_near_duplicates_and_edge_cases_match_brute_force(
    spark, nothing_broadcast
):
    rng = Random(8)
    frequent_passage = generate_words(rng, 70)
    base_words = generate_words(rng, 400)
    self_repeated_passage = generate_words(rng, 60)
    long_passage = generate_words(rng, 8000)
    texts = [
        generate_words(rng, rng.randint(0, 40))
        + frequent_passage
        + generate_words(rng, rng.randint(0, 40))
        for _ in range(200)
    ]
    texts += [
        *texts[:20],
        *(replace_random_words(rng, base_words, 4) for _ in range(10)),
    ]
    texts += [
        self_repeated_passage * 2,
        long_passage,
        long_passage[5:],
        ["a"] * 200,
        ["a"] * 60,
    ]
    texts += [
        generate_words(rng, 5) + base_words[100 : 100 + length] + generate_words(rng, 5)
        for length in (49, 50, 51)
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-100, 5000), len(texts)), texts))
    rows += [
        rows[0],
        rows[0],
        (None, texts[1]),
        (6000, texts[2]),
        (6000, " ".join(generate_words(rng, 120))),
    ]
    result = remove_repeats(documents(spark, rows), RepeatConfig(automaton_windows=60))
    assert row_multiset(result) == row_multiset(remove_repeated_spans(rows, 50))


def test_short_windows_over_small_vocabulary_match_brute_force(spark):
    rng = Random(9)
    rows = [
        (i, " ".join(rng.choices(["a", "b", "é", "A"], k=rng.randint(0, 40))))
        for i in range(150)
    ]
    result = remove_repeats(
        documents(spark, rows), RepeatConfig(window=6, automaton_windows=20)
    )
    assert row_multiset(result) == row_multiset(remove_repeated_spans(rows, 6))


def test_locates_every_occurrence_with_first_doc_id(spark):
    docs = documents(spark, [(4, "x a b c y a b c"), (2, "a b c"), (9, "a b d")])
    repeats_df = locate_repeats(docs, RepeatConfig(window=3)).select(
        "doc_id", "start", "stop", "first_doc_id"
    )
    assert row_multiset(repeats_df) == row_multiset(
        [(2, 0, 3, 2), (4, 1, 4, 2), (4, 5, 8, 2)]
    )


def test_detects_first_and_repeat_occurrences_at_end_of_long_text(spark):
    text = generate_long_text(Random(1))
    rows = [(1, text[-900:]), (2, text), (3, text[-3000:-2000])]
    assert row_multiset(remove_repeats(documents(spark, rows))) == row_multiset(
        remove_repeated_spans(rows, 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
