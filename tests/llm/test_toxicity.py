"""The insults in this module are synthetic test data."""

import math
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pulsegrid.llm import queries
from pulsegrid.llm.toxicity import (
    BASE_LOGIT,
    Sentences,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_long_text,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nitwit", "clodpoll", "mooncalf"]


def generate_sentence(rng: Random, insult: str | None = None) -> str:
    return " ".join(
        generate_words(rng, 4) + [insult or "fine"] + generate_words(rng, 4)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(17), []
    for i in range(400):
        sentences = [generate_sentence(rng) for _ in range(rng.randint(1, 12))]
        sentences.insert(
            rng.randint(0, 1),
            generate_sentence(rng, INSULTS[i % 3] if i % 5 == 0 else None),
        )
        rows.append((i, ". ".join(sentences)))
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (0, 0),
        (500, 1),
        (501, 1),
        (503, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(
        spark, [*rows, rows[0], *enumerate(EDGE_CASE_TEXTS, 500), (None, "no id")]
    )
    return train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    padding = ". ".join(generate_sentence(Random(i)) for i in range(3000))
    text = (
        f"Ünïcode 😀 first! You “NITWIT” you. {padding}\nmooncalf\nVersion 1.5 is fine"
    )
    toxic, clean = (
        score_toxicity(documents(spark, [(1, text), (2, padding)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [text[span.start :][: span.length] for span in toxic.offending] == [
        "You “NITWIT” you",
        "mooncalf",
    ]
    assert (toxic.predicted, toxic.n_sentences, clean.predicted, clean.offending) == (
        1,
        3004,
        0,
        [],
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["nitwork", "clodhopper here", "plain words"]
    scored_df = score_toxicity(
        documents(spark, enumerate([*sentences, ". ".join(sentences)])), model
    ).orderBy("doc_id")
    *sentence_scores, document_score = (row.score for row in scored_df.collect())
    assert document_score == pytest.approx(1 - np.prod(1 - np.array(sentence_scores)))


def test_scores_match_reference_implementation(spark, model):
    rng = Random(18)
    partial_insults = [
        f"{insult[:length]}x" for insult in INSULTS for length in (4, 5, 6)
    ]
    texts = [
        ". ".join(
            generate_sentence(rng, rng.choice([*partial_insults, None]))
            for _ in range(size)
        )
        for size in range(1, 20)
    ]
    texts += [f"{generate_long_text(rng)} {suffix}" for suffix in ("", "you nitwit")]
    words = sorted({word for text in texts for word in re.findall("[a-z]+", text)})
    weights = dict(zip(model.vocabulary.keys.tolist(), model.weights))
    features_by_word = {word: set() for word in words}
    for word_index, feature in zip(
        *(column.tolist() for column in Sentences(pa.array(words)).features())
    ):
        features_by_word[words[word_index]] |= {feature} & weights.keys()

    def reference_score(text: str) -> float:
        sentence_features = (
            set().union(*map(features_by_word.get, re.findall("[a-z]+", sentence)))
            for sentence in re.split(r"\.\s", text)
        )
        return 1 - math.prod(
            1 / (1 + math.exp(BASE_LOGIT + sum(map(weights.get, features))))
            for features in sentence_features
            if features
        )

    scores = [
        row.score
        for row in sorted(
            score_toxicity(documents(spark, enumerate(texts)), model).collect()
        )
    ]
    assert (
        scores == pytest.approx(list(map(reference_score, texts)), abs=1e-9)
        and scores[-1] > 0.9
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "no id"),
            (3, "one"),
            (-1, "nitwit"),
            (-1, "nitwit"),
        ],
    )
    scored_df = score_toxicity(docs, model)
    assert row_multiset(
        scored_df.where("doc_id IN (0, 1, 2)").select("score", "n_sentences")
    ) == row_multiset([(0.0, 0)] * 3)
    assert row_multiset(drop_toxic(docs, model)) == row_multiset(
        docs.where("NOT doc_id <=> -1")
    )


def test_model_trained_without_labels_flags_nothing(spark):
    empty_model = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert drop_toxic(documents(spark, [(1, "nitwit")]), empty_model).count() == 1
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_held_out_f1_score_on_fixture_data(spark, large_dir):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = row_multiset(scored_df.select("toxic", "predicted"))
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.9
    )
