import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from pulsegrid.llm.quality import BetaPrior, evaluate_quality_by_host, text_signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_long_text,
    generate_words,
    word_ngrams,
    split_words,
)

SIGNAL_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(ngrams := word_ngrams(words, 5))
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_signals_match_reference_on_edge_case_texts(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n\n \nx\nx \n \nx\r\n<#|>",
        " ".join(generate_words(rng, 9000) * 3),
    ]
    texts += [" ".join(rng.choices("abc", k=60)) for _ in range(20)]
    rows = [*enumerate([*texts, generate_long_text(rng)]), (None, "no id"), (3, "one")]
    assert row_multiset(
        evaluate_quality_by_host(documents(spark, rows)).select(*SIGNAL_COLUMNS)
    ) == row_multiset(reference_signals(*row) for row in rows)


def test_drops_passing_documents_from_spam_host_but_not_small_sample_host(
    spark, nothing_broadcast
):
    rng = Random(3)
    host_stats = {f"site{i}.example": (30, i % 6) for i in range(20)}
    host_stats |= {
        "hot.example": (400, 30),
        "spam.example": (60, 54),
        "tiny.example": (3, 2),
    }
    labeled_sources = [
        (
            rng.choice(
                [host, f"https://WWW.{host}:8080/{i}", f"http://user@{host}?{i}"]
            ),
            i < failures,
        )
        for host, (size, failures) in host_stats.items()
        for i in range(size)
    ] + [(None, i > 0) for i in range(50)]
    rows = [
        (i, "short" if should_fail else " ".join(generate_words(rng, 30)), source)
        for i, (source, should_fail) in enumerate(labeled_sources)
    ]
    passing_df = evaluate_quality_by_host(documents(spark, rows)).where(
        "NOT base_failed"
    )
    host_decisions = {(row.host, row.kept) for row in passing_df.collect()}
    assert host_decisions == {
        (host, host != "spam.example") for host in [*host_stats, None]
    }


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 60, 3000)
    failures = rng.binomial(sizes, rng.beta(3, 17, len(sizes)))
    hosts_df = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()),
        "host_documents long, host_failures long",
    )
    prior = BetaPrior.fit(hosts_df)
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.15, abs=0.01),
        pytest.approx(20, rel=0.3),
    )


def test_empty_input_returns_no_rows_and_signals_use_no_python_udfs(spark):
    assert evaluate_quality_by_host(documents(spark, [])).count() == 0
    plan = (
        text_signals(spark.sql("SELECT id, string(id) text FROM range(9)"), "id")
        ._jdf.queryExecution()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow", plan)
