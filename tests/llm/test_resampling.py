import hashlib
import math
import re
import zlib
from collections import Counter
from random import Random
from unittest import mock

import pyarrow as pa
import pytest

from pulsegrid.llm import head_vocabulary
from pulsegrid.llm.head_vocabulary import Features, HeadVocabulary, split_words
from pulsegrid.llm.resampling import (
    SamplingConfig,
    sample_documents,
    fit_importance,
    resample,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_long_text,
    generate_words,
)


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_buckets(text: str | None, features: Features) -> list[int]:
    words = reference_words(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, features.max_words + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]


def reference_resample(
    rows: list[tuple],
    target_texts: list[str | None],
    features: Features,
    config: SamplingConfig,
) -> list[tuple]:
    buckets_per_doc = [reference_buckets(text, features) for _, text in rows]
    raw_counts = Counter(
        bucket for doc_buckets in buckets_per_doc for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in reference_buckets(text, features)
    )
    n_raw = raw_counts.total() + features.buckets
    n_target = target_counts.total() + features.buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * n_raw / ((n + 1) * n_target)
        for bucket, n in raw_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    scored = []
    for (doc_id, text), doc_buckets in zip(rows, buckets_per_doc):
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        digest = hashlib.sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append(
            [
                doc_id,
                len(reference_words(text)),
                len(doc_buckets),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = sorted(
        (row for row in scored if row[1] >= config.min_words),
        key=lambda r: (-r[4], r[0] is None, r[0]),
    )
    for rank, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        row[5] = rank
    return scored


@pytest.mark.parametrize("max_words", [1, 2])
@pytest.mark.parametrize(
    "frequent", [[], ["the"], ["the", "of", "äöü", "of the", "the the", "of stranger"]]
)
def test_buckets_match_direct_crc32_for_any_head_vocabulary(max_words, frequent):
    features = Features(max_words, buckets=9973)
    texts = [
        *EDGE_CASE_TEXTS,
        "Of THE, the ÄÖÜ äöü of stranger_2",
        "of",
        "the",
        " ".join(generate_words(Random(1), 500)),
    ]
    text_indices, buckets = HeadVocabulary(features, frequent).buckets(
        split_words(pa.array(texts))
    )
    expected = [
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in reference_buckets(text, features)
    ]
    assert row_multiset(zip(text_indices.tolist(), buckets.tolist())) == row_multiset(
        expected
    )


def test_learned_head_vocabulary_hashes_only_rare_features(spark):
    docs = documents(spark, [(n, f"once upon once upon rare{n}") for n in range(50)])
    vocabulary = HeadVocabulary.learn(docs, Features(head_size=3))
    with mock.patch.object(head_vocabulary.zlib, "crc32", wraps=zlib.crc32) as crc_spy:
        vocabulary.buckets(split_words(pa.array(["Once upon time"])))
    assert [call.args for call in crc_spy.mock_calls] == [
        (b"time",),
        (b" time", zlib.crc32(b"upon")),
    ]


@pytest.mark.parametrize(
    "features", [Features(max_words=1), Features(buckets=500, head_size=40)]
)
def test_sample_matches_brute_force_on_edge_case_rows(spark, features):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(rng),
        *(" ".join(generate_words(rng, rng.randint(15, 60))) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, texts[-1] * 3), *[(500, texts[-2] * 3)] * 100]
    target_texts = [None, "", texts[-2], *texts[20:30]]
    config = SamplingConfig(percent=30)
    docs = documents(spark, rows)
    model = fit_importance(docs, documents(spark, enumerate(target_texts)), features)
    assert row_multiset(sample_documents(docs, model, config)) == row_multiset(
        reference_resample(rows, target_texts, features, config)
    )


def test_resample_favors_target_topic_and_preserves_columns(spark):
    rng = Random(3)
    topics = [
        [f"{topic}{n}" for n in range(40)]
        for topic in ("law", "sea", "art", "ore", "zoo")
    ]
    docs = documents(
        spark, [(n, " ".join(rng.choices(topics[n % 5], k=40))) for n in range(500)]
    )
    target_df = documents(
        spark, [(n, " ".join(rng.choices(topics[0], k=2000))) for n in range(50)]
    )
    sample_df = resample(docs, fit_importance(docs, target_df, Features(max_words=1)))
    assert sample_df.columns == docs.columns
    assert Counter(row.doc_id % 5 for row in sample_df.collect()) == {0: 50}


def test_samples_nothing_from_empty_or_too_small_input(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "word " * 30)])
    assert (
        sample_documents(empty_df, fit_importance(empty_df, single_doc_df)).collect()
        == []
    )
    assert row_multiset(
        sample_documents(single_doc_df, fit_importance(single_doc_df, empty_df)).select(
            "n_features", "rank"
        )
    ) == {(59, None): 1}
