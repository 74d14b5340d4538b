"""Toxicity detection with multiple-instance learning: a document is a bag of sentences, and is toxic if any of them is.

A logistic model scores each sentence from its words and word stems. Noisy-OR combines the scores:
``1 - prod(1 - p)``. Training needs only document-level labels, yet the sentence scores locate the toxic spans.
Weights are non-negative, so padding an insult with benign words cannot lower its score. A sentence with no learned
features scores 0, so length alone never raises the score of a benign text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import (
    GOLDEN_RATIO_64,
    Vocabulary,
    distinct,
    to_list_array,
    mix64,
    counts_to_group_ids,
    run_bounds,
    to_struct_array,
)
from pulsegrid.llm.optimizer import Adam, sigmoid
from pulsegrid.llm.sharing import share
from pulsegrid.llm.text import Words, map_chunks, make_text_udf
from pulsegrid.staging import materialize_as_parquet

DEFAULT_THRESHOLD = 0.3
STEM_BYTES = (4, 5, 6, 7)

# Fixed intercept: the log odds of a sentence before its feature weights are added.
BASE_LOGIT = -11.0

_LEARNING_RATE = 0.3
_COUNT_COLUMNS = ("toxic_documents", "clean_documents", "toxic_uses", "clean_uses")
_SCORE_SCHEMA = "score double, n_sentences long, offending array<struct<start: long, length: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_documents`` labelled documents are sampled, by a hash of their id.

    A feature is selected if its G statistic meets the thresholds for both document frequency and term frequency.
    ``sparsity`` and ``shrinkage`` are the L1 and L2 regularization strengths, relative to the summed log loss.
    Each step drops a ``sentence_dropout`` fraction of the sentences in toxic documents. Otherwise the most common
    insults would explain every label and the rarer ones would never be learned.
    """

    max_documents: int = 30_000
    min_document_evidence: float = 6.0
    min_use_evidence: float = 24.0
    sparsity: float = 0.1
    shrinkage: float = 0.003
    sentence_dropout: float = 0.5
    steps: int = 300
    seed: int = 0


class Sentences:
    """A batch of texts split into sentences at line breaks, and at ``.``, ``!`` or ``?`` followed by whitespace."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.by_letters(texts)
        data = words.data
        is_terminator = data == ord("\n")
        is_terminator[:-1] |= (
            (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        )[:-1] & (data[1:] <= ord(" "))
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(words.starts, np.flatnonzero(is_terminator))
        ] = True
        is_sentence_start[words.first] = True
        self.bounds = np.flatnonzero(is_sentence_start)
        self.sentence_of = np.cumsum(is_sentence_start[:-1]) - 1
        self.text_of = words.text_of[self.bounds[:-1]]
        self.counts = np.bincount(self.text_of, minlength=len(texts))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence id and hash of every word, and of every stem that is shorter than its word."""
        sentence_ids = [self.sentence_of]
        hashes = [self.words.hashes]
        for stem_bytes in STEM_BYTES:
            longer_words = np.flatnonzero(self.words.lengths > stem_bytes)
            sentence_ids.append(self.sentence_of[longer_words])
            hashes.append(
                mix64(
                    (self.words.heads[longer_words] << (64 - 8 * stem_bytes))
                    - GOLDEN_RATIO_64
                )
            )
        return np.concatenate(sentence_ids), np.concatenate(hashes)

    def known_features(self, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence id, feature id) pairs of in-vocabulary features, sorted by sentence."""
        sentence_ids, hashes = self.features()
        matches, feature_ids = vocabulary.find(hashes)
        vocab_size = max(len(vocabulary.keys), 1)
        return np.divmod(
            distinct(sentence_ids[matches] * vocab_size + feature_ids), vocab_size
        )

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given sentence's zero-based offset in its text and its length, both in code points."""
        words = self.words
        continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
        first_word = self.bounds[sentence_ids]
        last_word = self.bounds[sentence_ids + 1] - 1
        byte_offsets = np.stack(
            [
                words.offsets[self.text_of[sentence_ids]],
                words.starts[first_word],
                words.ends[last_word],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_bytes, byte_offsets
        )
        return start - text_start, end - start


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        sentences = Sentences(texts)
        sentence_ids, feature_ids = sentences.known_features(self.vocabulary)
        weight_sums = np.bincount(
            sentence_ids, self.weights[feature_ids], len(sentences.text_of)
        )
        logits = np.where(weight_sums > 0, BASE_LOGIT + weight_sums, -np.inf)
        doc_scores = 1 - np.exp(
            -np.bincount(sentences.text_of, np.logaddexp(0, logits), len(texts))
        )
        sentence_scores = sigmoid(logits)
        max_sentence_scores = np.zeros(len(texts))
        np.maximum.at(max_sentence_scores, sentences.text_of, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_sentence_scores, threshold), np.inf
        )
        flagged_ids = np.flatnonzero(sentence_scores >= cutoffs[sentences.text_of])
        start, length = sentences.spans(flagged_ids)
        offending = to_list_array(
            to_struct_array(
                start=start, length=length, score=sentence_scores[flagged_ids]
            ),
            np.bincount(sentences.text_of[flagged_ids], minlength=len(texts)),
        )
        return to_struct_array(
            score=doc_scores, n_sentences=sentences.counts, offending=offending
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a sentence-level model from document-level ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null labels and labels with no matching document are ignored, conflicting labels resolve to toxic, and identical
    texts are deduplicated. With no toxic examples, the model flags nothing.
    """
    valid_labels = labels.where(F.col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_documents
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize_as_parquet(
        examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    vocabulary = _select_features(examples, config)

    def encode_bags(chunk: pa.RecordBatch) -> dict:
        sentences = Sentences(chunk["text"])
        sentence_ids, feature_ids = sentences.known_features(vocabulary)
        starts, sizes = run_bounds(sentence_ids)
        sentences_per_text = np.bincount(
            sentences.text_of[sentence_ids[starts]], minlength=len(chunk)
        )
        bag_features = to_list_array(
            to_list_array(feature_ids.astype(np.int32), sizes), sentences_per_text
        )
        return {"key": chunk["key"], "toxic": chunk["toxic"], "marked": bag_features}

    schema = "key long, toxic boolean, marked array<array<int>>"
    bags = map_chunks(
        examples.withColumn("key", F.xxhash64("text")), encode_bags, schema
    )
    return _fit_noisy_or(bags.toArrow().sort_by("key"), vocabulary, config)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted``, ``n_sentences`` and ``offending`` for each row of ``docs``.

    ``offending`` holds the spans of sentences that reach the threshold, or of the highest-scoring ones if only the
    document as a whole reaches it. A null or wordless text scores 0, and long texts are not truncated. Ids are passed
    through unchanged, and other columns are ignored regardless of name.
    """
    scored = docs.select(
        "doc_id", _score_column(docs, model, threshold).alias("found")
    ).select("doc_id", "found.*")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows scoring below the threshold, unchanged and without a shuffle. Null and empty texts are kept."""
    return docs.where(_score_column(docs, model, threshold)["score"] < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel, threshold: float) -> Column:
    shared_model = share(docs.sparkSession, model)
    return make_text_udf(
        lambda texts: shared_model.value.score(texts, threshold), _SCORE_SCHEMA
    )("text")


def _select_features(examples: DataFrame, config: TrainingConfig) -> Vocabulary:
    """Select features that are over twice as frequent in toxic documents as in clean ones and pass both G-tests."""
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    counts = map_chunks(
        examples,
        _count_features_by_class,
        ", ".join(f"{name} long" for name in ("feature", *_COUNT_COLUMNS)),
    )
    counts = counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    toxic_doc_freq, clean_doc_freq, toxic_term_freq, clean_term_freq = map(
        F.col, _COUNT_COLUMNS
    )

    def g_statistic(toxic_count: Column, clean_count: Column) -> Column:
        """Compute the G statistic of two counts, with expected counts proportional to the class sizes."""
        pooled_rate = (toxic_count + clean_count) / (n_toxic + n_clean)
        classes = (toxic_count, n_toxic), (clean_count, n_clean)
        return 2 * sum(
            F.when(
                observed > 0, observed * F.log(observed / pooled_rate / size)
            ).otherwise(0)
            for observed, size in classes
        )

    selected_features = counts.where(
        (toxic_doc_freq * n_clean > 2 * clean_doc_freq * n_toxic)
        & (g_statistic(toxic_doc_freq, clean_doc_freq) >= config.min_document_evidence)
        & (g_statistic(toxic_term_freq, clean_term_freq) >= config.min_use_evidence)
    )
    return Vocabulary(
        np.sort(
            selected_features.select("feature")
            .toArrow()["feature"]
            .to_numpy()
            .view(np.uint64)
        )
    )


def _count_features_by_class(chunk: pa.RecordBatch) -> dict:
    """Count each feature's document frequency and term frequency per class."""
    sentences = Sentences(chunk["text"])
    sentence_ids, hashes = sentences.features()
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    n_features = len(encoded.dictionary)
    labels = chunk["toxic"].to_numpy(zero_copy_only=False)
    occurrences = (
        sentences.text_of[sentence_ids] * n_features + encoded.indices.to_numpy()
    )
    counts = []
    for pairs in (distinct(occurrences), occurrences):
        text_ids, feature_ids = np.divmod(pairs, max(n_features, 1))
        counts += [
            np.bincount(feature_ids[labels[text_ids] == label], minlength=n_features)
            for label in (True, False)
        ]
    return {"feature": encoded.dictionary, **dict(zip(_COUNT_COLUMNS, counts))}


def _fit_noisy_or(
    bags: pa.Table, vocabulary: Vocabulary, config: TrainingConfig
) -> ToxicityModel:
    """Minimize the regularized log loss of the bag labels with projected gradient descent.

    The ``marked`` column lists the feature ids of each sentence in a bag, omitting sentences with no features.
    """
    is_toxic = bags["toxic"].to_numpy()
    bag_features = bags["marked"].combine_chunks()
    bag_ids, sentence_ids = (
        counts_to_group_ids(lists.value_lengths().to_numpy())
        for lists in (bag_features, bag_features.flatten())
    )
    feature_ids = bag_features.flatten().flatten().to_numpy()

    weights = np.zeros(len(vocabulary.keys))
    rng = np.random.default_rng(config.seed)
    optimizer = Adam([weights])
    for step in range(config.steps):
        is_dropped = is_toxic[bag_ids] & (
            rng.random(len(bag_ids)) < config.sentence_dropout
        )
        logits = np.where(
            is_dropped,
            -np.inf,
            BASE_LOGIT + np.bincount(sentence_ids, weights[feature_ids], len(bag_ids)),
        )
        hazard = np.bincount(bag_ids, np.logaddexp(0, logits), len(is_toxic)) + np.exp(
            BASE_LOGIT
        )
        hazard_gradient = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        gradient = np.bincount(
            feature_ids,
            (hazard_gradient[bag_ids] * sigmoid(logits))[sentence_ids],
            len(weights),
        )
        penalty_gradient = config.sparsity + config.shrinkage * weights
        optimizer.step(
            [gradient + penalty_gradient], _LEARNING_RATE * (1 - step / config.steps)
        )
        np.maximum(weights, 0, out=weights)
    is_nonzero = weights > 0
    return ToxicityModel(Vocabulary(vocabulary.keys[is_nonzero]), weights[is_nonzero])
