"""CRC-32 feature hashing for unigrams and bigrams, with precomputed hashes for frequent features.

A few thousand words make up most of any text. The *head* vocabulary caches their CRC states, keyed by exact
spelling, along with the buckets of their frequent bigrams. All other features, the *tail*, are hashed directly;
a bigram resumes from the CRC state of its first word. Both paths produce the same bucket, so the head affects only
performance, never the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.text import (
    Words,
    byte_view,
    chunks,
    in_range,
    configure_arrow_batch_size,
)

# Together with the feature count, this bounds the memory used by the head vocabulary.
MAX_HEAD_FEATURE_BYTES = 64

_MERGE_THRESHOLD = 8


@dataclass(frozen=True)
class Features:
    """Feature hashing configuration.

    Features are space-joined n-grams of up to ``max_words`` words, hashed into ``buckets`` buckets. The head
    vocabulary holds up to ``head_size`` features.
    """

    max_words: int = 2
    buckets: int = 10_000
    head_size: int = 2**15

    def __post_init__(self) -> None:
        if self.max_words not in (1, 2):
            raise ValueError("Features are single words, or words and pairs of words.")


def split_words(texts: pa.Array) -> Words:
    """Tokenise texts into runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    return Words.of_runs(
        data,
        offsets,
        in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80),
    )


class HeadVocabulary:
    def __init__(self, config: Features, frequent_terms: Sequence[str] = ()):
        """Precompute hashes for frequent unigrams and bigrams. A bigram is kept only if both its words are listed."""
        self.features = config
        word_ids = {
            word: word_id
            for word_id, word in enumerate(
                term for term in frequent_terms if " " not in term
            )
        }
        self._words = pa.array(list(word_ids), pa.large_string())
        self._states = _direct_crc(self._words)
        bigrams = [
            term
            for term in frequent_terms
            if " " in term and all(word in word_ids for word in term.split(" "))
        ]
        bigram_word_ids = np.array(
            [[word_ids[word] for word in bigram.split(" ")] for bigram in bigrams],
            np.int64,
        ).reshape(-1, 2)
        self._pairs = pa.array(self._pair_keys(*bigram_word_ids.T))
        self._pair_buckets = (
            _direct_crc(pa.array(bigrams, pa.large_string())) % config.buckets
        )

    @classmethod
    def learn(cls, texts: DataFrame, config: Features) -> HeadVocabulary:
        """Build the vocabulary from the most frequent features. Each task emits only its local top counts."""

        def count_partition_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_counts = []
            for words in iter_chunk_words(batches):
                partial_counts.append(_count_features(words.strings))
                if config.max_words == 2:
                    partial_counts.append(_count_features(_bigram_strings(words)))
                if len(partial_counts) > _MERGE_THRESHOLD:
                    partial_counts = [_most_frequent(partial_counts, config.head_size)]
            if partial_counts:
                yield from _most_frequent(partial_counts, config.head_size).to_batches()

        configure_arrow_batch_size(texts.sparkSession)
        counts = (
            texts.select("text")
            .mapInArrow(count_partition_features, "feature string, n long")
            .groupBy("feature")
            .sum("n")
        )
        top_features = counts.orderBy(F.desc("sum(n)"), "feature").take(
            config.head_size
        )
        return cls(config, [row.feature for row in top_features])

    def buckets(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every feature."""
        word_ids = _lookup_indices(words.strings, self._words)
        in_head = word_ids >= 0
        tail_indices = np.flatnonzero(word_ids < 0)
        states = np.empty(len(word_ids), np.int64)
        states[in_head] = self._states[word_ids[in_head]]
        states[tail_indices] = _direct_crc(words.strings.take(tail_indices))
        if self.features.max_words == 1:
            return words.text_of, states % self.features.buckets
        starts = words.gram_starts(2)
        buckets = states % self.features.buckets, self._bucket_pairs(
            words, starts, word_ids, states
        )
        return np.concatenate([words.text_of, words.text_of[starts]]), np.concatenate(
            buckets
        )

    def _bucket_pairs(
        self, words: Words, starts: np.ndarray, word_ids: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        bigram_ids = _lookup_indices(
            pa.array(self._pair_keys(word_ids[starts], word_ids[starts + 1])),
            self._pairs,
        )
        in_head = bigram_ids >= 0
        tail_starts = starts[~in_head]
        suffixes = pc.binary_replace_slice(
            words.strings.take(tail_starts + 1), 0, 0, " "
        )
        buckets = np.empty(len(starts), np.int64)
        buckets[in_head] = self._pair_buckets[bigram_ids[in_head]]
        buckets[~in_head] = (
            _direct_crc(suffixes, states[tail_starts]) % self.features.buckets
        )
        return buckets

    def _pair_keys(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        """Encode each pair of word IDs as one integer key. An ID of -1 denotes any out-of-vocabulary word."""
        return (first_ids + 1) * (len(self._words) + 1) + second_ids + 1


def iter_chunk_words(batches: Iterable[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for rows in chunks(batch["text"]):
            yield split_words(batch["text"][rows])


def _direct_crc(strings: pa.Array, states: np.ndarray | None = None) -> np.ndarray:
    """Compute the CRC-32 of each string, optionally resuming from the given CRC states."""
    contents = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    arguments = [contents] if states is None else [contents, states.tolist()]
    return np.fromiter(map(zlib.crc32, *arguments), np.int64, len(strings))


def _lookup_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy().astype(np.int64)


def _bigram_strings(words: Words) -> pa.Array:
    starts = words.gram_starts(2)
    space = pa.scalar(" ", pa.large_string())
    return pc.binary_join_element_wise(
        words.strings.take(starts), words.strings.take(starts + 1), space
    )


def _count_features(strings: pa.Array) -> pa.Table:
    values, counts = pc.value_counts(strings).flatten()
    return pa.table({"feature": values.cast(pa.string()), "n": counts}).filter(
        pc.less_equal(pc.binary_length(values), MAX_HEAD_FEATURE_BYTES)
    )


def _most_frequent(partial_counts: list[pa.Table], top_k: int) -> pa.Table:
    merged = (
        pa.concat_tables(partial_counts)
        .group_by("feature", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return merged.sort_by([("n_sum", "descending")])[:top_k].rename_columns(
        {"n_sum": "n"}
    )
