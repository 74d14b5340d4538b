"""A bidirectional LSTM that classifies each leaf block of a page as main content or boilerplate.

The design follows Leonhardt, Anand and Khosla (2020). Each block is represented by the sum-pooled embeddings of its
hashed tag path, the mean-pooled embeddings of its hashed words, and numeric features such as size and position.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from pulsegrid.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from pulsegrid.llm.html_blocks import Block
from pulsegrid.llm.lstm import Lstm, time_steps
from pulsegrid.llm.optimizer import Adam, sigmoid
from pulsegrid.llm.text import Words

PATH_EMBEDDING_SHAPE = (2**14, 12)
WORD_EMBEDDING_SHAPE = (2**12, 4)
STATE_SIZE = 24
FEATURE_COLUMNS = "paths array<smallint>, words array<smallint>, measures array<float>"

_N_NUMERIC_FEATURES = 6
_PAGES_PER_BATCH = 48
_LEARNING_RATE = 0.03
_WORD_DROPOUT = 0.5


@dataclass(frozen=True)
class EmbeddingBags:
    """Embedding table indices for each block, stored as a ragged array."""

    rows: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> EmbeddingBags:
        return EmbeddingBags(
            self.rows[
                concat_ranges(
                    counts_to_offsets(self.counts)[indices], self.counts[indices]
                )
            ],
            self.counts[indices],
        )

    def total(self, table: np.ndarray) -> np.ndarray:
        block_indices = counts_to_group_ids(self.counts)
        return np.column_stack(
            [
                np.bincount(block_indices, column[self.rows], len(self.counts))
                for column in table.T
            ]
        )

    def table_gradient(self, table: np.ndarray, d_totals: np.ndarray) -> np.ndarray:
        d_embeddings = np.repeat(d_totals.T, self.counts, axis=1)
        return np.column_stack(
            [np.bincount(self.rows, column, len(table)) for column in d_embeddings]
        ).astype(table.dtype)


@dataclass(frozen=True)
class PageFeatures:
    """Block features for a batch of pages, concatenated in page order."""

    lengths: np.ndarray
    paths: EmbeddingBags
    words: EmbeddingBags
    measures: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[Sequence[Block]]) -> PageFeatures:
        lengths = np.array([len(page) for page in pages], np.int64)
        blocks = list(chain.from_iterable(pages))
        tag_paths = [(block.element.tag, block.element.path) for block in blocks]
        indices_by_path = {
            tag_path: _path_embedding_indices(*tag_path) for tag_path in set(tag_paths)
        }
        path_rows = [indices_by_path[tag_path] for tag_path in tag_paths]
        paths = EmbeddingBags(
            np.fromiter(chain.from_iterable(path_rows), np.int64),
            np.fromiter(map(len, path_rows), np.int64),
        )
        tokens = Words.by_letters(
            pa.array([block.text for block in blocks], pa.large_string())
        )
        words = EmbeddingBags(
            (tokens.hashes % WORD_EMBEDDING_SHAPE[0]).view(np.int64), tokens.counts
        )
        return cls(
            lengths, paths, words, _numeric_features(blocks, lengths, tokens.counts)
        )

    @classmethod
    def from_columns(cls, lengths: np.ndarray, blocks: pa.Table) -> PageFeatures:
        paths, words, numeric_features = (
            blocks[name].combine_chunks() for name in ("paths", "words", "measures")
        )
        bags = (
            EmbeddingBags(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())
            for lists in (paths, words)
        )
        return cls(
            lengths,
            *bags,
            numeric_features.flatten().to_numpy().reshape(-1, _N_NUMERIC_FEATURES),
        )

    def columns(self) -> dict[str, pa.Array]:
        """Return the features as Arrow columns matching the ``FEATURE_COLUMNS`` schema, with one row per block."""
        paths, words = (
            to_list_array(bags.rows.astype(np.int16), bags.counts)
            for bags in (self.paths, self.words)
        )
        numeric_features = to_list_array(
            self.measures.ravel(), np.full(len(self.measures), _N_NUMERIC_FEATURES)
        )
        return {"paths": paths, "words": words, "measures": numeric_features}

    def take(self, page_indices: np.ndarray) -> tuple[PageFeatures, np.ndarray]:
        """Return the features of the selected pages and the original indices of their blocks."""
        block_indices = concat_ranges(
            counts_to_offsets(self.lengths)[page_indices], self.lengths[page_indices]
        )
        block_features = (
            self.paths.take(block_indices),
            self.words.take(block_indices),
            self.measures[block_indices],
        )
        return PageFeatures(self.lengths[page_indices], *block_features), block_indices


@dataclass(frozen=True)
class BlockLabeller:
    path_vectors: np.ndarray
    word_vectors: np.ndarray
    directions: tuple[Lstm, Lstm]
    output: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> BlockLabeller:
        """Initialise a model. Embeddings start at zero, so tags, names and words unseen in training have no effect."""
        input_size = (
            PATH_EMBEDDING_SHAPE[1] + WORD_EMBEDDING_SHAPE[1] + _N_NUMERIC_FEATURES
        )
        lstms = Lstm.random(input_size, STATE_SIZE, rng), Lstm.random(
            input_size, STATE_SIZE, rng
        )
        output_weights = rng.normal(0, 0.3, 2 * STATE_SIZE).astype(np.float32)
        return cls(
            np.zeros(PATH_EMBEDDING_SHAPE, np.float32),
            np.zeros(WORD_EMBEDDING_SHAPE, np.float32),
            lstms,
            output_weights,
        )

    @classmethod
    def fit(
        cls, features: PageFeatures, labels: np.ndarray, steps: int, seed: int = 0
    ) -> BlockLabeller:
        """Train a model by minimising log loss. Pages are bucketed by length to keep each step fast."""
        rng = np.random.default_rng(seed)
        model = cls.random(rng)
        optimizer = Adam(model.parameters)
        batches: list[np.ndarray] = []
        for step in range(steps):
            if not batches:
                length_order = np.argsort(
                    features.lengths * rng.lognormal(0, 0.4, len(features.lengths))
                )
                batches = np.array_split(
                    length_order, -(-len(length_order) // _PAGES_PER_BATCH)
                )
            batch, block_indices = features.take(
                batches.pop(rng.integers(len(batches)))
            )
            word_scale = (rng.random(len(block_indices)) >= _WORD_DROPOUT) / (
                1 - _WORD_DROPOUT
            )
            optimizer.step(
                model.gradients(batch, labels[block_indices], word_scale),
                _LEARNING_RATE * (1 - step / steps),
            )
        return model

    @property
    def parameters(self) -> list[np.ndarray]:
        lstm_params = chain.from_iterable(
            vars(lstm).values() for lstm in self.directions
        )
        return [self.path_vectors, self.word_vectors, *lstm_params, self.output]

    def predict(self, features: PageFeatures) -> np.ndarray:
        """Predict the probability that each block is main content."""
        inputs = self._inputs(features, 1.0)
        states = [
            lstm.forward(inputs, steps)
            for lstm, steps in zip(self.directions, time_steps(features.lengths))
        ]
        return sigmoid(np.hstack(states) @ self.output)

    def gradients(
        self, features: PageFeatures, labels: np.ndarray, word_scale: np.ndarray | float
    ) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each array in ``parameters``."""
        inputs = self._inputs(features, word_scale)
        traces = ([], [])
        passes = zip(self.directions, time_steps(features.lengths), traces)
        states = np.hstack(
            [lstm.forward(inputs, steps, trace) for lstm, steps, trace in passes]
        )
        d_logits = (sigmoid(states @ self.output) - labels) / len(labels)
        d_states = np.hsplit(np.outer(d_logits, self.output), 2)
        passes = zip(self.directions, traces, d_states)
        d_inputs, d_lstm_params = zip(
            *(lstm.backward(inputs, trace, d_state) for lstm, trace, d_state in passes)
        )
        d_paths, d_words, _ = np.hsplit(
            sum(d_inputs),
            [
                PATH_EMBEDDING_SHAPE[1],
                PATH_EMBEDDING_SHAPE[1] + WORD_EMBEDDING_SHAPE[1],
            ],
        )
        return [
            features.paths.table_gradient(self.path_vectors, d_paths),
            features.words.table_gradient(
                self.word_vectors, d_words * _mean_pooling_weights(features, word_scale)
            ),
            *chain.from_iterable(d_lstm_params),
            d_logits @ states,
        ]

    def _inputs(
        self, features: PageFeatures, word_scale: np.ndarray | float
    ) -> np.ndarray:
        pooled_words = features.words.total(self.word_vectors) * _mean_pooling_weights(
            features, word_scale
        )
        return np.hstack(
            [features.paths.total(self.path_vectors), pooled_words, features.measures],
            dtype=self.output.dtype,
        )


def _mean_pooling_weights(
    features: PageFeatures, scale: np.ndarray | float
) -> np.ndarray:
    return (scale / np.maximum(features.words.counts, 1))[:, None]


def _path_embedding_indices(tag: str, path: tuple[str, ...]) -> list[int]:
    return sorted(
        zlib.crc32(token.encode()) % PATH_EMBEDDING_SHAPE[0]
        for token in (f"leaf {tag}", *path)
    )


def _numeric_features(
    blocks: list[Block], lengths: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Compute each block's length, link density, trailing punctuation, page position and sibling features."""
    page_indices = counts_to_group_ids(lengths)
    link_density = np.array([block.link_share for block in blocks])
    non_link_words = n_words * (1 - link_density) + 1e-3
    parents = np.array([block.element.parent for block in blocks], np.int64)
    _, sibling_group = np.unique(
        parents * len(lengths) + page_indices, return_inverse=True
    )
    features = (
        np.minimum(np.log1p(n_words), 6) / 3,
        link_density,
        [block.text.endswith((".", "!", "?")) for block in blocks],
        (concat_ranges(0, lengths) + 0.5) / lengths[page_indices],
        np.bincount(sibling_group, non_link_words)[sibling_group]
        / np.bincount(page_indices, non_link_words)[page_indices],
        np.diff(sibling_group, prepend=-1) == 0,
    )
    return np.column_stack(features).astype(np.float32)
