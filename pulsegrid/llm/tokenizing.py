"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library.

Most words in a text have been seen before. A byte-level tokenizer never merges characters across certain
boundaries, so texts are split there and only uncached pieces are encoded. The result matches encoding the whole text.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pulsegrid.llm.arrays import counts_to_offsets
from pulsegrid.llm.text import byte_view, chunks, from_bytes, in_range

MAX_CACHE_BYTES = 16 * 2**20


class TokenEncoder:
    """A caching encoder. Broadcast it so that each Python worker loads the tokenizer once and reuses its cache."""

    def __init__(
        self, tokenizer_file: str, end_id: int, remembered_bytes: int = MAX_CACHE_BYTES
    ):
        self.end_id = end_id
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._remembered_bytes = remembered_bytes
        config = json.loads(self._definition)
        max_token_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        pre_tokenizer = {"use_regex": True, **(config["pre_tokenizer"] or {})}
        expected = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
        self._may_cut = (
            config["normalizer"] is None and expected.items() <= pre_tokenizer.items()
        )
        self._memory = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids, with ``end_id`` after each text, and the count per text. Nulls are treated as empty."""
        data, offsets = byte_view(texts)
        split_points = np.flatnonzero(self._cuts(texts, data, offsets))
        packed, piece_offsets = byte_view(
            self._packed_ids(from_bytes(data, split_points, pa.large_string()))
        )
        bounds = (
            piece_offsets[np.searchsorted(split_points, offsets)]
            // self.id_type.itemsize
        )
        return (
            np.insert(packed.view(self.id_type), bounds[1:], self.end_id),
            np.diff(bounds) + 1,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Mark split points where whitespace begins and between an ASCII letter and punctuation.

        Texts that contain an added token are not split. Splitting is disabled for other tokenizer types.
        """
        split_mask = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            spaces = (
                np.flatnonzero(
                    ((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
                    & (data[1:-1] > ord(" "))
                )
                + 2
            )
            split_mask[spaces] = ~self._wide_space_endings[
                data[spaces - 2], data[spaces - 1]
            ]
            split_mask[1:-1] |= (
                in_range(data[:-1] | 0x20, "a", "z") & self._punctuation[data[1:]]
            )
            for token in self._added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets] = True
        return split_mask

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's ids as bytes. Cached pieces come first in the dictionary, so their indices are stable."""
        cached, cached_ids = self._memory
        if cached.nbytes + cached_ids.nbytes > self._remembered_bytes:
            # Evict the newer half of the cache, since the most frequent pieces were seen first.
            cached, cached_ids = (
                cached[: len(cached) // 2],
                cached_ids[: len(cached) // 2],
            )
        encoded = pa.concat_arrays([cached, pieces]).dictionary_encode()
        uncached = encoded.dictionary[len(cached) :]
        cached_ids = pa.concat_arrays(
            [
                cached_ids,
                *(self._encode_new(uncached[rows]) for rows in chunks(uncached)),
            ]
        )
        self._memory = encoded.dictionary, cached_ids
        return cached_ids.take(encoded.indices[len(cached) :])

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        offsets = (
            counts_to_offsets(np.fromiter(map(len, ids), np.int64))
            * self.id_type.itemsize
        )
        return from_bytes(
            np.fromiter(chain.from_iterable(ids), self.id_type),
            offsets,
            pa.large_binary(),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the library starts one thread per host core, each with its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _punctuation(self) -> np.ndarray:
        return np.isin(np.arange(256), list(string.punctuation.encode()))

    @cached_property
    def _wide_space_endings(self) -> np.ndarray:
        """A lookup table of the byte pairs that can end a non-ASCII whitespace character."""
        suffixes = np.zeros((256, 256), bool)
        for char in filter(str.isspace, map(chr, range(0x80, 0x3001))):
            suffixes[tuple(char.encode()[-2:])] = True
        return suffixes
