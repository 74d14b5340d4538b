"""Vectorized word splitting and hashing on the UTF-8 bytes of Arrow batches, without a Python string per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process this much text at a time, which bounds memory use regardless of Spark's batch size.
CHUNK_BYTES = 2**20
BATCH_BYTES = 4 * CHUNK_BYTES

_ROW_BYTES = 256
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_LANE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
_MAX_LANE_BYTES = 32

# UTF-8 prefixes of non-ASCII punctuation, symbols and emoji, mapped to the character's length in bytes.
_SYMBOL_PREFIXES = {b"\xc2": 2, b"\xe2": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size.

    Each task holds several copies of a batch (64 MB by default), all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def chunks(*columns: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices with a bounded amount of text. An oversized row gets its own slice and is never split."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    return bounded_slices(sizes + _ROW_BYTES, limit)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of one or more text columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in chunks(*columns)]
        )

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each chunk of a table with a ``text`` column to any number of rows. ``func`` returns a dict of columns."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"]):
                yield pa.record_batch(func(batch[rows]))

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets, inverting ``byte_view``. The type must use 64-bit offsets."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` has the word indices ``[first[i], first[i + 1])``."""

    data: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def by_space(cls, texts: pa.Array) -> Words:
        """Split texts into the matches of ``WORD_PATTERN``, without normalization."""
        data, offsets = byte_view(texts)
        return cls.of_runs(
            data, offsets, (data != ord(" ")) & ~in_range(data, "\t", "\r")
        )

    @classmethod
    def by_letters(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric words, ignoring case and punctuation."""
        data, offsets = byte_view(pc.utf8_lower(texts))
        word_mask = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
        for prefix, length in _SYMBOL_PREFIXES.items():
            symbol_starts = np.flatnonzero(data == prefix[0])
            symbol_starts = symbol_starts[
                data[symbol_starts + len(prefix) - 1] == prefix[-1]
            ]
            word_mask[symbol_starts[:, None] + np.arange(length)] = False
        return cls.of_runs(data, offsets, word_mask)

    @classmethod
    def of_runs(
        cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
    ) -> Words:
        """Build words from the runs of bytes selected by ``word_mask``."""
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return cls(
            data, offsets, word_mask, starts, ends, np.searchsorted(starts, offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_group_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        hashes = mix64(self.heads + self.lengths.view(np.uint64) * GOLDEN_RATIO_64)
        long_words = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_LANE_BYTES, 8):
            remaining = self.lengths[long_words] - offset
            hashes[long_words] = mix64(
                hashes[long_words]
                + self._lane(self.starts[long_words] + offset, remaining)
            )
            long_words = long_words[remaining > 8]
        hashes[long_words] = [
            xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
            for i in long_words
        ]
        return hashes

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word, as a little-endian integer."""
        return self._lane(self.starts, self.lengths)

    @cached_property
    def strings(self) -> pa.Array:
        return from_bytes(
            self.data[self.inside], counts_to_offsets(self.lengths), pa.large_string()
        )

    def gram_starts(self, ngram_size: int) -> np.ndarray:
        """Return the start index of each word n-gram that does not cross a text boundary."""
        return concat_ranges(
            self.first[:-1], np.maximum(self.counts - ngram_size + 1, 0)
        )

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, using ``counts[i]`` words for output text ``i``."""
        return pc.binary_join(
            to_list_array(self.strings.take(indices).cast(pa.string()), counts), " "
        )

    @cached_property
    def _lanes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def _lane(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._lanes[starts] & _LANE_MASKS.take(lengths, mode="clip")


def in_range(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)
