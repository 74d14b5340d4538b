"""Shingle sets, MinHash samples, and the odd sketches of Mitzenmacher, Pagh and Pham (2014).

An odd sketch flips one bit per MinHash sample. Shared samples cancel in the XOR of two sketches, leaving only the
symmetric difference, so the estimate is more precise for more similar documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsegrid.llm.arrays import GOLDEN_RATIO_64, distinct, ngram_hashes, mix64
from pulsegrid.llm.text import Words

# Sized so that the (shingles x hash functions) matrix fits in one core's cache.
_SHINGLES_PER_BATCH = 256


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text shorter than ``width`` becomes a single shingle. Null texts and texts without words have none.
    """
    words = Words.by_space(pc.ascii_lower(texts))
    ngrams = ngram_hashes(words.hashes, width)
    return [
        (
            distinct(ngrams[start : start + count - width + 1])
            if count >= width
            else ngram_hashes(words.hashes[start : start + count], count)
            + np.uint64(count)
        )
        for start, count in zip(words.first.tolist(), words.counts.tolist())
    ]


@dataclass(frozen=True)
class OddSketcher:
    """Builds odd sketches from ``samples`` MinHash values, and LSH band keys from the first ``bands * band_rows``.

    With the defaults, the false negative rate at similarity 0.75 is 5 in a million for LSH banding and about
    1 in a million for the sketch filter. Both rates drop quickly as similarity increases.
    """

    samples: int = 1024
    bits: int = 2048
    bands: int = 32
    band_rows: int = 4
    safety_deviations: float = 4.75

    def minhashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set. Shingle hashes are already random, so an odd multiplier permutes them well."""
        multipliers = (self._sample_seeds() | 1).astype(np.uint32)
        signatures = np.full(
            (len(sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        products = np.empty((_SHINGLES_PER_BATCH, self.samples), np.uint32)
        for row, shingles in zip(signatures, sets):
            odd_hashes = (shingles | 1).astype(np.uint32)[:, None]
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                batch = odd_hashes[start : start + _SHINGLES_PER_BATCH]
                np.minimum(
                    row,
                    np.multiply(batch, multipliers, out=products[: len(batch)]).min(
                        axis=0
                    ),
                    out=row,
                )
        return mix64(signatures + self._sample_seeds())

    @property
    def for_bands(self) -> OddSketcher:
        """A sketcher that computes only the samples needed for the band keys."""
        return replace(self, samples=self.bands * self.band_rows)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        banded = minhashes[:, : self.bands * self.band_rows].reshape(
            len(minhashes), self.bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def sketches(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one bit-packed sketch per set. Each bit is the parity of the number of samples that hash to it."""
        bit_indices = (minhashes % self.bits).view(np.int64) + self.bits * np.arange(
            len(minhashes)
        )[:, None]
        flip_counts = np.bincount(
            bit_indices.ravel(), minlength=len(minhashes) * self.bits
        )
        return np.packbits(
            (flip_counts & 1).astype(bool).reshape(-1, self.bits), axis=1
        )

    def expected_distance(self, similarity: float) -> float:
        """Return the expected Hamming distance between sketches of two sets with this Jaccard similarity."""
        return self.bits / 2 * (1 - self._survival(similarity))

    def distance_limit(self, similarity: float) -> float:
        """Return a high-probability upper bound on the sketch distance at this similarity.

        The variance has two sources: the number of differing samples, and their collisions on the same bit.
        """
        survival = self._survival(similarity)
        n_differing = 2 * self.samples * (1 - similarity)
        sampling_var = 4 * self.samples * similarity * (1 - similarity) * survival**2
        collision_var = self.bits / 4 * (1 - survival**2) - n_differing * survival**2
        return self.expected_distance(similarity) + self.safety_deviations * math.sqrt(
            sampling_var + max(collision_var, 0)
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from sketch distance."""
        survival = np.maximum(1 - 2 * distance / self.bits, self._survival(0.0))
        return 1 + self.bits / (4 * self.samples) * np.log(survival)

    def _survival(self, similarity: float) -> float:
        return math.exp(-4 * self.samples * (1 - similarity) / self.bits)

    def _sample_seeds(self) -> np.ndarray:
        return mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def sketch_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two equal-length arrays of sketches."""
    return np.bitwise_count(left.view(np.uint64) ^ right.view(np.uint64)).sum(
        axis=1, dtype=np.int32
    )


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Return the odd sketch of a full shingle set, sized to a power of two with 8 to 16 bits per shingle."""
    n_bits = 8 << len(shingles).bit_length()
    return np.packbits(
        np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) & 1
    ).tobytes()


def least_difference(left: bytes, right: bytes) -> int:
    """Return a lower bound on the symmetric difference size: each differing bit implies an unshared shingle."""
    folded, size = 0, min(len(left), len(right))
    for parity in (left, right):
        for start in range(0, len(parity), size):
            folded ^= int.from_bytes(parity[start : start + size])
    return folded.bit_count()
