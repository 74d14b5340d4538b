"""Fingerprints that stay alike when a text is edited: context-triggered piecewise hashing (Kornblum, 2006).

A hash of the last seven bytes rolls over the text, and ends a piece wherever it is small enough: once per *block
size* bytes on average. Each piece adds one symbol to a signature. Boundaries depend only on their surroundings, so
an edit changes the symbols of the pieces that it touches and no others. A fingerprint such as ``48:abcd:ef:g`` has a
block size and the signatures at that size, at twice and at four times that size.

Each text takes the least block size that cuts it into at most 64 pieces. So no signature is ever cut short, and the
end of a long text counts as much as its start.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.arrays import GOLDEN_RATIO_64, mix64, counts_to_offsets
from pulsegrid.llm.text import byte_view, from_bytes, make_text_udf

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
MAX_PIECES = 64
N_SIGNATURES = 3

# Any two signatures share some symbols by chance. They count as related only if so many in a row are the same.
COMMON_SUBSTRING_LENGTH = 3

# The Base64 alphabet.
BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

# A level is a number of doublings of the least block size. Only the end of a text is a boundary at the last one.
_N_LEVELS = 33
_BOUNDARY_THRESHOLDS = np.array(
    [2**32 // (MIN_BLOCK_SIZE << level) for level in range(_N_LEVELS)], np.uint64
)

# A level is not tried if it would give, on average, more than so many pieces. This bounds the boundaries in memory.
_PIECE_COUNT_CUTOFF = 16 * MAX_PIECES
_BATCH_BYTES = 2**16


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text, however long. Null counts as empty, and equal texts have equal fingerprints."""
    return make_text_udf(fingerprint_texts, "string")(text)


def fingerprint_similarity(ours: Column | str, theirs: Column | str) -> Column:
    """How alike two fingerprints are: 1 less the edit distance per symbol, over the block sizes that both have.

    Equal fingerprints give 1. Those without a common block size, or without a common run of pieces at the finest
    one, give 0. Null, and anything else without a block size, gives null. No Python runs for this.
    """
    ours, theirs = F.split(ours, ":"), F.split(theirs, ":")
    shift = _block_size_level(theirs) - _block_size_level(ours)
    our_start = F.greatest(shift, F.lit(0))
    their_start = F.greatest(-shift, F.lit(0))
    pairs = [
        (F.get(ours, our_start + n), F.get(theirs, their_start + n))
        for n in range(1, N_SIGNATURES + 1)
    ]
    distance = sum(F.coalesce(F.levenshtein(a, b), F.lit(0)) for a, b in pairs)
    symbols = sum(
        F.nvl2(F.concat(a, b), F.greatest(F.length(a), F.length(b)), F.lit(0))
        for a, b in pairs
    )
    a, b = pairs[0]
    related = (a == b) | F.concat(a, F.lit(":"), b).rlike(
        rf"([^:]{{{COMMON_SUBSTRING_LENGTH}}})[^:]*+:.*?\1"
    )
    return F.when(
        shift.isNotNull(),
        F.when(related, 1 - F.try_divide(distance, symbols)).otherwise(0.0),
    )


def compare_texts(rows: DataFrame, *others: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, and for each other text column ``<name>_fingerprint`` and ``near_<name>``.

    Every row stays, repeated ones too, and none is shuffled. Columns that already have these names are replaced;
    all others, null or not, are only carried along. No rows give no rows.
    """
    prints = {"fingerprint": fingerprint("text")} | {
        f"{name}_fingerprint": fingerprint(name) for name in others
    }
    return rows.withColumns(prints).withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in others
        }
    )


def fingerprint_texts(texts: pa.Array) -> pa.Array:
    """The fingerprints of some texts, all worked out together."""
    padding = pa.scalar("\0" * (WINDOW_BYTES - 1), texts.type)
    data, offsets = byte_view(
        pc.binary_join_element_wise(
            padding, texts.fill_null(""), pa.scalar("", texts.type)
        )
    )
    least_levels = np.frexp(
        (np.diff(offsets) - 1) // (MIN_BLOCK_SIZE * _PIECE_COUNT_CUTOFF)
    )[1].astype(np.uint8)
    ends, depths, sums, weighted_sums = map(
        np.concatenate, zip(*_find_piece_boundaries(data, offsets, least_levels))
    )

    text_of = np.searchsorted(offsets, ends, "right") - 1
    at_depth = np.bincount(
        text_of * _N_LEVELS + depths, minlength=len(texts) * _N_LEVELS
    ).reshape(-1, _N_LEVELS)
    levels = np.maximum(
        least_levels, (at_depth[:, ::-1].cumsum(axis=1) > MAX_PIECES).sum(axis=1)
    )

    fields = [pa.array(MIN_BLOCK_SIZE << levels)]
    for doublings in range(N_SIGNATURES):
        pieces = np.flatnonzero(depths >= levels[text_of] + doublings)
        symbols = _hash_pieces_to_symbols(
            ends[pieces], sums[pieces], weighted_sums[pieces]
        )
        fields.append(
            from_bytes(
                symbols,
                counts_to_offsets(np.bincount(text_of[pieces])),
                pa.large_string(),
            )
        )
    return pc.binary_join_element_wise(
        *(field.cast(pa.string()) for field in fields), ":"
    )


def _block_size_level(fields: Column) -> Column:
    return F.round(F.log2(F.get(fields, 0).try_cast("long") / MIN_BLOCK_SIZE)).cast(
        "int"
    )


def _find_piece_boundaries(
    data: np.ndarray, offsets: np.ndarray, least_levels: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Slab by slab, the windows that end a piece at some level, and the last level at which each does.

    With them come two running sums of all window hashes so far: a plain one, and one weighted by position.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data), "<u8", padded, strides=(1,))
    least_level = np.repeat(least_levels, np.diff(offsets))
    ends_text = np.zeros(len(data), bool)
    ends_text[offsets[1:] - 1] = True
    totals = np.zeros((2, 1), np.uint64)
    for start in range(0, len(data), _BATCH_BYTES):
        slab = slice(start, start + _BATCH_BYTES)
        hashes = mix64(
            (lanes[slab] & np.uint64(256**WINDOW_BYTES - 1)) + GOLDEN_RATIO_64
        )
        positions = np.arange(start + 1, start + 1 + len(hashes), dtype=np.uint64)
        sums = np.stack([hashes, hashes * positions]).cumsum(axis=1)
        triggers = hashes >> 32
        found = np.flatnonzero(
            (triggers < _BOUNDARY_THRESHOLDS[least_level[slab]]) | ends_text[slab]
        )
        depths = (
            _N_LEVELS
            - 1
            - np.searchsorted(_BOUNDARY_THRESHOLDS[::-1], triggers[found], "right")
        )
        yield start + found, np.where(ends_text[slab][found], _N_LEVELS - 1, depths), *(
            sums[:, found] + totals
        )
        totals = totals + sums[:, -1:]


def _hash_pieces_to_symbols(
    ends: np.ndarray, sums: np.ndarray, weighted_sums: np.ndarray
) -> np.ndarray:
    """One symbol per piece, from its window hashes weighted by their place in it. Pieces follow without gaps."""
    zero = np.zeros(1, np.uint64)
    starts = np.concatenate([zero, ends[:-1].astype(np.uint64) + 1])
    hashes = np.diff(weighted_sums, prepend=zero) - starts * np.diff(sums, prepend=zero)
    return np.frombuffer(BASE64_ALPHABET.encode(), np.uint8)[
        mix64(hashes) % len(BASE64_ALPHABET)
    ]
