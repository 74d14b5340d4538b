"""Selective joins between a wide DataFrame and a narrow one that matches only some of its rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.staging import (
    max_broadcast_rows,
    fits_broadcast,
    materialize_with_metrics,
    estimate_hash_table_bytes,
)

# A split-block Bloom filter (Putze, Sanders and Singler, 2007): a key sets one bit in each word of one block.
# At this load, the false positive rate is about 0.1%.
BLOCK_WORDS = 8
KEYS_PER_BLOCK = 32

_BIT_INDEX_BITS = 6


def sparse_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Compute ``left.join(right, keys, how)`` while avoiding a shuffle of unmatched left rows.

    ``right`` is materialized and broadcast if it fits. Otherwise a Bloom filter of its keys is broadcast, and only
    rows that pass it enter a sort-merge join. In that case, left outer and anti joins scan the left side twice.
    """
    keys = list(keys)
    right, metrics = materialize_with_metrics(
        right, size=estimate_hash_table_bytes(right), n_rows=F.count("*")
    )
    if fits_broadcast(right, metrics["size"]):
        return left.join(F.broadcast(right), keys, how)
    candidates, unmatched = split_by_keys(left, right.select(*keys), metrics["n_rows"])
    joined = candidates.join(right.hint("merge"), keys, how)
    return (
        joined
        if how in ("inner", "left_semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches using a Bloom filter, without shuffling it.

    The filter size is capped at the broadcast limit, which by default suits 40 million keys. More keys raise
    the false positive rate but never cause false negatives.
    """
    max_blocks = max_broadcast_rows(keys, n_columns=BLOCK_WORDS + 1)
    n_blocks = max(1, min(math.ceil(n_keys / KEYS_PER_BLOCK), max_blocks))
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
    )
    block_id = F.pmod(key_hash, F.lit(n_blocks))
    masks = _bits(F.xxhash64(key_hash))
    blocks = keys.groupBy(block_id.alias("_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    might_contain = block_id == blocks["_block"]
    for word, mask in masks.items():
        might_contain &= blocks[word].bitwiseAND(mask) != 0
    return df.join(F.broadcast(blocks), might_contain, "left_semi"), df.join(
        F.broadcast(blocks), might_contain, "left_anti"
    )


def _bits(key_hash: Column) -> dict[str, Column]:
    """Return a key's single-bit mask for each word of a block."""
    offsets = (
        F.shiftright(key_hash, _BIT_INDEX_BITS * n).bitwiseAND(2**_BIT_INDEX_BITS - 1)
        for n in range(BLOCK_WORDS)
    )
    one = F.lit(1).cast("long")
    return {
        f"_word_{n}": F.call_function("shiftleft", one, offset.cast("int"))
        for n, offset in enumerate(offsets)
    }
