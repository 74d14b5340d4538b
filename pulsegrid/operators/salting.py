"""Salted shuffle joins for skewed keys that produce far more output rows than others.

Adaptive query execution splits partitions by size in bytes. It cannot detect a moderately sized partition that will
produce billions of pairs, such as a dense cell with many overlapping regions, so pairs are counted per key up front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.staging import (
    fits_broadcast,
    materialize_with_metrics,
    target_parallelism,
    estimate_hash_table_bytes,
)

SLICES_PER_TASK = 16


def find_skewed_keys(
    rows: DataFrame, table: DataFrame, key: str, weight: str | None = None
) -> DataFrame:
    """Return the join keys that exceed the target pair count per salt bucket, with their bucket count in ``slices``.

    By construction there are fewer than ``SLICES_PER_TASK`` such keys per task, so the result is broadcast.
    If ``rows`` is pre-aggregated, ``weight`` names its count column.
    """
    n_rows = F.sum(weight) if weight else F.count("*")
    left_counts = rows.groupBy(key).agg(n_rows.alias("n"))
    right_counts = table.groupBy(key).agg(F.count("*").alias("m"))
    pair_counts = left_counts.join(right_counts, key).selectExpr(
        key, "double(n) * m AS pairs"
    )
    pair_counts, metrics = materialize_with_metrics(pair_counts, pairs=F.sum("pairs"))
    threshold = (metrics["pairs"] or 1.0) / (SLICES_PER_TASK * target_parallelism(rows))
    return F.broadcast(
        pair_counts.where(F.col("pairs") > threshold).select(
            key, F.ceil(F.col("pairs") / threshold).alias("slices")
        )
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    crowded: DataFrame,
    salt: Column,
    condition: Column,
    how: str,
) -> DataFrame:
    """Join on ``key`` and ``condition``, salting the skewed keys listed in ``crowded``.

    For each skewed key, ``rows`` is split into buckets by ``salt`` and ``table`` is replicated to every bucket.
    """
    salted = rows.withColumn("slice", salt).join(crowded, key, "left")
    salted = salted.withColumn(
        "slice", F.expr("pmod(slice, coalesce(slices, 1))")
    ).drop("slices")
    replicated = table.join(crowded, key, "left").selectExpr(
        f"* EXCEPT ({key}, slices)",
        f"{key} AS table_key",
        "explode(sequence(0L, coalesce(slices, 1) - 1)) AS copy",
    )
    join_condition = F.expr(f"{key} = table_key AND slice = copy") & condition
    return salted.join(replicated.hint("merge"), join_condition, how).drop(
        "table_key", "slice", "copy"
    )


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt: Column,
    condition: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Materialize ``table`` and use a broadcast join if it fits. Otherwise, split skewed keys by ``salt``."""
    table, metrics = materialize_with_metrics(
        table, size=estimate_hash_table_bytes(table)
    )
    if not fits_broadcast(table, metrics["size"]):
        return salted_join(
            rows,
            table,
            key,
            find_skewed_keys(rows, table, key),
            F.xxhash64(salt),
            F.expr(condition),
            how,
        )
    table = F.broadcast(table.withColumnRenamed(key, "table_key"))
    return rows.join(table, F.expr(f"{key} = table_key AND ({condition})"), how).drop(
        "table_key"
    )
