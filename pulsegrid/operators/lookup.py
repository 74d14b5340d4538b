"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.staging import (
    fits_broadcast,
    materialize_as_parquet_with_metrics,
    estimate_hash_table_bytes,
)

SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 64


def max_rows_per_key(df: DataFrame, total_rows: int | None) -> float:
    """Return the skew threshold in rows per key. By construction, only a few keys per task can exceed it."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        MIN_SLICE_ROWS, (total_rows or 0) / (SLICES_PER_PARTITION * n_partitions)
    )


@dataclass(frozen=True)
class SkewAwareLookup:
    """A materialized lookup table with one row per key, plus the skewed keys that need salting."""

    table: DataFrame
    key: str
    crowded: DataFrame | None = None
    small: bool = False

    @classmethod
    def of(
        cls, table: DataFrame, key: str, count_column: str, may_broadcast: bool = True
    ) -> SkewAwareLookup:
        """Materialize a lookup table and detect skew from ``count_column``, the number of rows that join to each key.

        Pass ``may_broadcast=False`` if the table has about as many rows as the other side of the join: it is not
        worth broadcasting, even if it fits.
        """
        materialized, metrics = materialize_as_parquet_with_metrics(
            table,
            total=F.sum(count_column),
            most=F.max(count_column),
            size=estimate_hash_table_bytes(table),
        )
        use_broadcast = may_broadcast and fits_broadcast(table, metrics["size"])
        skew_threshold = max_rows_per_key(table, metrics["total"])
        if use_broadcast or (metrics["most"] or 0) <= skew_threshold:
            return cls(materialized, key, small=use_broadcast)
        skewed_keys = materialized.where(F.col(count_column) > skew_threshold).groupBy(
            F.col(key).alias("_crowded")
        )
        return cls(
            materialized,
            key,
            skewed_keys.agg(
                F.ceil(F.max(count_column) / skew_threshold).alias("_slices")
            ),
        )

    def select(self, *columns: Column | str) -> SkewAwareLookup:
        return replace(self, table=self.table.select(self.key, *columns))

    def where(self, condition: Column) -> SkewAwareLookup:
        return replace(self, table=self.table.where(condition))

    def join(
        self, df: DataFrame, salt: Column, how: str = "inner", on: str | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table using null-safe key equality.

        Rows with a skewed key are split into buckets by the hash of ``salt``, and the lookup row is replicated to each.
        """
        join_key = F.col(on or self.key)
        table = self.table.withColumnRenamed(self.key, "_key")
        condition = join_key.eqNullSafe(F.col("_key"))
        if self.crowded is not None:
            df = self._with_slices(df, join_key).withColumn(
                "_slice", F.pmod(F.xxhash64(salt), F.col("_slices"))
            )
            table = self._with_slices(table, F.col("_key"))
            table = table.withColumn(
                "_copy", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
            ).drop("_slices")
            condition &= F.col("_slice") == F.col("_copy")
        joined = df.join(
            table.hint("broadcast" if self.small else "merge"), condition, how
        )
        return joined.drop("_key", "_slices", "_slice", "_copy")

    def _with_slices(self, df: DataFrame, key: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(self.crowded), key.eqNullSafe(F.col("_crowded")), "left"
        )
        return joined.withColumn("_slices", F.coalesce("_slices", F.lit(1))).drop(
            "_crowded"
        )
