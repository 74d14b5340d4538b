"""Compute running totals over a whole table without shuffling its rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulsegrid.staging import materialize_as_parquet


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a column for each entry in ``values``, holding its sum over all preceding rows in ``order_by`` order.

    The rows are range-partitioned and materialized so that the partitions cannot change when a task is retried. Only
    the partition sums are gathered in one task and broadcast: at most one row per shuffle partition.
    """
    partitioned = materialize_as_parquet(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = sums.withColumns(
        {
            name: _exclusive_prefix_sum(F.col(name), Window.orderBy("_range"))
            for name in values
        }
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    prefix_sums = {
        name: F.col(name) + _exclusive_prefix_sum(value, partition_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
