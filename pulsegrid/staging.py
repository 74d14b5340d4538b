"""Checkpointing helpers, and size checks that guard every broadcast and collect."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pulsegrid.functions.columns import quoted
from pulsegrid.session import (
    CODEGEN_SETTINGS,
    is_single_machine,
    scoped_settings,
    new_scratch_path,
    ensure_checkpoint_dir,
)

BROADCAST_SETTING = "spark.pulsegrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

_WORD_BYTES = 8
_HASH_ENTRY_BYTES = 32

_staged_paths: ContextVar[list[str]] = ContextVar("staged_paths")


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    with scoped_settings(frame.sparkSession, CODEGEN_SETTINGS):
        return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet, so that downstream reads of wide rows benefit from column pruning."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "staged")
    with scoped_settings(spark, CODEGEN_SETTINGS):
        frame.write.parquet(path)
    _staged_paths.get([]).append(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables staged within this context. Write or collect any results before it exits."""
    token = _staged_paths.set(paths := [])
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


def materialize_as_parquet_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame as Parquet and compute global aggregates in the same pass."""
    observation = Observation()
    observed = frame.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize_as_parquet(observed), observation.get


def run_for_side_effects(frame: DataFrame) -> None:
    """Execute a DataFrame whose tasks write files, and discard its rows."""
    frame.write.format("noop").mode("append").save()


def estimate_hash_table_bytes(frame: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate that estimates the hash table size of the rows matching ``condition`` (default: all)."""
    fixed_bytes = _HASH_ENTRY_BYTES + _WORD_BYTES * len(frame.columns)
    variable_sizes = (
        _variable_width_bytes_sql(quoted(f.name), f.dataType)
        for f in frame.schema
        if _is_variable_width(f.dataType)
    )
    return F.expr(
        f"coalesce(sum(IF({condition}, {' + '.join([f'{fixed_bytes}L', *variable_sizes])}, 0)), 0)"
    )


def fits_broadcast(frame: DataFrame, measured_bytes: int) -> bool:
    return measured_bytes <= _get_broadcast_threshold(frame)


def max_broadcast_rows(frame: DataFrame, n_columns: int) -> int:
    """Return how many rows of ``n_columns`` numeric columns fit within the session's broadcast threshold."""
    return _get_broadcast_threshold(frame) // (
        _HASH_ENTRY_BYTES + _WORD_BYTES * n_columns
    )


def prepare_join_side(frame: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and hint a broadcast or sort-merge join based on its measured size.

    Spark's size estimate can be far off after an explode or an aggregation. If it is too high, the large side is
    shuffled before adaptive query execution can switch to a broadcast join.
    """
    materialized, metrics = materialize_with_metrics(
        frame, size=estimate_hash_table_bytes(frame)
    )
    return materialized.hint(
        "broadcast" if fits_broadcast(frame, metrics["size"]) else "merge"
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small config or metadata table, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows


def target_parallelism(frame: DataFrame) -> int:
    """Return the task count needed to use all cores, allowing for cluster executors that have not started yet."""
    spark = frame.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores ahead of compute-intensive work."""
    return frame.repartition(target_parallelism(frame), *keys)


def with_column_evaluated_once(
    frame: DataFrame, name: str, expr: Column | str
) -> DataFrame:
    """Add an expensive column or SQL expression so that it is evaluated only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter that references it.
    """
    return frame.withColumn(
        name, F.explode(F.array(F.expr(expr) if isinstance(expr, str) else expr))
    )


def with_optimization_barrier(frame: DataFrame) -> DataFrame:
    """Add a barrier that blocks predicate pushdown and whole-stage codegen, leaving the rows unchanged."""
    return frame.observe(f"rows_{uuid.uuid4().hex}", F.count(F.lit(1)))


def _get_broadcast_threshold(frame: DataFrame) -> int:
    return int(
        frame.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _is_variable_width(data_type: DataType) -> bool:
    return isinstance(data_type, (StringType, BinaryType, ArrayType, StructType))


def _variable_width_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_sizes = (
            _variable_width_bytes_sql(f"{expr}.{quoted(f.name)}", f.dataType)
            for f in data_type
            if _is_variable_width(f.dataType)
        )
        return " + ".join([str(_WORD_BYTES * (len(data_type) + 1)), *field_sizes])
    if not isinstance(data_type, ArrayType):
        return f"coalesce(octet_length({expr}), 0)"
    size_sql = f"(array_size({expr}) + 2L) * {_WORD_BYTES}"
    if _is_variable_width(data_type.elementType):
        size_sql = f"aggregate({expr}, {size_sql}, (total, element) -> total + {_variable_width_bytes_sql('element', data_type.elementType)})"
    return f"coalesce({size_sql}, 0)"
