"""Compute a shot-level diff between two editions of the point table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.columns import quoted, row_digest
from pulsegrid.operators.filters import Columns, resolve_columns
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.operators.sparse_join import split_by_keys
from pulsegrid.session import scoped_settings
from pulsegrid.sources.dataset import Dataset
from pulsegrid.sources.store import Source, read_all
from pulsegrid.staging import materialize, target_parallelism

# Target number of rows or unpivoted values that one task groups or sorts. Larger editions use more tasks.
ROWS_PER_TASK = 500_000


def diff_editions(
    old: Source, new: Source, out_dir: str, columns: Columns = "reduced"
) -> DataFrame:
    """Write the change set, and report each shot number whose rows differ in the given columns.

    The ``changes`` table contains all rows for those shot numbers, tagged with their source ``edition``. Null
    equals null and NaN equals NaN, and each shot number's rows are compared as a multiset. Change detection
    shuffles only one digest per shot number.

    The report classifies each shot number as added, removed or changed, and for changed ones lists the columns
    whose value sets differ. Only changed shot numbers with multiple rows in an edition are unpivoted.
    """
    old, new = read_all(old), read_all(new)
    requested_cols = {"shotnumber", *resolve_columns(old.columns, columns)}
    compare_cols = [name for name in old.columns if name in requested_cols]
    old, new = (
        df.select(F.lit(name).alias("edition"), *compare_cols)
        for name, df in (("old", old), ("new", new))
    )
    combined = old.union(new)
    is_new = F.col("edition") == "new"

    digest_delta = F.sum(F.when(is_new, 1).otherwise(-1) * row_digest(compare_cols))
    counts = F.count_if(~is_new).alias("n_old"), F.count_if(is_new).alias("n_new")
    diff_keys = (
        combined.groupBy("shotnumber")
        .agg(digest_delta.alias("balance"), *counts)
        .where("balance != 0")
        .drop("balance")
    )
    dataset = Dataset(old.sparkSession, out_dir)
    with scoped_settings(
        old.sparkSession, _shuffle_settings(combined, combined.count())
    ):
        diff_lookup = SkewAwareLookup.of(
            diff_keys.withColumn("n_rows", F.expr("n_old + n_new")),
            "shotnumber",
            "n_rows",
        )
        if not diff_lookup.small:
            combined, _ = split_by_keys(
                combined, diff_lookup.select().table, diff_lookup.table.count()
            )
        salt = F.struct(*compare_cols)
        changes = dataset.save(
            "diff", changes=diff_lookup.select().join(combined, salt, "left_semi")
        ).read("changes")

        changed_lookup = diff_lookup.where(F.expr("n_old > 0 AND n_new > 0"))
        paired_rows, duplicate_key_rows = (
            changed_lookup.where(count_filter).select().join(changes, salt, "left_semi")
            for count_filter in (F.col("n_rows") == 2, F.col("n_rows") > 2)
        )
        column_diffs, duplicate_key_rows = materialize(
            _diff_row_pairs(paired_rows, compare_cols)
        ), materialize(duplicate_key_rows)
    column_diffs = column_diffs.union(
        _find_differing_columns(duplicate_key_rows, compare_cols)
    )

    change_type = (
        F.when(F.col("n_old") == 0, "added")
        .when(F.col("n_new") == 0, "removed")
        .otherwise("changed")
    )
    changed_cols = F.concat_ws(
        ",", F.transform("positions", lambda position: F.lit(compare_cols)[position])
    )
    report = diff_lookup.table.repartition(
        _task_count(changes, diff_lookup.table.count()), "shotnumber"
    )
    return report.join(column_diffs.hint("merge"), "shotnumber", "left").select(
        "shotnumber",
        change_type.alias("change"),
        "n_old",
        "n_new",
        F.when(change_type == "changed", changed_cols).alias("changed_columns"),
    )


def _diff_row_pairs(df: DataFrame, compare_cols: list[str]) -> DataFrame:
    """Return the ``positions`` of differing columns for shot numbers with exactly one row in each edition."""
    old, new = (
        df.where(F.col("edition") == name).alias(name) for name in ("old", "new")
    )
    diff_exprs = (
        f"IF(old.{name} <=> new.{name}, NULL, {i})"
        for i, name in enumerate(map(quoted, compare_cols))
    )
    pairs = old.join(new.hint("merge"), F.expr("old.shotnumber = new.shotnumber"))
    return pairs.selectExpr(
        "old.shotnumber", f"array_compact(array({', '.join(diff_exprs)})) AS positions"
    )


def _find_differing_columns(df: DataFrame, compare_cols: list[str]) -> DataFrame:
    """For each shot number, return the ``positions`` of columns with a value that appears in only one edition."""
    n_values = df.count() * len(compare_cols)
    dtypes = dict(df.dtypes)
    # Partition by all compared columns to colocate equal rows from both editions and spread skewed keys across tasks.
    df = df.repartition(_task_count(df, n_values), *compare_cols)
    # Adding zero normalizes -0.0 to 0.0. The two are equal but would cast to different strings.
    string_cols = (
        (F.col(name) + 0.0 if dtypes[name] == "double" else F.col(name)).cast("string")
        for name in compare_cols
    )
    unpivoted = df.select(
        "shotnumber",
        "edition",
        F.posexplode(F.array(*string_cols)).alias("position", "value"),
    )
    is_new = F.col("edition") == "new"
    distinct_values = unpivoted.groupBy("shotnumber", "position", "value").agg(
        (F.min(is_new) == F.max(is_new)).alias("one_sided")
    )
    positions = F.sort_array(F.collect_set("position")).alias("positions")
    with scoped_settings(df.sparkSession, _shuffle_settings(df, n_values)):
        return materialize(
            distinct_values.where("one_sided").groupBy("shotnumber").agg(positions)
        )


def _task_count(df: DataFrame, n_rows: int) -> int:
    return max(target_parallelism(df), math.ceil(n_rows / ROWS_PER_TASK))


def _shuffle_settings(df: DataFrame, n_rows: int) -> dict[str, object]:
    """Return AQE settings that scale the number of shuffle partitions, rather than their size, with the row count."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            n_partitions, _task_count(df, n_rows)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
