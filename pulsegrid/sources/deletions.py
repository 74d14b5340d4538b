"""Deletion vectors: bitmaps of the logically deleted rows in a Parquet file.

A row's *address* is its file path and row index. A vector is stored as one row per 64-bit word with at least one
deletion, so deleting a row writes one small record instead of rewriting the data file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.operators.sparse_join import sparse_join

ROW_ADDRESS_COLUMNS = ("_file", "_row")

_WORD = "shiftright(_row, 6)"
_BIT = "shiftleft(1L, int(_row % 64))"


def with_row_addresses(df: DataFrame, depth: int) -> DataFrame:
    """Add row address columns to a scan. Files are identified by their last ``depth`` path segments."""
    relative_path = F.substring_index("_metadata.file_path", "/", -depth)
    return df.withColumns(
        {"_file": relative_path, "_row": F.col("_metadata.row_index")}
    )


def build_deletion_vectors(
    deleted_df: DataFrame, existing_vectors_df: DataFrame | None, *file_columns: str
) -> DataFrame:
    """Build vectors from row addresses and merge in any existing ones. ``file_columns`` must be constant per file."""
    words_df = deleted_df.selectExpr(
        *file_columns, "_file", f"{_WORD} AS _word", f"{_BIT} AS _bits"
    )
    merged_df = (
        words_df
        if existing_vectors_df is None
        else words_df.union(existing_vectors_df.select(*words_df.columns))
    )
    return merged_df.groupBy(*file_columns, "_file", "_word").agg(
        F.bit_or("_bits").alias("_bits")
    )


def apply_deletion_vectors(df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Filter out deleted rows by address. Only rows near a deleted row may be shuffled, and usually none are."""
    words_df = vectors_df.select("_file", "_word", "_bits")
    joined_df = sparse_join(
        df.withColumn("_word", F.expr(_WORD)), words_df, ["_file", "_word"], "left"
    )
    return joined_df.where(f"coalesce(_bits, 0) & {_BIT} = 0").select(*df.columns)
