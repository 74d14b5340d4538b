"""Naming helpers for directories, exports and catalog items."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.columns import ColumnOrName

MAX_NAME_BYTES = 255

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_LABEL_CHARS = 120


@dataclass(frozen=True)
class Edition:
    """A dataset edition, defined by the prefix and suffix of its bucket objects and the URL they are served from.

    Methods return expressions over the ``object_name`` column.
    """

    prefix: str
    suffix: str
    base_url: str

    @property
    def asset_key(self) -> str:
        """The edition's root directory name, used as the data file's asset key in catalog items."""
        return self.prefix.rstrip("/").rpartition("/")[2] or "data"

    def is_data_file(self) -> Column:
        name = F.col("object_name")
        return name.startswith(self.prefix) & name.endswith(self.suffix)

    def item_id(self) -> Column:
        """Return the path after the prefix, up to the first dot, with slashes replaced by underscores."""
        relative_path = F.substr("object_name", F.lit(len(self.prefix) + 1))
        return F.substring_index(F.translate(relative_path, "/", "_"), ".", 1)

    def folder(self) -> Column:
        """Return the directory after the prefix, such as ``/lon=15/lat=5/year=2020``; empty at the edition root."""
        return parent_folder(
            F.concat(F.lit("/"), F.substr("object_name", F.lit(len(self.prefix) + 1)))
        )

    def href(self) -> Column:
        return F.concat(F.lit(self.base_url), F.col("object_name"))


def partition_path(keys: Sequence[str]) -> Column:
    """Build a row's relative Hive-style partition path, such as ``lon=-5/lat=40/year=2020``."""
    values = (
        F.coalesce(F.col(key).cast("string"), F.lit(_HIVE_DEFAULT_PARTITION))
        for key in keys
    )
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{key}="), value) for key, value in zip(keys, values))
    )


def export_name(kind: str, keys: Sequence[str]) -> Column:
    """Build a flat name for an exported partition, such as ``tile_lon=15_lat=5_year=2020``."""
    return F.concat(F.lit(f"{kind}_"), F.translate(partition_path(keys), "/", "_"))


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of a path before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def is_safe_relative_path(path: str) -> Column:
    """Check that a path is relative and every segment is a valid, non-hidden file name."""

    def is_safe_segment(segment: Column) -> Column:
        return segment.rlike(r"\A(?![._])[^:\\\p{Cntrl}]+\z") & (
            F.octet_length(segment) <= MAX_NAME_BYTES
        )

    return F.forall(F.split(path, "/"), is_safe_segment)


def extract_partition_value(path: ColumnOrName, key: str) -> Column:
    """Extract the integer from the first ``key=N`` path segment, or return null."""
    return F.regexp_extract(path, rf"(?:^|/){key}=(-?[0-9]+)(?:/|\z)", 1).try_cast(
        "int"
    )


def safe_file_name(label: ColumnOrName, unique_key: ColumnOrName) -> Column:
    """Build a short, portable file name from a sanitised label, with a hash suffix for uniqueness."""
    slug = F.regexp_replace(F.regexp_replace(label, "[^A-Za-z0-9-]+", "_"), "^_", "")
    return F.concat(
        F.left(slug, F.lit(_MAX_LABEL_CHARS)), F.lit("-"), F.md5(unique_key)
    )
