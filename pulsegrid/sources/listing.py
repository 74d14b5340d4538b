"""Recursively list a bucket or directory as a DataFrame.

The tree is traversed breadth-first. Directories found at each level are materialized and repartitioned across the
next level's tasks. This preserves parallelism when files are skewed toward one top-level directory and limits
recomputation after an executor failure to its share of one level. Only directory counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, chain
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.sources.filesystem import Location
from pulsegrid.staging import (
    materialize_as_parquet_with_metrics,
    spread,
    target_parallelism,
)

FOLDERS_PER_TASK = 2000

_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "millis": pa.int64(),
    }
)


def object_name(bucket_uri: str) -> Column:
    """Return the path of each scanned row's source file, relative to its bucket."""
    encoded_path = F.regexp_replace("_metadata.file_path", "^[^:]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(urlsplit(bucket_uri).path) + 2))


def list_objects(
    spark: SparkSession,
    bucket: str | Location,
    prefix: str = "",
    suffix: str = "",
    hidden: bool = False,
) -> DataFrame:
    """Recursively list the ``object_name``, ``size_bytes`` and ``modified_at`` of files under a bucket prefix.

    File contents are not read. Names starting with a dot or an underscore are skipped unless ``hidden`` is set. The
    prefix may be missing, but the bucket must exist so that a typo is not mistaken for an empty bucket.
    """
    root = bucket if isinstance(bucket, Location) else Location.of(spark, bucket)
    fs, path = root.open()
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        raise FileNotFoundError(f"There is no folder {root.uri}.")
    prefix_df = spark.range(1, numPartitions=1).select(
        F.lit(prefix.strip("/")).alias("path")
    )
    return _list_files_recursively(prefix_df, root, suffix, hidden)


def list_folders(
    folders: DataFrame, root: Location, suffix: str = "", hidden: bool = False
) -> DataFrame:
    """Like ``list_objects``, but list only under each relative ``path``. Missing directories are treated as empty."""
    return _list_files_recursively(
        spread(folders.select("path"), "path"), root, suffix, hidden
    )


def _list_files_recursively(
    frontier_df: DataFrame, root: Location, suffix: str, hidden: bool
) -> DataFrame:
    file_dfs = []
    while True:
        level_df, metrics = materialize_as_parquet_with_metrics(
            _children(frontier_df, root, suffix, hidden), n=F.count_if("is_folder")
        )
        file_dfs.append(level_df.where("NOT is_folder"))
        if not metrics["n"]:
            break
        num_partitions = max(
            min(metrics["n"], target_parallelism(level_df)),
            math.ceil(metrics["n"] / FOLDERS_PER_TASK),
        )
        frontier_df = (
            level_df.where("is_folder")
            .select("path")
            .repartition(num_partitions, "path")
        )
    return reduce(DataFrame.union, file_dfs).selectExpr(
        "path AS object_name", "size_bytes", "timestamp_millis(millis) AS modified_at"
    )


def _children(
    folders: DataFrame, root: Location, suffix: str, hidden: bool
) -> DataFrame:
    def should_include(info: pafs.FileInfo) -> bool:
        is_candidate = (
            info.path.endswith(suffix)
            if info.is_file
            else info.type == pafs.FileType.Directory
        )
        return is_candidate and (hidden or not info.base_name.startswith((".", "_")))

    def list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = root.open()
        paths = (
            f"{root_path}/{path}".rstrip("/")
            for batch in batches
            for path in batch["path"].to_pylist()
        )
        listings = (
            fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
            for path in paths
        )
        for infos in batched(
            filter(should_include, chain.from_iterable(listings)), _ENTRIES_PER_BATCH
        ):
            rows = (
                (
                    i.path[len(root_path) + 1 :],
                    not i.is_file,
                    i.size,
                    i.mtime_ns and i.mtime_ns // 10**6,
                )
                for i in infos
            )
            yield pa.record_batch(list(map(list, zip(*rows))), _ENTRY_SCHEMA)

    return folders.mapInArrow(
        list_children, "path string, is_folder boolean, size_bytes long, millis long"
    )
