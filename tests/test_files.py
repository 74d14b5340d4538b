"""Tests for buckets of real files: breadth-first listing, footer summaries and GeoParquet reads."""

import json
import math
import struct
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pulsegrid.plans import publish
from pulsegrid.sources import listing
from pulsegrid.sources.listing import list_objects
from tests.hosts import FakeHttpServer
from tests.rows import row_multiset, table


def test_skewed_directory_tree_is_listed_in_parallel(spark, tmp_path):
    names = [f"v1/lon=0/lat={n % 8}/year={n // 8}/a +%é.parquet" for n in range(64)]
    names += ["v1/top.parquet", "v1/lon=5/a/b/c/deep.parquet"]
    hidden_names = ["v1/_drafts/a.parquet", "v1/lon=0/.a.parquet"]
    for size, name in enumerate(
        [*names, *hidden_names, "v1/lon=0/a.txt", "v2/a.parquet"]
    ):
        FakeHttpServer(tmp_path).put(name, bytes(size))

    with mock.patch.object(
        listing, "_children", wraps=listing._children
    ) as children_spy:
        objects = list_objects(spark, str(tmp_path), "v1/", ".parquet")
    assert row_multiset(objects, "size_bytes", "object_name") == dict.fromkeys(
        enumerate(names), 1
    )
    dirs_per_task = row_multiset(
        children_spy.call_args_list[3]
        .args[0]
        .select(F.spark_partition_id().alias("task"))
    )
    assert len(dirs_per_task) == 4 and max(dirs_per_task.values()) < 32
    assert row_multiset(
        list_objects(spark, str(tmp_path), "v1/_drafts", hidden=True), "object_name"
    ) == {(hidden_names[0],): 1}
    assert list_objects(spark, str(tmp_path), "v3/").isEmpty()
    with pytest.raises(FileNotFoundError):
        list_objects(spark, str(tmp_path / "mistyped"))


def write_geoparquet(path, columns, primary_column, **column_metadata):
    geo = {
        "version": "1.1.0",
        "primary_column": primary_column,
        "columns": {primary_column: {"encoding": "WKB", **column_metadata}},
    }
    pq.write_table(
        pa.table(columns).replace_schema_metadata({"geo": json.dumps(geo)}),
        path,
        row_group_size=2,
    )


def encode_wkb_points(*positions):
    return [struct.pack("<BIdd", 1, 1, x, y) for x, y in positions]
