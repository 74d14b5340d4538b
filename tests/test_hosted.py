"""Tests that in-place queries on hosted files match local results and fetch only the required bytes."""

import math
import os
from functools import partial
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulsegrid.plans import export, publish, retrieval
from pulsegrid.plans.hosted import (
    copy_hosted_tiles,
    prepare_hosting,
    query_hosted_box,
    query_hosted_files,
)
from pulsegrid.region import Region
from pulsegrid.sources.filesystem import Location, S3Access
from pulsegrid.sources.hosted import PUSHDOWN_SETTING, HostedTree
from pulsegrid.sources.remote import Remote
from pulsegrid.sources.row_groups import ROWS_PER_TASK, FileChangedError, RangedParquet
from tests.hosts import FakeHttpServer
from tests.rows import area, row_multiset, parquet_bytes, rectangle, shot, table

FILES = {
    f"lon={x}/lat=0/year={year}/a é.parquet": (x, 0, year)
    for x, year in ((0, 2020), (0, 2021), (50, 2020))
}
TARGET_FILE = min(FILES)
INDEX_SCHEMA = "dir string, lon int, lat int, year int, n_points long"

# Five row groups of ten rows, one per degree of latitude. The third contains NaN and null longitudes.
ROWS = [shot(n % 10 / 2, n // 10 + 0.5, rh95=n) for n in range(50)]
ROWS[21]["longitude"], ROWS[22]["longitude"] = math.nan, None


@pytest.fixture
def site(tmp_path):
    server = FakeHttpServer(tmp_path / "site")
    for name in FILES:
        server.put(name, parquet_bytes("shots", ROWS, row_group_size=10))
    return server


@pytest.fixture
def index(spark):
    return spark.createDataFrame(
        [(f"/{name}", *keys, len(ROWS)) for name, keys in FILES.items()], INDEX_SCHEMA
    )


def chunks_fetched(server: FakeHttpServer) -> set[tuple[str, int, str]]:
    """Return (file, row group, column) for each column chunk that overlaps a requested byte range."""
    fetched = set()
    for name, ranges in server.fetched().items():
        fetched.add((name, None, "footer"))
        for group_index, row_group in enumerate(
            pq.read_metadata(server.folder / name).to_dict()["row_groups"]
        ):
            for chunk in row_group["columns"]:
                start = chunk["dictionary_page_offset"] or chunk["data_page_offset"]
                if any(
                    byte_range.start < start + chunk["total_compressed_size"]
                    and start < byte_range.stop
                    for byte_range in ranges
                ):
                    fetched.add((name, group_index, chunk["path_in_schema"]))
    return fetched


def expected_chunks(row_groups: list[int], *columns: str) -> set[tuple[str, int, str]]:
    names = "longitude", "latitude", *columns
    return {
        (TARGET_FILE, None, "footer"),
        *((TARGET_FILE, group, column) for group in row_groups for column in names),
    }


def test_box_query_prunes_files_row_groups_and_columns(site, index, tmp_path):
    tree = HostedTree.of(site.remote(), index)
    box = Region.box(0.2, 1.2, 2, 2.5)
    df = query_hosted_box(tree, box, [2020], ["rh95", "year"])
    assert not site.fetched()
    assert row_multiset(df) == {(n, 2020): 1 for n in (11, 12, 13, 14, 23, 24)}
    assert chunks_fetched(site) == expected_chunks([1, 2], "rh95")

    assert (
        export.export_subset(
            tree, box, str(tmp_path / "out"), [2020], ["cover"]
        ).count()
        == 6
    )
    assert chunks_fetched(site) == expected_chunks([1, 2], "cover")
    assert (
        retrieval.retrieve(
            tree, Region.box(4, 4, 4.2, 4.2), "2020-07-01", "2020-07-02", "pai"
        ).count()
        == 2
    )
    assert chunks_fetched(site) == expected_chunks([4], "delta_time", "pai")


def test_prepared_store_can_be_queried_and_copied_by_url_alone(spark, tmp_path):
    store = publish.publish_tiled_store(
        table(spark, "shots", [shot(50, 1), shot(1, 1)]), str(tmp_path / "store")
    )
    store.replace(store.index().where("lon = 0"), table(spark, "shots", ROWS))
    server = FakeHttpServer(Path(prepare_hosting(store).removeprefix("file:")))
    tree = HostedTree.open(spark, server.remote())
    _ = server.fetched()
    areas = table(
        spark, "areas", [area("Polygon", [rectangle(0.1, 0.5, 1, 1.1)], years=[2020])]
    )
    assert row_multiset(
        export.export_area_subsets(tree, areas, str(tmp_path / "out"), "pai"),
        "n_points",
    ) == {(2,): 1}
    assert {column for _, _, column in chunks_fetched(server)} == {
        "footer",
        "shotnumber",
        "longitude",
        "latitude",
        "pai",
    }

    copy_tiles = partial(
        copy_hosted_tiles,
        spark,
        server.remote(),
        Region.box(1, 1, 2, 2),
        str(tmp_path / "copies"),
    )
    (first,), (second,) = copy_tiles().collect(), copy_tiles().collect()
    assert (first.status, second.status, second.fetched_bytes) == (
        "copied",
        "present",
        0,
    )
    assert (tmp_path / "copies" / first.object_name).read_bytes() == (
        server.folder / first.object_name
    ).read_bytes()
    store.delete(F.col("rh95") == 3)
    with pytest.raises(ValueError, match="compacted"):
        prepare_hosting(store)


def test_large_file_is_split_and_downstream_filters_are_independent(spark, site, index):
    large_file_index = index.where("lon = 0 AND year = 2020").withColumn(
        "n_points", F.lit(3 * ROWS_PER_TASK)
    )
    df = HostedTree.of(site.remote(), large_file_index).read()
    assert df.select(F.spark_partition_id()).distinct().count() == 3
    assert df.where("rh95 < 5").union(df.where("rh95 >= 45")).count() == 10
    assert row_multiset(df.drop("longitude")) == row_multiset(
        table(spark, "shots", ROWS).drop("longitude")
    )


def test_filter_follows_spark_nan_semantics_with_and_without_pushdown(
    spark, site, index
):
    tree = HostedTree.of(site.remote(), index.where("lon = 50"))
    tree = tree.narrowed(["longitude", "rh95"], F.expr("longitude > 9"))
    assert row_multiset(tree.read(), "rh95") == {(21,): 1}
    spark.conf.set(PUSHDOWN_SETTING, "false")
    try:
        assert row_multiset(tree.read(), "rh95") == {(21,): 1}
    finally:
        spark.conf.unset(PUSHDOWN_SETTING)
    with mock.patch("pulsegrid.sources.hosted.MAX_PATHS_PER_READ", 0):
        assert row_multiset(tree.read(), "rh95") == {(21,): 1}
    assert tree.read(tree.index().limit(0)).collect() == []


@pytest.mark.parametrize("session", ["spark", "nothing_broadcast"])
def test_area_query_fetches_only_intersecting_row_groups(
    spark, site, index, request, session
):
    request.getfixturevalue(session)
    southern_area = area("Polygon", [rectangle(0.1, 0.5, 1, 0.6)], years=[2020])
    areas = [
        southern_area | {"area_id": 1},
        southern_area | {"area_id": 2},
        southern_area | {"area_id": 3, "srid": 3857},
    ]
    areas += [
        area("LineString", [[0.1, 2.1], [1.5, 2.5]], area_id=4, years=[2020]),
        area("Point", [99, 0]),
    ]
    df = query_hosted_files(
        site.remote(), index, table(spark, "areas", areas), ["rh95"]
    )
    assert row_multiset(df) == {
        (area_id, f"/{TARGET_FILE}", n): 1
        for area_id, n in ((1, 1), (1, 2), (2, 1), (2, 2), (4, 23))
    }
    assert chunks_fetched(site) == expected_chunks([0, 2], "rh95")


@pytest.mark.parametrize("damage", ["gone", "cut"])
def test_missing_or_truncated_file_raises(spark, site, index, damage):
    site.put("cut", (site.folder / TARGET_FILE).read_bytes()[:-5])
    broken_index = index.withColumn("dir", F.lit(f"/{damage}")).where("lon = 50")
    with pytest.raises(Exception, match="404|footer"):
        query_hosted_files(
            site.remote(), broken_index, table(spark, "areas", [area("Point", [51, 1])])
        ).collect()


def test_same_size_file_replacement_raises_instead_of_mixing_versions(
    spark, site, index
):
    def build_parquet(latitudes: list[float]) -> bytes:
        points = pa.table({"longitude": [1.0, 1.0], "latitude": latitudes})
        buffer = pa.BufferOutputStream()
        pq.write_table(points, buffer, row_group_size=1, compression="none")
        return buffer.getvalue().to_pybytes()

    old = build_parquet([1.0, 4.0])
    new = build_parquet([4.0, 1.0])
    assert len(old) == len(new)
    site.put(TARGET_FILE, old)
    os.utime(site.folder / TARGET_FILE, (0, 0))
    areas = table(spark, "areas", [area("Point", [1, 1], years=[2020])])
    reader = RangedParquet(site.remote(), TARGET_FILE)
    planned_df = query_hosted_files(site.remote(), index, areas, ["rh95"])

    site.put(TARGET_FILE, new)
    with pytest.raises(FileChangedError, match="during the read"):
        list(reader.read(0, pa.schema({"latitude": pa.float64()})))
    with pytest.raises(Exception, match="after its row groups were chosen"):
        planned_df.collect()


def test_range_read_returns_all_bytes_or_fails_after_retries(tmp_path):
    server = FakeHttpServer(
        tmp_path / "site",
        {("a", 1): "short", ("a", 2): 503, ("a", 3): "timeout", ("a", 4): 403},
    )
    server.put("a", b"0123456789")
    assert (
        server.remote().read("a", 5, 8)
        == FakeHttpServer(server.folder, honours_ranges=False).remote().read("/a", 5, 8)
        == b"567"
    )
    for start, error in enumerate((OSError, OSError, TimeoutError, PermissionError), 1):
        server.fetched()
        with pytest.raises(error, match="store.example/points/a"):
            server.remote().read("a", start, 9)
        assert len(server.fetched()["a"]) == (1 if error is PermissionError else 3)
    with mock.patch("time.monotonic", side_effect=count(step=501)), pytest.raises(
        TimeoutError
    ):
        server.remote().read("a", 5, 8)


def test_s3_reads_share_one_client_with_configured_endpoint_and_credentials(
    spark, tmp_path
):
    # Dummy credentials for testing.
    settings = {
        "endpoint": "s3.example:90",
        "connection.ssl.enabled": "false",
        "access.key": "id",
        "secret.key": "pw",
    }
    settings["bucket.open.aws.credentials.provider"] = (
        "org.apache.hadoop.fs.s3a.AnonymousAWSCredentialsProvider"
    )
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"fs.s3a.{name}", value)
    assert Location.of(session, "s3a://open/x").s3 == S3Access(
        "http://s3.example:90", anonymous=True
    )

    (tmp_path / "closed/x").mkdir(parents=True)
    (tmp_path / "closed/x/a").write_bytes(b"abc")
    fake_fs = pafs.SubTreeFileSystem(str(tmp_path), pafs.LocalFileSystem())
    for s3_access, expected in (
        (None, ("http", "s3.example:90", False, "pw")),
        (
            S3Access("https://other.example/", anonymous=True),
            ("https", "other.example", True, None),
        ),
    ):
        remote = Remote.of(session, "s3://closed/x/", s3_access)
        with mock.patch(
            "pyarrow.fs.S3FileSystem", return_value=fake_fs
        ) as mock_s3_filesystem:
            assert (remote.state("a").size, remote.read("a", 1, 3)) == (3, b"bc")
        (call,) = mock_s3_filesystem.call_args_list
        assert (
            tuple(
                map(
                    call.kwargs.get,
                    ("scheme", "endpoint_override", "anonymous", "secret_key"),
                )
            )
            == expected
        )
        assert "pw" not in repr(remote)
