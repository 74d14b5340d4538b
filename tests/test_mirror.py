"""Tests for mirroring synthetic files: exact copies, minimal downloads and no partial files after a failure."""

import hashlib
import os
from random import Random

import pytest

from pulsegrid.plans.export import ConfirmationRequired
from pulsegrid.plans.mirror import digest_files, mirror_files, mirror_tiles
from pulsegrid.sources.remote import Remote
from pulsegrid.staging import materialize
from tests.hosts import FakeHttpServer
from tests.rows import snapshot_files
from tests.stops import SimulatedCrash, stop_after_writing

CHUNK_SIZE = 100
LARGE_CONTENT = Random(1).randbytes(10 * CHUNK_SIZE + 7)
SOURCE_FILES = dict.fromkeys(
    ["é x/same.gz", "flipped", "cut", "longer", "new"], LARGE_CONTENT
) | {"small": b"ab", "empty": b""}
DESTINATION_FILES = {
    "é x/same.gz": LARGE_CONTENT,
    "flipped": LARGE_CONTENT[:350]
    + bytes([LARGE_CONTENT[350] ^ 1])
    + LARGE_CONTENT[351:],
    "cut": LARGE_CONTENT[:870],
    "longer": LARGE_CONTENT + b"more",
    "small": b"",
    "gone": b"kept",
    "resized": b"kept",
    "unlisted": b"kept",
}


def listing(spark, sizes):
    return spark.createDataFrame(
        list(sizes.items()), "object_name string, size_bytes long"
    )


def read_mirrored_files(directory):
    contents = {
        str(path.relative_to(directory)): content
        for path, (_, content) in snapshot_files(directory).items()
    }
    return {
        name: content
        for name, content in contents.items()
        if not name.startswith("_mirror/")
    }


@pytest.fixture
def site(tmp_path):
    server = FakeHttpServer(tmp_path / "site")
    existing_mirror = FakeHttpServer(tmp_path / "mirror")
    for name, content in (SOURCE_FILES | {"resized": b"12345"}).items():
        server.put(name, content)
    for name, content in DESTINATION_FILES.items():
        existing_mirror.put(name, content)
    return server


def test_mirror_with_manifest_fetches_only_missing_or_corrupt_chunks(
    spark, site, tmp_path
):
    out = tmp_path / "mirror"
    sizes = {name: len(content) for name, content in SOURCE_FILES.items()}
    files = listing(spark, sizes | {"gone": 4, "resized": 4, "../up": 1})
    manifest = digest_files(files, Remote.of(spark, str(site.folder)), CHUNK_SIZE)
    before = snapshot_files(out)
    report = {
        row.object_name: row
        for row in mirror_files(
            files, site.remote(), str(out), manifest, CHUNK_SIZE
        ).collect()
    }

    assert {name: row.status for name, row in report.items()} == {
        "é x/same.gz": "present",
        **dict.fromkeys(["flipped", "cut", "longer", "small"], "repaired"),
        **dict.fromkeys(["new", "empty"], "copied"),
        **{"gone": "absent", "resized": "wrong_size", "../up": "failed"},
    }
    assert read_mirrored_files(out) == DESTINATION_FILES | SOURCE_FILES and not list(
        out.glob("_mirror/chunks*")
    )
    assert snapshot_files(out)[out / "é x/same.gz"] == before[out / "é x/same.gz"]
    for name, row in report.items():
        expected = (
            (hashlib.sha256(SOURCE_FILES[name]).hexdigest(), f"file:{out}/{name}")
            if name in SOURCE_FILES
            else (None, None)
        )
        assert (row.sha256, row.path) == expected
    offsets = {
        name: [byte_range.start for byte_range in ranges]
        for name, ranges in site.fetched().items()
    }
    assert offsets == {
        "flipped": [300],
        "cut": [800, 900, 1000],
        "new": list(range(0, 1001, CHUNK_SIZE)),
        "small": [0],
    }
    assert report["cut"].fetched_bytes == 207


def test_failures_preserve_existing_files_and_reruns_fetch_incrementally(
    spark, site, tmp_path
):
    out = tmp_path / "mirror"
    files = listing(spark, dict.fromkeys(["flipped", "cut", "new"], len(LARGE_CONTENT)))

    def run_mirror():
        report = mirror_files(
            files, site.remote(attempts=1), str(out), None, CHUNK_SIZE
        )
        return dict(report.select("object_name", "status").collect())

    site.faults = {("cut", 900): "timeout", ("new", 0): "short"}
    assert run_mirror() == {"flipped": "repaired", "cut": "timed_out", "new": "failed"}
    assert read_mirrored_files(out) == DESTINATION_FILES | {"flipped": LARGE_CONTENT}

    site.faults, _ = {}, site.fetched()
    assert run_mirror() == {"flipped": "present", "cut": "repaired", "new": "copied"}
    assert {name: len(ranges) for name, ranges in site.fetched().items()} == {
        "cut": 3,
        "new": 11,
    }

    site.put("new", LARGE_CONTENT[::-1])
    os.utime(site.folder / "new", (1, 1))
    assert run_mirror() == {"flipped": "present", "cut": "present", "new": "repaired"}
    assert (
        list(site.fetched()) == ["new"]
        and read_mirrored_files(out)["new"] == LARGE_CONTENT[::-1]
    )


def test_checksum_mismatch_is_rejected_and_crash_recovery_leaves_no_chunks(
    spark, site, tmp_path
):
    out = tmp_path / "fresh"
    files = listing(spark, {"new": len(LARGE_CONTENT), "small": 2})
    manifest = materialize(
        digest_files(files, Remote.of(spark, str(site.folder)), CHUNK_SIZE)
    )
    site.put("small", b"xy")
    with pytest.raises(SimulatedCrash), stop_after_writing("report"):
        mirror_files(
            files, site.remote(), str(out), manifest, CHUNK_SIZE, bytes_per_commit=600
        )
    report = mirror_files(
        files, site.remote(), str(out), manifest, CHUNK_SIZE, bytes_per_commit=600
    )
    assert (
        "manifest" in report.where("object_name = 'small'").first().error
        and report.count() == 2
    )
    assert read_mirrored_files(out) == {"new": LARGE_CONTENT} and not list(
        out.glob("_mirror/chunks*")
    )


def test_mirror_tiles_copies_raw_files_after_size_confirmation(spark, site, tmp_path):
    selection = spark.createDataFrame(
        [("/new", 6), ("/new", 6), ("/small", 5)], "dir string, n_points long"
    )
    with pytest.raises(ConfirmationRequired, match="2 selected files hold 11 points"):
        mirror_tiles(selection, site.remote(), str(tmp_path / "tiles"), limit=10)
    assert not (tmp_path / "tiles").exists() and not site.fetched()
    mirror_tiles(
        selection, site.remote(), str(tmp_path / "tiles"), confirmed=True, limit=10
    )
    assert read_mirrored_files(tmp_path / "tiles") == {
        "new": LARGE_CONTENT,
        "small": b"ab",
    }
