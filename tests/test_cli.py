"""End-to-end CLI tests, from raw data ingestion to catalog creation."""

import pyarrow.parquet as pq
import pytest

from pulsegrid.cli import COMMANDS, main
from tests.awkward import PROBES
from tests.rows import area, arrow_table, canopy_row, height_row, shot, site


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and "--save" in capsys.readouterr().out


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its rows. ``@`` expands to the test data directory."""
    inputs = {
        "raw_heights": [height_row(1), height_row(2, longitude=-9.0)],
        "raw_canopy": [canopy_row(1)],
        "shots": [shot(0.5, 0.5, lon=20)] * 2,
        "areas": [area("Point", [0.5, 0.5])],
        "sites": [site(0.5, 0.5, 0.1)],
        "probes": PROBES[1:2],
        "bucket_objects": [{"object_name": "note.txt", "size_bytes": 2}],
    }
    for name, rows in inputs.items():
        pq.write_table(arrow_table(name, rows), tmp_path / name)
    (tmp_path / "note.txt").write_text("hi")

    def run_command(command):
        result_path = tmp_path / f"result-{len(list(tmp_path.glob('result-*')))}"
        main(
            [*command.replace("@", f"{tmp_path}/").split(), "--save", str(result_path)]
        )
        return pq.read_table(result_path).to_pylist()

    return run_command


def test_ingest_export_and_catalog_commands(run, tmp_path):
    assert (
        len(run("ingest --heights @raw_heights --canopy @raw_canopy --out @store")) == 2
    )
    exported = run(
        "export-box --points @store --geometry 1,2,2,3 --columns shotnumber cover --out @box"
    )
    assert exported == [{"shotnumber": 1, "cover": 4200}]
    point = '{"type":"Point","coordinates":[1.9,2.9]}'
    assert run(
        f"retrieve --points @store --geometry {point} --start 2020-07-31 --columns rh95"
    ) == [{"rh95": 1.5}]

    run("geoparquet --points @store --out @bucket")
    catalog_command = "catalog --bucket @bucket --prefix data/version=1/ --base-url https://store.example --out @catalog"
    items = run(catalog_command)
    assert sorted(map(str, run(f"{catalog_command} --footers"))) == sorted(
        map(str, items)
    )
    assert sorted(item["xmin"] for item in items) == [-9, 1.5]
    assert all(
        item["size_bytes"] == (tmp_path / "bucket" / item["object_name"]).stat().st_size
        for item in items
    )
    (tmp_path / "bucket" / items[0]["object_name"]).touch()
    assert sorted(item["action"] for item in run(f"{catalog_command} --refresh")) == [
        "kept",
        "updated",
    ]
    assert [
        file["status"]
        for file in run("audit --catalog @catalog --bucket @bucket --prefix data/")
    ] == ["ok", "ok"]
    assert [
        file["n_scanned"] for file in run("inventory --bucket @bucket/data/version=1")
    ] == [0, 0]
    partitions = run(
        "compact --bucket @bucket --prefix data/version=1/ --out @compacted"
    )
    assert [partition["n_files_after"] for partition in partitions] == [1, 1]


def test_store_maintenance_and_query_commands(run):
    def get_sorted_values(command, column):
        return sorted(row[column] for row in run(command))

    assert get_sorted_values("publish --points @shots --out @store", "lon") == [20]
    assert get_sorted_values("repair --store @store", "true_lon") == [0]
    assert get_sorted_values("dedupe --points @store --out @store", "n_kept") == [1]
    assert get_sorted_values(
        "merge --heights @raw_heights --canopy @raw_canopy --store @store", "n_after"
    ) == [1, 2]
    assert get_sorted_values("tidy --store @store", "n_points") == [1, 1, 2, 2]
    assert get_sorted_values(
        "export-tiles --points @store --geometry=-9,1,-8,2 --out @tiles", "lon"
    ) == [-10]
    assert get_sorted_values(
        "export-areas --points @store --areas @areas --out @subsets", "n_points"
    ) == [1]
    assert get_sorted_values(
        "relayout --points @shots --to named,1,1,month --out @monthly", "tile"
    ) == ["000E_00N"]
    assert get_sorted_values(
        "spacetime --points @monthly --layout named,1,1,month --probes @probes",
        "longitude",
    ) == [0.5, 0.5]
    assert get_sorted_values(
        "retract --store @store --where shotnumber=1", "n_points"
    ) == [1, 1]
    assert get_sorted_values(
        "retrieve-areas --points @monthly/data/version=1 --areas @areas", "rh95"
    ) == [1.5, 1.5]


def test_digest_and_mirror_commands(run):
    source_args = "--listing @bucket_objects --base-url file:@ --suffix .txt"
    assert [chunk["stop"] for chunk in run(f"digest {source_args}")] == [2]
    assert [
        file["status"]
        for file in run(f"mirror {source_args} --manifest @result-0 --out @mirror")
    ] == ["copied"]


def test_index_serve_export_and_diff_external_dataset(run):
    run("ingest --heights @raw_heights --canopy @raw_canopy --out @store")
    points_args = "--points @store/data/version=1"
    assert [file["status"] for file in run(f"index {points_args} --out @index")] == [
        "ok",
        "ok",
    ]
    served = run(
        f"serve {points_args} --index @index --areas @areas --sites @sites --out @served"
    )
    assert {(request["kind"], request["n_stored"]) for request in served} == {
        ("site", 1),
        ("list", 1),
    }
    exported = run(
        f"export-selection {points_args} --index @index --selection @result-1 --out @tiles"
    )
    assert [tile["action"] for tile in exported] == ["added", "added"]
    host_args = "--base-url @store/data/version=1 --tiles @result-1"
    assert run(f"hosted-box {host_args} --geometry 1,2,2,3 --columns cover") == [
        {"cover": 4200}
    ]
    assert len(run("host --store @store")) == 2
    assert run("hosted-areas --base-url @store/data --areas @areas") == []
    assert [
        file["status"]
        for file in run(f"mirror-tiles {host_args} --geometry 1,2,2,3 --out @copies")
    ] == ["copied"]
    changes = run("diff --points @shots --new @tiles --out @changes")
    assert sorted(change["change"] for change in changes) == [
        "added",
        "added",
        "removed",
    ]


def test_invalid_arguments_exit_with_error_message(spark, small_dir, tmp_path, capsys):
    for command, message in (
        (
            f"export-box --points {small_dir}/shots.parquet --geometry 2,0,1,1 --out {tmp_path}",
            "xmin <= xmax",
        ),
        (f"query --name nonsense --data-dir {small_dir}", "tile_density"),
    ):
        with pytest.raises(SystemExit):
            main(command.split())
        assert message in capsys.readouterr().err
