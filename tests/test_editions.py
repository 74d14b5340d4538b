"""Tests for diffing two editions of the point table."""

from collections import Counter

from pyspark.sql import functions as F

from pulsegrid.plans.editions import diff_editions
from pulsegrid.sources.dataset import Dataset
from tests.rows import row_multiset, shot, table

NAN = float("nan")


def test_diff_compares_multisets_and_changeset_reproduces_new_edition(spark, tmp_path):
    def make_row(offset, **overrides):
        return shot(1, 1, shotnumber=2**60 + offset, **overrides)

    unchanged = [make_row(0, pai=None), make_row(1, rh95=1), make_row(1, rh95=2)]
    old = [
        *unchanged,
        make_row(2),
        make_row(4, pai=None),
        make_row(5),
        make_row(6, rh25=3, rh50=None),
        {**make_row(7), "latitude": 0.0},
    ]
    new = [
        *unchanged[::-1],
        make_row(3),
        make_row(4, pai=-32768, lon=5),
        make_row(5),
        make_row(5),
        make_row(6, rh25=None, rh50=3),
    ]
    old = table(spark, "shots", old)
    new = table(spark, "shots", [*new, {**make_row(7, rh95_a1=9), "latitude": -0.0}])
    report = diff_editions(old, new, str(tmp_path))
    assert {
        (shot_number - 2**60, *rest) for shot_number, *rest in report.collect()
    } == {
        (2, "removed", 1, 0, None),
        (3, "added", 0, 1, None),
        (4, "changed", 1, 1, "pai,lon"),
        (5, "changed", 1, 2, ""),
        (6, "changed", 1, 1, "rh50,rh25"),
    }

    changes = Dataset(spark, str(tmp_path)).read("changes")
    columns = changes.drop("edition").columns
    removed, added = (
        row_multiset(changes.where(changes.edition == edition), *columns)
        for edition in ("old", "new")
    )
    assert row_multiset(old, *columns) - removed + added == row_multiset(new, *columns)


def test_diff_of_identical_editions_is_empty(spark, tmp_path):
    shots = table(spark, "shots", [shot(NAN, 1), shot(1, 1, cover=None)] * 2)
    assert diff_editions(shots, shots, str(tmp_path), "all").collect() == []


def test_large_diff_keeps_rows_per_task_bounded(
    spark, tmp_path, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr("pulsegrid.plans.editions.ROWS_PER_TASK", 50, raising=False)
    old = spark.range(600).selectExpr(
        "greatest(id, 99) AS shotnumber", "id % 7 AS rh95", "id AS cover"
    )
    new = old.selectExpr(
        "IF(cover < 500, shotnumber, -cover) AS shotnumber",
        "6 - rh95 AS rh95",
        "cover + 1 AS cover",
    )
    report = diff_editions(old, new, str(tmp_path), "all")

    expected = [(99, "changed", 100, 100, "cover")]
    expected += [
        (number, "changed", 1, 1, "cover" if number % 7 == 3 else "rh95,cover")
        for number in range(100, 500)
    ]
    expected += [(number, "removed", 1, 0, None) for number in range(500, 600)]
    expected += [(-number, "added", 0, 1, None) for number in range(500, 600)]
    rows = report.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row[:-1] for row in rows) == sorted(expected)
    assert max(Counter(row.task for row in rows).values()) <= 100
