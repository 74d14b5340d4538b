"""Tests for connected components that span many blocks and for hot keys that hold a third of all rows."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsegrid.functions.grid import packed_sql
from pulsegrid.operators import cell_join, salting
from pulsegrid.operators.components import label_components, solve_block
from pulsegrid.operators.lookup import SkewAwareLookup
from pulsegrid.operators.nearest import nearest_shots
from pulsegrid.operators.polygons import points_outside_areas
from pulsegrid.operators.proximity import repeat_footprints
from tests.rows import DAY, MID_2020, shot, site, table


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_solve_block_matches_reference_implementation(edges):
    relabelled = solve_block(pa.table(list(zip(*edges)), names=["a", "b"])).to_pydict()
    expected = connected_components(range(31), edges)
    assert dict(zip(relabelled["node"], relabelled["root"])) == {
        node: root for node, root in expected.items() if node != root
    }


def test_components_merge_across_all_block_sizes(spark):
    rng = random.Random(3)
    coords = [
        (x, y)
        for x in (*range(-9000, 9000, 300), *range(130_000, 132_000, 300))
        for y in (-300, 0, 300, 600)
    ]
    cells = spark.createDataFrame(coords, "x int, y int").selectExpr(
        "x", "y", f"{packed_sql('x', 'y')} AS cell"
    )
    cell_ids = {(x, y): cell for x, y, cell in cells.collect()}
    pairs = [
        ((x, y), adjacent)
        for x, y in coords
        for adjacent in ((x + 300, y), (x, y + 300))
        if adjacent in cell_ids
    ]
    edges = [(cell_ids[a], cell_ids[b]) for a, b in pairs if rng.random() < 0.7]
    labelled = label_components(cells, spark.createDataFrame(edges, "a long, b long"))
    assert {
        row.cell: row.component for row in labelled.collect()
    } == connected_components(cell_ids.values(), edges)


@pytest.fixture
def hot_key_tasks(spark, nothing_broadcast, monkeypatch):
    """For each join in a test, record how many tasks output rows for the most frequent join key."""
    task_counts = []

    def record_task_count(joined, join_key):
        if not joined.isStreaming:
            grouped = joined.withColumn("task", F.spark_partition_id()).groupBy(
                join_key
            )
            hot_key_row = (
                grouped.agg(F.count("*").alias("n"), F.count_distinct("task"))
                .orderBy(F.desc("n"))
                .first()
            )
            task_counts.append(hot_key_row[-1] if hot_key_row else None)
        return joined

    original_lookup_join = SkewAwareLookup.join
    original_salted_join = salting.salted_join
    monkeypatch.setattr(
        SkewAwareLookup,
        "join",
        lambda self, *args: record_task_count(
            original_lookup_join(self, *args), self.key
        ),
    )
    for module in (salting, cell_join):
        monkeypatch.setattr(
            module,
            "salted_join",
            lambda *args: record_task_count(original_salted_join(*args), args[2]),
        )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield task_counts
    spark.conf.set("spark.sql.adaptive.enabled", True)


def generate_clustered_points(n_points: int = 1500) -> list[tuple[float, float]]:
    """Generate random points, a third of which are clustered within 50 metres."""
    rng = random.Random(4)
    return [
        tuple(1.0005 + rng.random() * (40 if n % 3 else 0.0004) for _ in "xy")
        for n in range(n_points)
    ]


def test_hot_cell_is_distributed_across_tasks(spark, hot_key_tasks):
    points = generate_clustered_points()
    shots = table(
        spark,
        "shots",
        [shot(*point, MID_2020 + n % 2 * 40 * DAY) for n, point in enumerate(points)],
    )
    repeat_footprints(shots)
    nearest_shots(shots, table(spark, "sites", [site(*point) for point in points[:30]]))
    assert len(hot_key_tasks) == 9 and min(hot_key_tasks) > 1
