"""Tests for serving request tables: per-request partition selection and shuffle behavior."""

import re

from pulsegrid.plans.requests import serve_requests
from pulsegrid.sources.dataset import Dataset
from tests.rows import area, row_multiset, explain_plan, rectangle, shot, site, table


def test_requests_match_only_their_selected_partitions_without_shuffle(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], Dataset.write
    monkeypatch.setattr(
        Dataset,
        "write",
        lambda *args: plans.append(explain_plan(args[3])) or original_write(*args),
    )
    key_overrides = {1: {}, 2: {"lon": 5}, 3: {"year": 2021}, 4: {"year": 2024}}
    shots = table(
        spark,
        "shots",
        [
            shot(4.5, 1, shotnumber=number, **keys)
            for number, keys in key_overrides.items()
        ]
        * 2,
    )
    areas = [
        area("Polygon", [rectangle(4, 0.5, 4.8, 2)], area_id=1, years=[2020, 2024]),
        area("Polygon", [rectangle(4, 0.5, 5, 2)], area_id=2),
    ]
    sites = [
        site(4.5, 1.0, 0.25, site_id=1, list_id=1),
        site(4.5, 1.0, 0.5, site_id=2, list_id=1),
    ]
    serve_requests(
        shots, table(spark, "areas", areas), table(spark, "sites", sites), str(tmp_path)
    )

    expected = {
        ("area", 1): (1, 4),
        ("area", 2): (1, 2, 3),
        ("site", 1): (1, 3),
        ("site", 2): (1, 2, 3),
    }
    expected["list", 1] = (1, 3)
    actual = row_multiset(
        Dataset(spark, str(tmp_path)).read("data"), "kind", "request_id", "shotnumber"
    )
    assert actual == {
        (*request, number): 2
        for request, numbers in expected.items()
        for number in numbers
    }
    assert len(plans) == 1 and not re.search(r"\bExchange", plans[0])
