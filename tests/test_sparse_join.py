"""Tests for joins where the lookup table is too large to broadcast but a Bloom filter of its join keys is not."""

import pytest

from pulsegrid.operators.sparse_join import sparse_join, split_by_keys
from pulsegrid.staging import BROADCAST_SETTING
from tests.rows import row_multiset


@pytest.fixture
def broadcast_limit(spark):
    yield lambda n_bytes: spark.conf.set(BROADCAST_SETTING, n_bytes)
    spark.conf.unset(BROADCAST_SETTING)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [-1, 2_000, 2**20], ids=["full filter", "filter", "broadcast"]
)
def test_sparse_join_matches_regular_join(spark, broadcast_limit, how, limit):
    df = spark.range(1200).selectExpr(
        "id AS _block", "int(nullif(id % 1000, 7)) AS key", "'x' AS _word_0"
    )
    lookup_df = spark.range(210).selectExpr(
        "nullif(id % 200 * 6, 12) AS key", "array(id) AS payload"
    )
    broadcast_limit(limit)
    actual = sparse_join(df, lookup_df, ["key"], how)
    expected = df.join(lookup_df, "key", how)
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_anti_join_with_empty_lookup_keeps_all_rows(spark, nothing_broadcast):
    assert row_multiset(
        sparse_join(spark.range(2), spark.range(0), ["id"], "left_anti"), "id"
    ) == {(0,): 1, (1,): 1}


def test_bloom_filter_has_low_false_positive_rate(spark):
    candidate_df, unmatched_df = split_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 10), 10_000
    )
    assert candidate_df.where("id % 10 = 0").count() == 10_000
    assert 89_700 < unmatched_df.count() == 100_000 - candidate_df.count()


def test_bloom_filter_stays_within_broadcast_limit(spark, broadcast_limit):
    broadcast_limit(1_000)
    candidate_df, _ = split_by_keys(spark.range(20_000), spark.range(10_000), 10_000)
    assert candidate_df.count() == 20_000
