"""Scaling of the declared data quality tests on a large plays table."""

from playmart.operators.buckets import write_buckets
from playmart.quality.queries import declared_data_tests
from tests.support import get_physical_plan


def test_bucketed_plays_join_large_dimension_without_shuffle(
    spark, odd_dir, in_buckets, monkeypatch
):
    def write_buckets_spy(df, key, num_buckets, purpose):
        plans[purpose] = get_physical_plan(df)
        return write_buckets(df, key, num_buckets, purpose)

    plans = {}
    monkeypatch.setattr("playmart.marts.publishing.write_buckets", write_buckets_spy)
    declared_data_tests(spark, odd_dir)
    assert (
        "Join" in plans["listener-artists"]
        and "Exchange" not in plans["listener-artists"]
    )
