"""Marts over a large plays table are built from data bucketed by listener."""

from playmart.operators.buckets import split_off_large_groups
from playmart.sources.inputs import read_table
from tests.support import get_physical_plan, collect_sorted


def test_large_groups_are_split_off_and_bucket_count_scales_with_remaining_rows(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, NULL, id DIV 2) AS key")
    small_groups_df, large_groups_df, num_buckets = split_off_large_groups(df, "key", 2)
    assert (
        small_groups_df.count(),
        collect_sorted(large_groups_df, "key"),
        num_buckets,
    ) == (2000, [None] * 1000, 500)
