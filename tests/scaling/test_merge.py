"""A merge does not shuffle unchanged rows."""

from playmart.ingest.queries import track_history_incremental
from playmart.operators.joins import split_by_bloom_filter
from tests.support import (
    collect_sorted,
    measure_leftover_shuffle_bytes,
    write_bulky_history,
)


def test_upserting_one_play_does_not_shuffle_unchanged_plays(
    spark, tmp_path, as_if_large
):
    def merge():
        merged_df = track_history_incremental(spark, write_bulky_history(tmp_path))
        assert collect_sorted(merged_df, "track_id") == ["new", *["old"] * 1999]

    assert measure_leftover_shuffle_bytes(spark, merge) < 500_000


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr("playmart.operators.joins._SIEVE_WORDS", 2)
    candidate_ids, unmatched_ids = (
        collect_sorted(df, "id")
        for df in split_by_bloom_filter(spark.range(1000), spark.range(100))
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert min(unmatched_ids) >= 100 and len(candidate_ids) > 100
