"""An incremental refresh of daily totals shuffles only the columns needed for aggregation."""

from playmart.marts.maintenance import read_plays_for_affected_days
from playmart.marts.queries import daily_totals_incremental
from playmart.sources.warehouse import Warehouse
from tests.support import (
    frame,
    play,
    collect_sorted,
    measure_leftover_shuffle_bytes,
    write_bulky_history,
    write_long_history,
)


def test_refreshing_one_day_does_not_shuffle_unused_columns(
    spark, tmp_path, as_if_large
):
    def load():
        totals_df = daily_totals_incremental(spark, write_bulky_history(tmp_path))
        assert collect_sorted(totals_df, "listener_id", "play_count", "refreshed") == [
            (i, 1, i == 1) for i in range(2000)
        ]

    assert measure_leftover_shuffle_bytes(spark, load) < 1_000_000


def test_refreshing_one_day_does_not_shuffle_plays_of_unaffected_listeners(
    spark, tmp_path, as_if_large
):
    def load():
        totals_df = daily_totals_incremental(spark, write_long_history(tmp_path))
        assert collect_sorted(
            totals_df.filter("refreshed"),
            "listener_id",
            "play_count",
            "total_duration_ms",
        ) == [(1, 1, 60_000)]
        assert sum(collect_sorted(totals_df, "play_count")) == 60_000

    assert measure_leftover_shuffle_bytes(spark, load) < 100_000

    # Spark may clean up early shuffle files before the load ends, but retains those of a referenced DataFrame.
    table = Warehouse.scratch(spark, str(tmp_path), "plays").plays
    affected_df = read_plays_for_affected_days(
        table, frame(spark, "plays", [play("2024-02-05")])
    )
    assert measure_leftover_shuffle_bytes(spark, affected_df.collect) < 100_000
    assert collect_sorted(affected_df, "listener_id") == [1]
