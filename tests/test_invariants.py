"""Tests for invariants that query results must satisfy for any input."""

import pytest

from playmart.marts import queries as marts
from playmart.operators.periods import WINDOW_KEYS
from playmart.registry import discover_queries
from tests.support import collect_sorted, settings, write_tables

QUERIES = discover_queries()


def test_window_counts_are_monotonic_and_daily_counts_sum_to_all_time(spark, odd_dir):
    window_totals = marts.listening_totals_windows(spark, odd_dir)
    pivoted_df = (
        window_totals.groupBy("listener_id")
        .pivot("window_key", list(WINDOW_KEYS))
        .sum("play_count")
    )
    counts_by_listener = {
        listener: counts for listener, *counts in pivoted_df.fillna(0).collect()
    }
    assert all(counts == sorted(counts) for counts in counts_by_listener.values())

    daily_sums = (
        marts.daily_listening_totals(spark, odd_dir)
        .groupBy("listener_id")
        .sum("play_count")
    )
    assert dict(collect_sorted(daily_sums)) == {
        listener: counts[-1] for listener, counts in counts_by_listener.items()
    }


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if "learning" in query.__module__]
)
def test_models_return_no_rows_for_empty_input(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
