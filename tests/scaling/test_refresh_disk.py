"""The scheduled refresh does not accumulate shuffle files across its steps."""

from playmart.plans.queries import hourly_refresh
from tests.support import (
    collect_sorted,
    measure_leftover_shuffle_bytes,
    write_bulky_history,
)


def test_refresh_cleans_up_mart_shuffle_files(spark, tmp_path, in_buckets):
    reports = []
    leftover_bytes = measure_leftover_shuffle_bytes(
        spark,
        lambda: reports.append(hourly_refresh(spark, write_bulky_history(tmp_path))),
    )
    assert leftover_bytes < 500_000
    assert collect_sorted(reports[0], "top_track_id") == ["new", *["old"] * 1999]
