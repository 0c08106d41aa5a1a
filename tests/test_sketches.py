"""Tests that sketch-based estimates stay within their documented error bounds."""

from playmart.sketches import distributions, queries, reach
from tests.support import at, collect_sorted


def close(estimate, expected, rel_tol=0.05, abs_tol=2):
    return abs(estimate - expected) <= max(rel_tol * expected, abs_tol)


def test_daily_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    plays = spark.range(600_000).selectExpr(
        "id % 200000 AS listener_id",
        "'Alba' AS artist_names",
        "NULL::STRING AS track_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(id % 7) AS played_at",
    )
    daily_sketches = reach.build_daily_audience_sketches(plays)
    assert daily_sketches.selectExpr("max(length(listeners))").first()[0] < 8300
    month_estimate, year_estimate = collect_sorted(
        reach.estimate_period_audience(daily_sketches), "listener_estimate"
    )
    assert close(month_estimate, 200_000) and close(year_estimate, 200_000)
    week_row = (
        reach.estimate_window_reach(plays, at("2024-01-07"))
        .filter("window_key = '7d'")
        .first()
    )
    assert close(week_row.listener_estimate, 200_000) and (
        week_row.track_estimate,
        week_row.artist_estimate,
    ) == (0, 1)


def assert_heavy_tracks(heavy_hitters, exact_counts):
    estimates = {
        (year, track_id): (estimate, total)
        for year, track_id, estimate, total in heavy_hitters
    }
    assert len(estimates) == len(heavy_hitters) > 0
    for year, track_id, count, total in exact_counts:
        if (year, track_id) in estimates:
            estimate, reported_total = estimates.pop((year, track_id))
            assert reported_total == total
            assert count >= 0.001 * total and abs(estimate - count) <= 0.001 * total
        else:
            assert count < 0.002 * total
    assert not estimates


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    track_expr = "CASE id % 10 WHEN 0 THEN 'hit' || id % 500 WHEN 1 THEN 'near' || id % 1010 ELSE string(id) END"
    plays = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS played_at", f"{track_expr} AS track_id"
    )
    exact_counts = (
        plays.groupBy("track_id").count().selectExpr("2024", "*", "200000").collect()
    )
    assert_heavy_tracks(
        collect_sorted(distributions.find_heavy_hitter_tracks(plays)), exact_counts
    )
