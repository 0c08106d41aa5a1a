"""Tests for dashboard query parameters and display formatting."""

from datetime import date

import pytest

from playmart.functions.text import format_genre
from playmart.marts.leaderboards import top_tracks
from playmart.marts.totals import daily_totals, recent_plays, compute_window_totals
from playmart.operators.periods import CalendarScope, RollingScope
from playmart.serving import dashboard, getters, queries
from tests.support import artist, frame, play, collect_sorted, write_tables

TODAY = date(2024, 3, 8)


def daily(spark, *plays):
    return daily_totals(frame(spark, "plays", plays))


def test_minutes_series_zero_fills_gaps_and_rounds_as_double(spark):
    totals = daily(
        spark,
        play("2024-03-01"),
        play("2024-03-05", duration_ms=60_300),
        play("2024-03-07"),
    )
    series = dashboard.build_minutes_series(totals, TODAY, days=7)
    assert [
        minutes for _, minutes in collect_sorted(series, "position", "minutes")
    ] == [0, 0, 0, 1.0, 0, 1.0, 0]


@pytest.mark.parametrize(
    ("last_play", "days"),
    [
        ("2024-03-10", [4, 5, 6, 7, 9, 10, 8]),
        ("2024-03-18", [12, 13, 14, 15, 16, 17, 18, 8]),
    ],
)
def test_minutes_series_ends_with_today_despite_future_dated_plays(
    spark, last_play, days
):
    series = dashboard.build_minutes_series(
        daily(spark, play("2024-03-08"), play(last_play)), TODAY, days=7
    )
    rows = collect_sorted(series, "position", "play_date", "minutes")
    assert [play_date.day for _, play_date, _ in rows] == days
    assert rows[-1] == (len(days), TODAY, 1.0)


def test_minutes_series_rejects_unsupported_length(spark):
    with pytest.raises(ValueError, match="not 14"):
        dashboard.build_minutes_series(daily(spark), TODAY, days=14)


def test_daily_totals_support_start_date_and_sort_direction(spark):
    totals = daily(
        spark, play("2024-03-01"), play("2024-03-02"), play("2024-03-03"), play(None)
    )

    def get_play_days(*args):
        rows = getters.get_listener_rows(totals, 1, *args).collect()
        return [row.play_date and row.play_date.day for row in rows]

    assert get_play_days() == [1, 2, 3, None]
    assert get_play_days(date(2024, 3, 2), True) == [3, 2]


def test_window_totals_sort_lexicographically_and_filter_by_key(spark):
    totals = compute_window_totals(
        frame(spark, "plays", [play("2024-03-01"), play("2024-03-01", listener_id=2)])
    )
    window_keys = [
        row.window_key for row in getters.get_listener_rows(totals, 2).collect()
    ]
    assert window_keys == ["180d", "30d", "365d", "7d", "90d", "all_time"]
    assert collect_sorted(
        getters.get_totals(totals, "7d"), "listener_id", "window_key"
    ) == [(1, "7d"), (2, "7d")]


def test_calendar_limit_applies_across_periods(spark):
    plays = frame(
        spark,
        "plays",
        [play("2024-03-01", "c"), play("2023-05-01", "a"), play("2023-06-01", "b")],
    )
    top_df = getters.get_top_calendar(
        top_tracks(plays, CalendarScope()), "year", limit=2
    )
    assert collect_sorted(top_df, "position", "period_label", "track_id") == [
        (1, "2024", "c"),
        (2, "2023", "a"),
    ]


def test_leaderboards_are_ordered_by_scope_then_rank(spark):
    plays = frame(spark, "plays", [play("2024-03-01", "b"), play("2024-02-28", "a")])
    calendar_rows = getters.get_listener_rows(
        top_tracks(plays, CalendarScope()), 1
    ).collect()
    period_tracks = [(row.period_label, row.track_id) for row in calendar_rows]
    assert period_tracks == [
        ("2024-03", "b"),
        ("2024-02", "a"),
        ("2024", "a"),
        ("2024", "b"),
    ]
    rolling_rows = getters.get_listener_rows(
        top_tracks(plays, RollingScope(), k=1), 1
    ).collect()
    assert [row.window_key for row in rolling_rows] == [
        "180d",
        "30d",
        "365d",
        "7d",
        "90d",
        "all_time",
    ]


def test_recent_plays_support_limit_and_pagination(spark):
    recent = recent_plays(
        frame(
            spark, "plays", [play(f"2024-03-01 12:{i:02}", f"t{i}") for i in range(60)]
        )
    )
    assert getters.get_recent(recent, limit=99).count() == 50
    assert collect_sorted(
        getters.get_recent(recent, limit=2), "position", "track_id"
    ) == [(1, "t59"), (2, "t58")]
    assert collect_sorted(dashboard.paginate_plays(recent, page=2), "track_name") == [
        f"t{i}" for i in range(40, 50)
    ]


def test_unknown_window_key_returns_no_rows(spark, odd_dir):
    assert queries.top_tracks_from_snapshots(spark, odd_dir, "fortnight").isEmpty()


def test_format_genre_capitalizes_words_and_preserves_remaining_case(spark):
    expected = {"post-orbit folk": "Post-orbit Folk", " QZ  rap": "QZ Rap", " ": ""}
    expected |= {"": "Unknown", None: "Unknown"}
    genres = spark.createDataFrame([(genre,) for genre in expected], "genre STRING")
    assert dict(genres.select("genre", format_genre("genre")).collect()) == expected


def test_dashboard_defaults_to_most_active_listener(spark, tmp_path):
    listener_plays = [
        play("2024-01-01", "old", "Bo"),
        play("2024-03-01"),
        play("2024-03-01"),
    ]
    other_plays = [play("2024-09-01", listener_id=2)] * 3
    artists = [artist("a1", "Alba"), artist("a2", "Bo", ["folk"])]
    data_dir = write_tables(
        tmp_path, plays=other_plays + listener_plays, artists=artists
    )
    columns = [
        "section",
        "position",
        "play_date",
        "track_id",
        "image_url",
        "genre",
        "play_count",
    ]
    assert collect_sorted(queries.listener_dashboard(spark, data_dir), *columns) == [
        ("artists", 1, None, None, "image", None, 2),
        ("daily", 1, date(2024, 1, 1), None, None, None, 1),
        ("daily", 2, date(2024, 3, 1), None, None, None, 2),
        ("genres", 1, None, None, None, "pop", 2),
        ("genres", 2, None, None, None, "folk", 1),
        ("recent", 1, None, "t1", None, None, None),
        ("recent", 2, None, "t1", None, None, None),
        ("recent", 3, None, "old", None, None, None),
        ("totals", 1, None, None, None, None, 3),
        ("tracks", 1, None, "t1", None, None, 2),
    ]
    assert queries.listener_dashboard(spark, data_dir, listener_id=0).isEmpty()


def test_dashboard_is_empty_without_plays(spark, tmp_path):
    assert queries.listener_dashboard(spark, write_tables(tmp_path)).isEmpty()
