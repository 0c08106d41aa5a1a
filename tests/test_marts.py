"""Tests for building, publishing and refreshing marts, using data small enough to verify by hand."""

import os
from datetime import date

import pytest

from playmart.ingest import loading
from playmart.ingest.responses import log_responses
from playmart.marts import publishing
from playmart.marts.leaderboards import top_artists, top_genres, top_tracks
from playmart.marts.totals import daily_totals, compute_window_totals
from playmart.operators.periods import CalendarScope, RollingScope
from playmart.streaming.loads import load_play_stream
from tests.support import (
    NOW,
    artist,
    frame,
    item,
    page,
    play,
    collect_sorted,
)

HISTORY = [
    play("2023-12-31 23:59:59", "t1", "Alba", 180_000),
    play("2024-03-01 09:59:59", "t2", "Bea, Zed", 240_000),
    play("2024-03-01 10:00", "t1", "Alba", 180_000),
    play("2024-03-05 08:00", "t3", "Ash, Oak & Elm", 120_000),
    play("2024-03-05 09:00", "t4", "Mono", None),
    play("2024-03-07 09:00", "t1", "Alba", 180_000),
    play("2024-03-07 10:00", None, None, 60_000),
    play("2024-03-08 10:00", "t5", "Nova", 300_000),
]
ARTISTS = [
    artist("a1", "Alba", ["indie pop", "rock"], "i/a1"),
    artist("a2", "Zed", ["techno"], "i/a2"),
    artist("a3", "Ash, Oak & Elm", ["folk"], "i/a3"),
    artist("a4", " Mono ", [], None),
]


@pytest.fixture
def plays(spark):
    return frame(spark, "plays", HISTORY)


@pytest.fixture
def artists(spark):
    return frame(spark, "artists", ARTISTS)


def test_rolling_windows_end_at_latest_play_with_inclusive_start(plays):
    metric_columns = [
        "play_count",
        "distinct_track_count",
        "distinct_artist_count",
        "total_minutes",
    ]
    assert collect_sorted(
        compute_window_totals(plays, RollingScope(["7d", "30d", "all_time"])),
        "window_label",
        *metric_columns,
    ) == [
        ("All time", 8, 5, 5, 21.0),
        ("Past 30 days", 7, 5, 5, 18.0),
        ("Past 7 days", 6, 4, 4, 14.0),
    ]


def test_daily_totals_omit_empty_days_and_count_plays_with_null_track(plays):
    days = collect_sorted(
        daily_totals(plays), "play_date", "play_count", "distinct_track_count"
    )
    assert days[-3:] == [
        (date(2024, 3, 5), 2, 2),
        (date(2024, 3, 7), 2, 1),
        (date(2024, 3, 8), 1, 1),
    ]


def test_null_duration_ranks_first_when_play_counts_tie(plays):
    leaderboard = top_tracks(plays, RollingScope(["7d"]))
    assert collect_sorted(leaderboard, "rank", "track_id") == [
        (1, "t1"),
        (2, "t4"),
        (3, "t5"),
        (4, "t3"),
    ]


def test_lead_artist_is_name_before_first_comma(plays, artists):
    assert collect_sorted(
        top_artists(plays, artists, RollingScope(["30d"])),
        "rank",
        "artist_names",
        "image_url",
    ) == [
        (1, "Alba", "i/a1"),
        (2, "Mono", None),
        (3, "Nova", None),
        (4, "Bea", None),
        (5, "Ash", None),
    ]
    genres = top_genres(plays, artists, RollingScope(["all_time"]))
    assert collect_sorted(genres, "genre", "play_count", "total_minutes") == [
        ("indie pop", 3, 9.0)
    ]


def test_duplicate_artist_names_fan_out_ranks_and_play_counts(spark, plays):
    same_name_artists = frame(
        spark, "artists", [artist(f"a{i}", "Alba", ["pop"], f"i{i}") for i in range(5)]
    )
    scope = RollingScope(["all_time"])
    assert collect_sorted(
        top_artists(plays, same_name_artists, scope, k=2), "rank", "image_url"
    ) == [(1, "i0"), (2, "i1")]
    assert collect_sorted(
        top_genres(plays, same_name_artists, scope), "play_count", "total_minutes"
    ) == [(15, 45.0)]


def test_each_mart_anchors_windows_on_its_latest_eligible_play(spark, artists):
    plays = frame(spark, "plays", [*HISTORY, play("2024-06-01", None, None)])
    scope = RollingScope(["7d"])
    assert collect_sorted(compute_window_totals(plays, scope), "play_count") == [1]
    assert top_tracks(plays, scope).count() == 4
    assert collect_sorted(top_genres(plays, artists, scope), "play_count") == [2]


def test_renamed_track_has_two_rows_with_latest_cover(spark):
    plays = [
        play("2024-01-01", album_cover_url="old"),
        play("2024-02-01", album_cover_url="new", track_name="New"),
    ]
    leaderboard = top_tracks(frame(spark, "plays", plays), CalendarScope(["year"]))
    assert collect_sorted(leaderboard, "track_name", "album_cover_url") == [
        ("New", "new"),
        ("t1", "new"),
    ]


def test_track_id_breaks_remaining_ties(spark):
    plays = frame(
        spark,
        "plays",
        [play("2024-01-01", f"t{i:02}", track_name="Same") for i in range(60)],
    )
    leaderboard = top_tracks(plays, CalendarScope(["month"]))
    assert collect_sorted(leaderboard, "rank", "track_id") == [
        (i + 1, f"t{i:02}") for i in range(50)
    ]


@pytest.mark.parametrize("scope", [CalendarScope, RollingScope])
def test_scope_rejects_unknown_keys(scope):
    with pytest.raises(ValueError, match="fortnight"):
        scope(["fortnight"])


def test_views_are_queryable_by_name_and_replaced_on_rerun(spark, plays, artists):
    for df in (plays, plays.filter("track_id = 't1'")):
        assert len(publishing.publish_views(publishing.build_marts(df, artists))) == 9
        assert (
            spark.sql("SELECT sum(play_count) FROM daily_listening_totals").first()[0]
            == df.count()
        )


def test_tables_are_replaced_on_rerun_and_unchanged_if_any_mart_fails(
    spark, plays, tmp_path
):
    def get_published_play_count():
        return spark.sql("SELECT sum(play_count) FROM published.daily").first()[0]

    for df in (plays, plays.filter("track_id = 't1'")):
        publishing.publish_tables(
            {"daily": daily_totals(df)}, str(tmp_path), "published"
        )
        assert get_published_play_count() == df.count()

    failing_df = plays.selectExpr("bigint(raise_error('no luck')) AS listener_id")
    marts = {"daily": daily_totals(plays), "failing": failing_df}
    with pytest.raises(Exception, match="no luck"):
        publishing.publish_tables(marts, str(tmp_path), "published")
    assert get_published_play_count() == 3


def test_tables_can_be_published_to_a_relative_path(spark, plays, tmp_path):
    published = publishing.publish_tables(
        {"plays": plays}, os.path.relpath(tmp_path), "relative"
    )
    assert published["plays"].count() == len(HISTORY)


def test_daily_totals_stay_consistent_across_load_modes(spark, warehouse):
    def load_streaming(target_warehouse):
        load_play_stream(target_warehouse, target_warehouse.snapshots.read_stream())

    loaders = [
        loading.load_with_daily_totals,
        loading.load_new_snapshots,
        load_streaming,
        loading.rebuild_plays,
    ]
    for day, load in enumerate(loaders, start=1):
        response = page(
            day, f"2024-03-0{day} 13:00", [item(f"2024-03-0{day}T12:00:00Z")]
        )
        log_responses(warehouse, frame(spark, "poll_responses", [response]), NOW)
        load(warehouse)
        assert collect_sorted(warehouse.daily_totals.read(), "play_count") == [1] * day
