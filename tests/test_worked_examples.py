"""Tests for reports and audits using synthetic data and hand-computed expected results."""

from datetime import date

import pytest

from playmart.registry import discover_queries
from tests.support import artist, at, item, page, play, collect_sorted, write_tables

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: collect_sorted(
        discover_queries()[name](spark, write_tables(tmp_path, **tables))
    )


def test_gap_of_exactly_thirty_minutes_does_not_split_session(answer):
    timestamps = [
        "2024-03-01 23:45",
        "2024-03-02 00:15",
        "2024-03-02 00:15",
        "2024-03-02 00:45:00.000001",
    ]
    assert answer("listening_sessions", plays=map(play, timestamps)) == [
        (1, 1, at(timestamps[0]), at(timestamps[1]), 3, 1, 3.0),
        (1, 2, at(timestamps[3]), at(timestamps[3]), 1, 1, 1.0),
    ]


def test_track_transitions_exclude_gaps_over_thirty_minutes(answer):
    events = [
        ("10:00", "a"),
        ("10:30", "b"),
        ("10:30", "c"),
        ("10:31", "a"),
        ("10:32", "a"),
        ("11:02:01", "d"),
    ]
    plays = [play(f"2024-03-01 {time}", track_id) for time, track_id in events]
    assert answer("next_track_transitions", plays=plays) == [
        ("a", 1, "a", 1, 0.5),
        ("a", 2, "b", 1, 0.5),
        ("b", 1, "a", 1, 1.0),
    ]


def test_reverted_track_name_creates_new_version(answer):
    names_by_day = [
        (1, "Old"),
        (2, "Old"),
        (3, "Other"),
        (3, "New"),
        (4, None),
        (5, "Old"),
    ]
    plays = [
        play(None, track_name=name, ingested_at=at(f"2024-01-0{day}"))
        for day, name in names_by_day
    ]
    assert answer("track_name_history", plays=plays) == [
        ("t1", 1, "Old", at("2024-01-01"), at("2024-01-03")),
        ("t1", 2, "New", at("2024-01-03"), at("2024-01-05")),
        ("t1", 3, "Old", at("2024-01-05"), None),
    ]


def test_artist_reenters_chart_after_month_without_plays(answer):
    monthly_artists = {1: "AAB", 2: "B", 3: "AAB"}
    plays = [
        play(f"2024-0{month}-09", artist_names=name)
        for month in monthly_artists
        for name in monthly_artists[month]
    ]
    assert answer("artist_chart_moves", plays=plays) == [
        (1, JAN, 1, "A", 2, None, "new", 1),
        (1, JAN, 2, "B", 1, None, "new", 1),
        (1, FEB, 1, "B", 1, 2, "up", 2),
        (1, MAR, 1, "A", 2, None, "re_entry", 2),
        (1, MAR, 2, "B", 1, 1, "down", 3),
    ]


def test_play_truncated_after_midnight_is_attributed_to_start_date(answer):
    durations = [
        ("01 23:58", 300_000),
        ("01 23:58", 1),
        ("02 00:01", None),
        ("02 00:02", 60_000),
        ("02 00:03", 7),
    ]
    plays = [
        play(f"2024-03-{time}", duration_ms=duration_ms)
        for time, duration_ms in durations
    ]
    assert answer("heard_time_daily", plays=plays) == [
        (1, MAR, 1, 300_000, 180_000, 1),
        (1, date(2024, 3, 2), 3, 60_007, 60_007, 0),
    ]


def test_longest_streak_tie_resolves_to_earliest(answer):
    days = [
        "2024-02-29",
        "2024-03-01",
        "2024-03-01 23:00",
        "2024-03-03",
        "2024-03-04",
        "2024-03-09",
        None,
    ]
    assert answer("listening_streaks", plays=map(play, days)) == [
        (1, 5, 3, 2, date(2024, 2, 29), MAR, 1)
    ]


def test_retention_counts_listener_returning_after_inactive_month(answer):
    active_months = [(1, 1), (1, 3), (2, 1), (3, 2)]
    plays = [
        play(f"2024-0{month}-15", listener_id=listener_id)
        for listener_id, month in active_months
    ]
    assert answer("listener_retention", plays=plays) == [
        (JAN, 0, 2, 2, 1.0),
        (JAN, 2, 2, 1, 0.5),
        (FEB, 0, 1, 1, 1.0),
    ]


def test_track_counts_as_new_throughout_first_month(answer):
    plays = [
        play("2024-01-31", "a"),
        *(play("2024-03-05", track_id) for track_id in "abbb"),
    ]
    assert answer("discovery_monthly", plays=plays) == [
        (1, JAN, 1, 1, 1, 1.0, 1),
        (1, MAR, 4, 2, 1, 0.75, 2),
    ]


def test_related_artists_require_at_least_two_shared_listeners(answer):
    history = {1: "ABC", 2: "AB", 3: "A", 4: "A"}
    plays = [
        play(None, artist_names=name, listener_id=listener)
        for listener in history
        for name in history[listener]
    ]
    assert answer("related_artists", plays=plays) == [
        ("A", 1, "B", 2, 0.5),
        ("B", 1, "A", 2, 0.5),
    ]


def test_overflow_gap_requires_full_page_starting_after_all_prior_plays(answer):
    def make_snapshot(snapshot_id, *hours):
        items = [item(f"2024-03-01T{hour}:00:00Z") for hour in hours]
        return page(
            snapshot_id, f"2024-03-02 0{snapshot_id}:00", {"items": items, "limit": 2}
        )

    snapshots = [
        make_snapshot(1, 10, 11),
        make_snapshot(2, 12),
        make_snapshot(3, 14, 99),
        make_snapshot(4, 14, 15),
    ]
    assert answer("poll_overflow_gaps", snapshots=snapshots) == [
        (3, 1, 2, at("2024-03-01 12:00"), at("2024-03-01 14:00"))
    ]


def test_redelivery_conflicts_compare_parsed_values(answer):
    noon = "2024-03-01T12:00:00Z"
    snapshots = [
        page(
            1,
            "2024-03-02",
            [item(noon), item("2024-03-01T13:00:00+01:00", duration_ms="60000")],
        ),
        page(
            2, "2024-03-03", [item(noon, duration_ms=""), item("2024-03-01T15:00:00Z")]
        ),
    ]
    assert answer("redelivery_conflicts", snapshots=snapshots) == [
        (1, at("2024-03-01 12:00"), 3, 2, 2, at("2024-03-02"), at("2024-03-03"))
    ]


def test_snapshot_exactly_at_watermark_is_skipped(answer):
    loaded, skipped, redelivered = (
        item(f"2023-12-0{day}T00:00:00Z") for day in (1, 2, 3)
    )
    snapshots = [
        page(1, "2024-01-01", [loaded, skipped, redelivered]),
        page(2, "2024-01-02", [redelivered]),
    ]
    assert answer(
        "skipped_snapshot_plays", snapshots=snapshots, plays=[play("2023-12-01")]
    ) == [(1, at("2023-12-02"), "t1", 1, at("2024-01-01"), at("2024-01-01"))]


def test_null_play_times_count_as_duplicates_per_listener(answer):
    plays = [
        play(None, "a"),
        play(None, "b"),
        *[play("2024-03-01")] * 3,
        play("2024-03-01", listener_id=2),
    ]
    assert answer("duplicate_play_times", plays=plays) == [
        (1, at("2024-03-01"), 3, 1),
        (1, None, 2, 2),
    ]


def test_genre_coverage_assigns_one_outcome_per_play(answer):
    artists = [
        artist("1", "One"),
        artist("2", "One", []),
        artist("3", "Two"),
        artist("4", " Two "),
    ]
    plays = [
        play("2024-03-05", artist_names=name)
        for name in ("", "one", "Bare", "One, Two", "Two")
    ]
    outcomes = ["counted", "multiplied", "no_artist", "no_genre", "unmatched"]
    coverage = answer(
        "genre_coverage", plays=plays, artists=[*artists, artist("5", "Bare", None)]
    )
    assert coverage == [(MAR, outcome, 1, 0.2) for outcome in outcomes]


def test_listening_clock_uses_iso_weekdays(answer):
    plays = [
        *[play("2024-03-10 23:59:59")] * 3,
        play("2024-03-11", duration_ms=None),
        play(None),
    ]
    assert answer("listening_clock", plays=plays) == [
        (1, 1, 0, 1, None, 0.25),
        (1, 7, 23, 3, 3.0, 0.75),
    ]


def test_leaderboard_deduplicates_artist_credits(answer):
    duet = item(
        "2024-03-01T10:00:00Z",
        credits=[("a", "A"), ("b", "B"), ("b", "B"), ("", "Nobody")],
    )
    snapshots = [
        page(
            1, "2024-03-02", [duet, item("2024-03-01T11:00:00Z", credits=[("b", "B")])]
        )
    ]
    assert answer(
        "credited_artist_leaderboard",
        snapshots=snapshots,
        artists=[artist("b", "Stored")],
    ) == [
        (1, 1, "b", "Stored", "image", 2, 1, 2.0),
        (1, 2, "a", None, None, 1, 1, 1.0),
    ]


def test_year_in_review_counts_new_artists_once_and_ranks_null_duration_first_on_ties(
    answer,
):
    plays = [
        play("2023-12-31 23:59", "a", "A"),
        play("2024-03-01", "a", "A"),
        play("2024-02-01", "z", "Z", None),
    ]
    assert answer("year_in_review", plays=plays) == [
        (1, 2023, 1, 1, 1, 1.0, "a", "A", 1, date(2023, 12, 31)),
        (1, 2024, 2, 2, 2, 1.0, "z", "Z", 1, FEB),
    ]


def test_service_top_tracks_use_latest_track_name_per_period(answer):
    plays = [
        play("2024-01-05", track_name="Old"),
        play("2024-02-05", track_name=None, listener_id=2),
    ]
    assert answer("service_top_tracks", plays=plays) == [
        ("month", at("2024-01-01"), 1, "t1", "Old", 1, 1, 1.0),
        ("month", at("2024-02-01"), 1, "t1", None, 1, 1, 1.0),
        ("year", at("2024-01-01"), 1, "t1", None, 2, 2, 2.0),
    ]


def test_duplicate_artist_names_split_play_across_genres_without_double_counting(
    answer,
):
    artists = [
        artist("1", "A", ["pop", "folk", ""]),
        artist("2", "A", ["pop", None]),
        artist("3", "B"),
    ]
    plays = [play("2024-03-05", artist_names=name) for name in "ABC"]
    shares = answer("genre_share_monthly", plays=plays, artists=artists)
    assert shares == [(MAR, "folk", 0.5, 0.25), (MAR, "pop", 1.5, 0.75)]


def test_context_uri_without_type_segment_maps_to_none(answer):
    contexts = [
        ("music:album:1", True),
        ("music:album:2", False),
        ("music::3", None),
        (None, None),
    ]
    plays = [
        play("2024-03-05", context_uri=uri, explicit=explicit)
        for uri, explicit in contexts
    ]
    assert answer("context_breakdown", plays=plays) == [
        (MAR, "album", 2, 1, 2, 2.0, 0.5),
        (MAR, "none", 2, 1, 1, 2.0, None),
    ]


def test_ingest_lag_of_exactly_six_hours_is_not_late(answer):
    timestamps = [
        "2024-01-01 00:00:01",
        "2024-01-01",
        "2023-12-31 18:00",
        "2023-12-31 17:59:59.5",
    ]
    assert answer("ingest_lag_daily", plays=map(play, timestamps)) == [
        (JAN, 4, 1, 1, 0.0, 21_600.5, 21_600.5)
    ]


def test_lead_artist_mismatches_are_classified_as_order_or_comma(answer):
    credit_lists = [
        [("z", "Zed"), ("a", "Abe")],
        [("e", "Elm, Oak")],
        [("a", " Abe "), ("z", "Zed")],
    ]
    items = [
        item(f"2024-03-01T1{hour}:00:00Z", credits=credits)
        for hour, credits in enumerate(credit_lists)
    ]
    assert answer(
        "lead_artist_mismatches", snapshots=[page(1, "2024-03-02", items)]
    ) == [
        ("e", "Elm, Oak", "Elm", "comma", 1),
        ("z", "Zed", "Abe", "order", 1),
    ]


def test_duplicate_artist_name_matching_trims_only_spaces(answer):
    artists = [
        artist("1", "A"),
        artist("2", " A ", []),
        artist("3", "A\t"),
        artist("4", "a"),
    ]
    plays = [play(None, artist_names="A, B"), play(None, artist_names="A")]
    assert answer("artist_namesakes", artists=artists, plays=plays) == [
        ("A", 2, 1, 2, 1)
    ]


def test_reconciliation_treats_listener_without_play_timestamps_as_in_sync(answer):
    invalid_item = item("2024-03-01T12:00:00Z", explicit="maybe")
    snapshots = [
        page(1, "2024-03-02", [invalid_item]),
        page(2, "2024-03-02", "{", listener_id=2),
    ]
    assert answer(
        "warehouse_reconciliation", snapshots=snapshots, plays=[play("2024-03-01")]
    ) == [
        (1, 1, at("2024-03-01 12:00"), at("2024-03-01"), False),
        (2, 0, None, None, True),
    ]


def test_poll_outcomes_deduplicate_redelivered_responses(answer):
    polls = [
        page(poll_id, "2024-03-01", payload)
        for poll_id, payload in enumerate([[7, 7], [], None, "<html>"])
    ]
    assert answer("poll_outcomes_daily", poll_responses=polls * 2) == [
        (MAR, "bad_json", 1, 1, 0),
        (MAR, "logged", 1, 1, 2),
        (MAR, "no_items", 1, 1, 0),
        (MAR, "null_payload", 1, 1, 0),
    ]
