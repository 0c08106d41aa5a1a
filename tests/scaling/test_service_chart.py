"""The service-wide chart sorts only tracks that can rank in the top N."""

from playmart.insights.service_trends import (
    get_top_track_candidates,
    overall_top_tracks,
)
from tests.support import frame, play, collect_sorted


def test_candidates_exclude_long_tail_and_include_ties_at_cutoff(spark):
    play_counts = {
        "hit": 3,
        "tie a": 2,
        "tie b": 2,
        **{f"tail {i}": 1 for i in range(20)},
    }
    plays_df = frame(
        spark,
        "plays",
        [
            play("2024-02-05", track)
            for track, n in play_counts.items()
            for _ in range(n)
        ],
    )
    assert collect_sorted(get_top_track_candidates(plays_df, 2), "track_id") == sorted(
        ["hit", "tie a", "tie b"] * 2
    )
    assert (
        collect_sorted(overall_top_tracks(plays_df, 2), "rank", "track_id")
        == [(1, "hit")] * 2 + [(2, "tie a")] * 2
    )


def test_uses_latest_track_name_even_if_null(spark):
    names = {"2024-01-05": None, "2024-01-06": "named", "2024-02-05": None}
    plays = [
        play(day, listener_id=i % 2, track_name=name)
        for i, (day, name) in enumerate(names.items())
    ]
    chart_df = overall_top_tracks(frame(spark, "plays", plays))
    assert collect_sorted(chart_df, "period_type", "track_name", "listener_count") == [
        ("month", "named", 2),
        ("month", None, 1),
        ("year", None, 2),
    ]
