"""Listening habits per listener: sessions, listening time, streaks and time of day.

Plays are pre-aggregated to one row per half hour, hour or day before any window partitioned only by
listener, so partition size is bounded by the date range rather than the number of plays.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.times import time_bucket, total_duration_columns
from playmart.operators.plays import filter_dated_plays
from playmart.operators.sequences import (
    SESSION_GAP,
    assign_run_numbers,
    aggregate_slot_spans,
)
from playmart.schemas import PLAY_KEY


def sessions(plays: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize plays into one row per session, numbered from 1 per listener. Sessions have no length limit."""
    track_totals = (
        filter_dated_plays(plays)
        .groupBy("listener_id", time_bucket("played_at", gap).alias("slot"), "track_id")
        .agg(*named(plays="count(*)", ms="sum(duration_ms)"))
    )
    slots = assign_run_numbers(
        aggregate_slot_spans(filter_dated_plays(plays), "played_at", gap), gap
    )
    return (
        track_totals.join(slots, ["listener_id", "slot"])
        .groupBy("listener_id", *named(session_number="run"))
        .agg(
            *named(
                first_played_at="min(first_at)",
                last_played_at="max(last_at)",
                play_count="sum(plays)",
                distinct_track_count="count(DISTINCT track_id)",
            ),
            *total_duration_columns("minutes", milliseconds="sum(ms)"),
        )
    )


def compute_listening_time(plays: DataFrame) -> DataFrame:
    """Compute listening time per listener and day, truncating each track at the start of the next play.

    Rows with the same listener and timestamp are deduplicated, keeping the longest duration. The next play
    is found within each hour; the hour's last play is then compared with the first of the next active hour.
    """

    def unplayed_ms_expr(duration: str, start: str, next_start: str) -> str:
        return f"greatest({duration} - ({next_start} - {start}) DIV INTERVAL '0.001' SECOND, 0)"

    next_play_in_hour = (
        "lead(played_at) OVER (PARTITION BY listener_id, hour ORDER BY played_at)"
    )
    hourly_totals = (
        filter_dated_plays(plays)
        .groupBy(*PLAY_KEY)
        .agg(*named(duration_ms="max(duration_ms)"))
        .withColumn("hour", time_bucket("played_at", timedelta(hours=1)))
        .selectExpr(
            "*",
            f"{unplayed_ms_expr('duration_ms', 'played_at', next_play_in_hour)} AS unheard_ms",
        )
        .groupBy("listener_id", "hour")
        .agg(
            *named(
                plays="count(*)",
                listed_ms="coalesce(sum(duration_ms), 0)",
                unheard_ms="sum(unheard_ms)",
                cut_short="count_if(unheard_ms > 0)",
                first_at="min(played_at)",
                last_at="max(played_at)",
                last_ms="max_by(duration_ms, played_at)",
            )
        )
    )
    next_hour_first_play = (
        "lead(first_at) OVER (PARTITION BY listener_id ORDER BY hour)"
    )
    return (
        hourly_totals.selectExpr(
            "*",
            f"{unplayed_ms_expr('last_ms', 'last_at', next_hour_first_play)} AS last_unheard_ms",
        )
        .groupBy("listener_id", *named(play_date="to_date(first_at)"))
        .agg(
            *named(
                play_count="sum(plays)",
                listed_ms="sum(listed_ms)",
                heard_ms="sum(listed_ms - unheard_ms - last_unheard_ms)",
                cut_short_count="sum(cut_short) + count_if(last_unheard_ms > 0)",
            )
        )
    )


def compute_streaks(plays: DataFrame) -> DataFrame:
    """Return each listener's longest (earliest on ties) and latest streak of consecutive listening days."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streaks = (
        filter_dated_plays(plays)
        .select("listener_id", F.to_date("played_at").alias("day"))
        .distinct()
        .selectExpr(
            "*",
            "day - row_number() OVER (PARTITION BY listener_id ORDER BY day) AS streak",
        )
        .groupBy("listener_id", "streak")
        .agg(*named(days="count(*)", first_day="min(day)", last_day="max(day)"))
    )
    longest_streak = "min(struct(-days, first_day, last_day))"
    return streaks.groupBy("listener_id").agg(
        *named(
            active_days="sum(days)",
            streak_count="count(*)",
            longest_days="max(days)",
            longest_start=f"{longest_streak}.first_day",
            longest_end=f"{longest_streak}.last_day",
            latest_days="max_by(days, last_day)",
        )
    )


def aggregate_by_weekday_and_hour(plays: DataFrame) -> DataFrame:
    """Aggregate plays and minutes per listener, weekday (1 is Monday) and UTC hour."""
    return (
        filter_dated_plays(plays)
        .groupBy(
            "listener_id",
            *named(weekday="weekday(played_at) + 1", hour_of_day="hour(played_at)"),
        )
        .agg(
            *named(play_count="count(*)"),
            *total_duration_columns("minutes", milliseconds="sum(duration_ms)"),
        )
        .selectExpr(
            "*",
            "play_count / sum(play_count) OVER (PARTITION BY listener_id) AS play_share",
        )
    )
