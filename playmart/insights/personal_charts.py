"""Per-listener charts and summaries that track top artists and tracks over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.times import month_start, total_duration_columns
from playmart.operators.joins import lookup_join
from playmart.operators.periods import CalendarScope
from playmart.operators.plays import (
    LEADERBOARD_SIZE,
    MOST_PLAYED_FIRST,
    filter_dated_plays,
    filter_plays_with_artist,
    filter_plays_with_track,
)
from playmart.operators.ranking import top_k

_MOVEMENT = """
    CASE
        WHEN months_on_chart = 1 THEN 'new'
        WHEN previous_rank IS NULL THEN 're_entry'
        WHEN rank < previous_rank THEN 'up'
        WHEN rank > previous_rank THEN 'down'
        ELSE 'same'
    END"""


def compute_chart_movements(plays: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Compare each entry in a listener's monthly artist chart with the previous calendar month."""
    totals = CalendarScope(["month"]).totals(
        filter_plays_with_artist(filter_dated_plays(plays)), ["artist_name"]
    )
    chart = top_k(
        totals, ["listener_id", "period_start"], f"{MOST_PLAYED_FIRST}, artist_name", k
    )
    artist_window = "OVER (PARTITION BY listener_id, artist_name ORDER BY month_start)"
    charted_last_month = (
        f"lag(month_start) {artist_window} = add_months(month_start, -1)"
    )
    return (
        chart.withColumn("month_start", F.to_date("period_start"))
        .selectExpr(
            "*",
            f"if({charted_last_month}, lag(rank) {artist_window}, NULL) AS previous_rank",
            f"bigint(row_number() {artist_window}) AS months_on_chart",
        )
        .selectExpr(
            "listener_id",
            "month_start",
            "rank",
            "artist_name",
            "play_count",
            "previous_rank",
            f"{_MOVEMENT} AS movement",
            "months_on_chart",
        )
    )


def top_credited_artists(
    credited_plays: DataFrame, artists: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each listener's top artists by id. A play counts in full for every credited artist."""
    totals = (
        credited_plays.selectExpr(
            "listener_id",
            "duration_ms",
            "get(credits, 0).id AS first_id",
            "explode(array_distinct(credits.id)) AS artist_id",
        )
        .filter("artist_id != ''")
        .groupBy("listener_id", "artist_id")
        .agg(
            *named(
                play_count="count(*)",
                first_credit_count="count_if(artist_id = first_id)",
                total_duration_ms="sum(duration_ms)",
            )
        )
    )
    chart = top_k(totals, ["listener_id"], f"{MOST_PLAYED_FIRST}, artist_id", k)
    details = artists.select("artist_id", "artist_name", "image_url")
    return lookup_join(
        chart, details, ["artist_id"], "left", spread_by=["listener_id"]
    ).select(
        "listener_id",
        "rank",
        *details.columns,
        "play_count",
        "first_credit_count",
        *total_duration_columns("minutes"),
    )


def monthly_discovery(plays: DataFrame) -> DataFrame:
    """Compare new and previously played tracks per listener and month. A track is new in its first month."""
    track_counts = (
        filter_plays_with_track(filter_dated_plays(plays))
        .groupBy("listener_id", "track_id", month_start())
        .count()
        .selectExpr(
            "*",
            "month_start = min(month_start) OVER (PARTITION BY listener_id, track_id) AS is_new",
        )
    )
    cumulative_window = "OVER (PARTITION BY listener_id ORDER BY month_start)"
    return (
        track_counts.groupBy("listener_id", "month_start")
        .agg(
            *named(
                play_count="sum(count)",
                distinct_track_count="count(*)",
                new_track_count="count_if(is_new)",
                new_play_share="sum(if(is_new, count, 0)) / sum(count)",
            )
        )
        .selectExpr(
            "*", f"sum(new_track_count) {cumulative_window} AS known_track_count"
        )
    )


def yearly_summary(plays: DataFrame) -> DataFrame:
    """Return totals, top track, top artist, new artist count and busiest day per listener and year."""
    group_keys = ["listener_id", "play_year"]
    plays_with_year = filter_dated_plays(plays).withColumn(
        "play_year", F.year("played_at")
    )

    def aggregate_by(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(*group_keys, column).agg(
            *named(plays="count(*)", ms="sum(duration_ms)")
        )

    def most_played_expr(column: str) -> str:
        return f"(min(struct(-plays, -ms, {column})) FILTER (WHERE {column} IS NOT NULL)).{column}"

    track_stats = (
        aggregate_by(plays_with_year, "track_id")
        .groupBy(*group_keys)
        .agg(
            *named(distinct_track_count="count(track_id)"),
            *total_duration_columns("minutes", milliseconds="sum(ms)"),
            *named(top_track_id=most_played_expr("track_id")),
        )
    )
    day_stats = (
        aggregate_by(plays_with_year.withColumn("day", F.to_date("played_at")), "day")
        .groupBy(*group_keys)
        .agg(
            *named(
                play_count="sum(plays)",
                active_days="count(*)",
                busiest_date="min(struct(-plays, day)).day",
            )
        )
    )
    artist_stats = (
        aggregate_by(filter_plays_with_artist(plays_with_year), "artist_name")
        .selectExpr(
            "*",
            "min(play_year) OVER (PARTITION BY listener_id, artist_name) AS first_year",
        )
        .groupBy(*group_keys)
        .agg(
            *named(
                top_artist=most_played_expr("artist_name"),
                new_artist_count="count_if(play_year = first_year)",
            )
        )
    )
    summary = (
        day_stats.join(track_stats, group_keys)
        .join(artist_stats, group_keys, "left")
        .fillna({"new_artist_count": 0})
    )
    return summary.selectExpr("* EXCEPT (busiest_date)", "busiest_date")
