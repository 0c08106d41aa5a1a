"""Report queries that read a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from playmart.ingest.items import extract_plays
from playmart.insights import habits, personal_charts, service_trends, tracks
from playmart.sources.inputs import read_table, read_tables


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each listener's plays into sessions separated by gaps of more than 30 minutes."""
    return habits.sessions(read_table(spark, data_dir, "plays"))


def heard_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual listening time and total track duration per listener and day."""
    return habits.compute_listening_time(read_table(spark, data_dir, "plays"))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest and latest streak of consecutive listening days."""
    return habits.compute_streaks(read_table(spark, data_dir, "plays"))


def listening_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's plays and minutes by weekday and hour."""
    return habits.aggregate_by_weekday_and_hour(read_table(spark, data_dir, "plays"))


def artist_chart_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month rank changes in each listener's top 50 artists."""
    return personal_charts.compute_chart_movements(read_table(spark, data_dir, "plays"))


def credited_artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 50 artists by id, including guest credits."""
    plays = extract_plays(read_table(spark, data_dir, "snapshots"))
    return personal_charts.top_credited_artists(
        plays, read_table(spark, data_dir, "artists")
    )


def discovery_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and previously played tracks per listener and month."""
    return personal_charts.monthly_discovery(read_table(spark, data_dir, "plays"))


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per listener and year."""
    return personal_charts.yearly_summary(read_table(spark, data_dir, "plays"))


def service_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 tracks per month and year across all listeners, with distinct listener counts."""
    return service_trends.overall_top_tracks(read_table(spark, data_dir, "plays"))


def genre_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's monthly share of plays."""
    return service_trends.genre_shares(
        *read_tables(spark, data_dir, "plays", "artists")
    )


def context_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by month and context type: playlist, album, artist page or collection."""
    return service_trends.play_contexts(read_table(spark, data_dir, "plays"))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly listener retention, with cohorts defined by month of first play."""
    return service_trends.cohort_retention(read_table(spark, data_dir, "plays"))


def track_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's name history with validity ranges. Renames explain split leaderboard rows."""
    return tracks.build_name_history(read_table(spark, data_dir, "plays"))


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tracks most often played immediately after each track."""
    return tracks.top_next_tracks(read_table(spark, data_dir, "plays"))
