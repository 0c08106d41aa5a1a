"""Entry points that compute the marts from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.ingest.loading import load_with_daily_totals
from playmart.marts import leaderboards, publishing, totals
from playmart.operators.periods import WINDOW_KEYS, CalendarScope, RollingScope
from playmart.sources.inputs import read_table, read_tables
from playmart.sources.warehouse import Warehouse


def recent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's 50 most recent plays."""
    return totals.recent_plays(read_table(spark, data_dir, "plays"))


def daily_listening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play count, distinct track count and listening time per listener and day."""
    return totals.daily_totals(read_table(spark, data_dir, "plays"))


def listening_totals_windows(
    spark: SparkSession, data_dir: str, window_keys: Sequence[str] = WINDOW_KEYS
) -> DataFrame:
    """Aggregate plays, distinct tracks and artists, duration and time range per listener and rolling window.

    ``serving.getters.get_totals`` serves one window of this mart, or all of them ordered by key.
    """
    return totals.compute_window_totals(
        read_table(spark, data_dir, "plays"), RollingScope(window_keys)
    )


def top_tracks_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 50 tracks per month and year."""
    return leaderboards.top_tracks(
        read_table(spark, data_dir, "plays"), CalendarScope()
    )


def top_tracks_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 50 tracks per rolling window."""
    return leaderboards.top_tracks(read_table(spark, data_dir, "plays"), RollingScope())


def top_artists_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 50 lead artists per month and year."""
    return leaderboards.top_artists(
        *read_tables(spark, data_dir, "plays", "artists"), CalendarScope()
    )


def top_artists_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 50 lead artists per rolling window."""
    return leaderboards.top_artists(
        *read_tables(spark, data_dir, "plays", "artists"), RollingScope()
    )


def top_genres_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 50 genres per month and year."""
    return leaderboards.top_genres(
        *read_tables(spark, data_dir, "plays", "artists"), CalendarScope()
    )


def top_genres_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's top 50 genres per rolling window."""
    return leaderboards.top_genres(
        *read_tables(spark, data_dir, "plays", "artists"), RollingScope()
    )


def latest_track_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the track dimension, taking each track's attributes from its latest play across all listeners."""
    return leaderboards.build_track_dimension(read_table(spark, data_dir, "plays"))


def publish_marts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the nine marts, as views or as tables at ``location``, and return a summary row for each."""
    marts = publishing.build_marts(
        *read_tables(spark, data_dir, "plays", "artists"), share_work=True
    )
    if location is None:
        return publishing.summarize_marts(publishing.publish_views(marts))
    return publishing.summarize_marts(publishing.publish_tables(marts, location))


def daily_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new snapshots, refresh only the affected days and return the stored daily totals."""
    warehouse = Warehouse.scratch(spark, data_dir, "snapshots", "plays")
    load_with_daily_totals(warehouse)
    return warehouse.daily_totals.read()
