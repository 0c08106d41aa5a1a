"""Dashboard queries over a directory of input tables.

Individual queries build only the requested window or period type instead of the whole mart. When
``listener_id`` is given, only that listener's plays are read.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playmart import report_dates
from playmart.ingest.items import extract_plays
from playmart.marts.leaderboards import (
    artist_totals,
    rank_artists,
    rank_genres,
    top_artists,
    top_genres,
    top_tracks,
)
from playmart.marts.publishing import build_marts, publish_views
from playmart.marts.totals import (
    RECENT_PLAYS_LIMIT,
    daily_totals,
    recent_plays,
    compute_window_totals,
)
from playmart.operators.periods import (
    ALL_TIME,
    WINDOW_KEYS,
    CalendarScope,
    RollingScope,
    anchored_scopes,
)
from playmart.operators.plays import LEADERBOARD_SIZE
from playmart.serving import dashboard, getters
from playmart.session import materialize
from playmart.sources.inputs import read_table, read_tables


def top_tracks_from_snapshots(
    spark: SparkSession, data_dir: str, window_key: str = "30d"
) -> DataFrame:
    """Compute each listener's top tracks for one rolling window directly from the raw JSON.

    An unknown window key returns no rows.
    """
    track_columns = ["track_id", "track_name", "artist_names", "album_cover_url"]
    parsed_plays = extract_plays(read_table(spark, data_dir, "snapshots"))
    # The leaderboard scans the plays twice, so materialize them to parse the JSON only once.
    plays = materialize(
        parsed_plays.select("listener_id", "played_at", "duration_ms", *track_columns),
        "plays",
    )
    leaderboard = top_tracks(plays, _get_window_scope(window_key))
    return getters.get_top_rolling(leaderboard, window_key).select(
        "listener_id",
        *track_columns,
        "play_count",
        "total_minutes",
        "last_played_at",
        "rank",
    )


def listener_dashboard(
    spark: SparkSession, data_dir: str, listener_id: int | None = None
) -> DataFrame:
    """Build a listener's dashboard sections from the published mart views. Defaults to the most active listener."""
    plays, artists = read_tables(spark, data_dir, "plays", "artists")
    marts = publish_views(build_marts(plays, artists))
    return dashboard.build_dashboard_sections(
        marts,
        (
            dashboard.get_most_active_listener(plays)
            if listener_id is None
            else listener_id
        ),
    )


def get_recent(
    spark: SparkSession,
    data_dir: str,
    limit: int = RECENT_PLAYS_LIMIT,
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's latest plays in serving order, capped at the 50 stored in the mart."""
    return getters.get_recent(recent_plays(_plays(spark, data_dir, listener_id)), limit)


def get_top_rolling(
    spark: SparkSession,
    data_dir: str,
    window_key: str = "30d",
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's track, artist and genre leaderboards for one window. An unknown key returns no rows."""
    plays = _plays(spark, data_dir, listener_id)
    artists = read_table(spark, data_dir, "artists")
    _, track_scope, artist_scope = anchored_scopes(
        plays, _get_window_scope(window_key).window_keys
    )
    totals = materialize(artist_totals(plays, artist_scope), "artist-totals")
    leaderboards = {
        "'track', track_name, track_id, artist_names, album_cover_url": top_tracks(
            plays, track_scope
        ),
        "'artist', artist_names, NULL, NULL, image_url": rank_artists(
            totals, artists, artist_scope
        ),
        "'genre', genre, NULL, NULL, NULL": rank_genres(totals, artists, artist_scope),
    }
    key_columns = ["listener_id", "window_key", "window_label", "rank"]
    metric_columns = [
        "play_count",
        "total_minutes",
        "total_hours",
        "total_days",
        "last_played_at",
    ]
    entity_dfs = (
        getters.get_top_rolling(df, window_key).selectExpr(
            *key_columns, *entity_sql.split(", "), *metric_columns
        )
        for entity_sql, df in leaderboards.items()
    )
    entity_columns = ["entity", "name", "track_id", "artist_names", "image_url"]
    return reduce(DataFrame.union, entity_dfs).toDF(
        *key_columns, *entity_columns, *metric_columns
    )


def get_totals(
    spark: SparkSession,
    data_dir: str,
    window_key: str | None = None,
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's totals for one rolling window, or for all windows in lexicographic key order."""
    totals = compute_window_totals(
        _plays(spark, data_dir, listener_id), _get_window_scope(window_key)
    )
    return getters.get_totals(totals, window_key)


def recent_plays_pages(
    spark: SparkSession, data_dir: str, listener_id: int | None = None
) -> DataFrame:
    """Return each listener's 50 latest plays in pages of ten."""
    return dashboard.paginate_plays(recent_plays(_plays(spark, data_dir, listener_id)))


def latest_calendar_leaders(
    spark: SparkSession,
    data_dir: str,
    period_type: str = "month",
    limit: int = LEADERBOARD_SIZE,
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's latest calendar leaderboard rows for tracks and genres."""
    plays = _plays(spark, data_dir, listener_id)
    scope = CalendarScope([period_type])

    def select_top_entries(
        entity: str, leaderboard: DataFrame, track_id_sql: str, name_sql: str
    ) -> DataFrame:
        return getters.get_top_calendar(leaderboard, period_type, limit).selectExpr(
            "listener_id",
            f"'{entity}' AS entity",
            "position",
            "period_label",
            "rank",
            f"{track_id_sql} AS track_id",
            f"{name_sql} AS name",
            "play_count",
            "total_minutes",
        )

    tracks = top_tracks(plays, scope)
    genres = top_genres(plays, read_table(spark, data_dir, "artists"), scope)
    return select_top_entries("track", tracks, "track_id", "track_name").union(
        select_top_entries("genre", genres, "NULL", "genre")
    )


def daily_totals_since(
    spark: SparkSession,
    data_dir: str,
    from_date: date = report_dates.DAILY_TOTALS_FROM,
    newest_first: bool = True,
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's daily totals on or after ``from_date``."""
    daily = daily_totals(_plays(spark, data_dir, listener_id))
    return getters.get_daily(daily, from_date, newest_first).select(
        "listener_id",
        "play_date",
        "position",
        "play_count",
        "distinct_track_count",
        "total_minutes",
    )


def headline_totals(
    spark: SparkSession, data_dir: str, listener_id: int | None = None
) -> DataFrame:
    """Return each listener's all-time totals of minutes, songs and artists."""
    totals = compute_window_totals(
        _plays(spark, data_dir, listener_id), RollingScope([ALL_TIME])
    )
    return dashboard.get_headline_metrics(totals)


def daily_minutes_series(
    spark: SparkSession,
    data_dir: str,
    today: date = report_dates.TODAY,
    days: int = 90,
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's daily minutes over 7, 30 or 90 days, filling missing dates with 0."""
    return dashboard.build_minutes_series(
        daily_totals(_plays(spark, data_dir, listener_id)), today, days
    )


def today_minutes(
    spark: SparkSession,
    data_dir: str,
    today: date = report_dates.TODAY,
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's listening minutes on ``today``."""
    return dashboard.get_minutes_for_day(_plays(spark, data_dir, listener_id), today)


def leaderboard_cards(
    spark: SparkSession,
    data_dir: str,
    n: int = dashboard.CARD_SIZE,
    listener_id: int | None = None,
) -> DataFrame:
    """Return each listener's top ``n`` tracks and artists (past 30 days) and genres (all time)."""
    plays = _plays(spark, data_dir, listener_id)
    artists = read_table(spark, data_dir, "artists")
    _, track_scope, artist_scope = anchored_scopes(plays, [dashboard.RECENT_WINDOW])
    return dashboard.build_leaderboard_cards(
        top_tracks(plays, track_scope, n),
        top_artists(plays, artists, artist_scope, n),
        top_genres(plays, artists, RollingScope([ALL_TIME]), n),
        n,
    )


def play_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every item in the raw poll responses, formatted for display."""
    return dashboard.list_items(read_table(spark, data_dir, "poll_responses"))


def _plays(spark: SparkSession, data_dir: str, listener_id: int | None) -> DataFrame:
    filters = {} if listener_id is None else {"listener_id": listener_id}
    return getters.filter_mart(read_table(spark, data_dir, "plays"), filters)


def _get_window_scope(window_key: str | None) -> RollingScope:
    """Return a scope for the requested window, or for all windows if the key is None or unknown."""
    return RollingScope([window_key]) if window_key in WINDOW_KEYS else RollingScope()
