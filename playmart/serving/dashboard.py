"""Format mart rows for the dashboard: pages, headline metrics, a time series and leaderboard cards."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import conform_to_schema, named
from playmart.functions.fields import parse_timestamp
from playmart.functions.text import format_genre, default_if_empty
from playmart.functions.times import MILLISECONDS_PER_UNIT, round_for_display
from playmart.ingest.items import explode_items
from playmart.operators.periods import ALL_TIME
from playmart.serving.getters import (
    get_daily,
    get_recent,
    get_top_rolling,
    get_totals,
    filter_mart,
)

PAGE_SIZE = 10
SERIES_LENGTHS = (7, 30, 90)

CARD_SIZE = 5
RECENT_WINDOW = "30d"
CARD_WINDOWS = {"tracks": RECENT_WINDOW, "artists": RECENT_WINDOW, "genres": ALL_TIME}

SECTION_ROW_SCHEMA = """
    listener_id BIGINT, section STRING, position BIGINT, played_at TIMESTAMP_NTZ, play_date DATE, track_id STRING,
    track_name STRING, artist_names STRING, album_name STRING, album_cover_url STRING, image_url STRING,
    genre STRING, play_count BIGINT, distinct_artist_count BIGINT, total_minutes DOUBLE, total_hours DOUBLE,
    total_days DOUBLE, last_played_at TIMESTAMP_NTZ"""


def build_dashboard_sections(
    marts: Mapping[str, DataFrame], listener_id: int | None
) -> DataFrame:
    """Build one listener's dashboard from the published ``marts``, keyed by ``section`` and 1-based ``position``.

    The sections are all-time ``totals``, ``daily`` totals (oldest first), top ``tracks`` and ``artists`` for the
    past 30 days, all-time ``genres`` and ``recent`` plays. Columns missing from a section's mart are null.
    An unknown listener returns no rows. The listener filter is pushed down to the scans, including through views.
    """

    def filter_to_listener(mart_name: str) -> DataFrame:
        return filter_mart(marts[mart_name], {"listener_id": listener_id})

    sections = {
        "totals": get_totals(filter_to_listener("listening_totals_windows"), ALL_TIME),
        "daily": get_daily(filter_to_listener("daily_listening_totals")),
        **{
            card: get_top_rolling(filter_to_listener(f"top_{card}_rolling"), window)
            for card, window in CARD_WINDOWS.items()
        },
        "recent": get_recent(filter_to_listener("recent_tracks")),
    }
    section_dfs = (
        conform_to_schema(df.withColumn("section", F.lit(name)), SECTION_ROW_SCHEMA)
        for name, df in sections.items()
    )
    return reduce(DataFrame.union, section_dfs)


def get_most_active_listener(plays: DataFrame) -> int | None:
    """Return the id of the listener with the most plays (lowest id on ties), or None if there are no plays."""
    top_listener = (
        plays.groupBy("listener_id")
        .count()
        .orderBy(F.desc("count"), "listener_id")
        .first()
    )
    return top_listener.listener_id if top_listener else None


def paginate_plays(
    recent: DataFrame, page: int | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split recent plays into pages numbered from 1. Return all pages, or only ``page`` if given."""
    pages = get_recent(recent).select(
        "listener_id",
        *named(
            page=f"int((position - 1) DIV {page_size}) + 1",
            row_on_page=f"(position - 1) % {page_size} + 1",
        ),
        "track_name",
        default_if_empty("artist_names", "Unknown").alias("artist_display"),
        "album_name",
        "played_at",
    )
    return pages if page is None else filter_mart(pages, {"page": page})


def get_headline_metrics(window_totals: DataFrame) -> DataFrame:
    """Return non-null all-time totals of minutes, songs and artists. Songs count plays, not distinct tracks."""
    minutes = F.expr("coalesce(total_minutes, 0D)")
    return filter_mart(window_totals, {"window_key": ALL_TIME}).select(
        "listener_id",
        minutes.alias("total_minutes"),
        round_for_display(minutes).cast("bigint").alias("display_minutes"),
        *named(total_songs="play_count", total_artists="distinct_artist_count"),
    )


def build_minutes_series(daily: DataFrame, today: date, days: int = 90) -> DataFrame:
    """Return daily listening minutes for ``days`` consecutive days, filling missing dates with 0.

    The series ends at the later of today and the listener's last play date. Today always has the
    last ``position``: it is moved there, or appended if future-dated plays pushed it out of range.
    """
    if days not in SERIES_LENGTHS:
        raise ValueError(f"A series has one of {SERIES_LENGTHS} days, not {days}.")
    today_sql = f"DATE '{today.isoformat()}'"
    dates_sql = f"array_append(array_remove(sequence(last_day - {days - 1}, last_day), {today_sql}), {today_sql})"
    date_spine = (
        daily.filter("play_date IS NOT NULL")
        .groupBy("listener_id")
        .agg(*named(last_day=f"greatest(max(play_date), {today_sql})"))
        .selectExpr("listener_id", f"posexplode({dates_sql}) AS (i, play_date)")
    )
    recent_daily = daily.filter(f"play_date > {today_sql} - {days}")
    return date_spine.join(recent_daily, ["listener_id", "play_date"], "left").select(
        "listener_id",
        *named(position="i + 1"),
        "play_date",
        _round_chart_minutes(F.col("total_minutes")),
    )


def get_minutes_for_day(plays: DataFrame, today: date) -> DataFrame:
    """Return each listener's listening minutes on ``today``, defaulting to 0."""
    total_ms = F.sum(F.when(F.to_date("played_at") == today, F.col("duration_ms")))
    return plays.groupBy("listener_id").agg(
        _round_chart_minutes(total_ms / MILLISECONDS_PER_UNIT["minutes"])
    )


def build_leaderboard_cards(
    tracks: DataFrame, artists: DataFrame, genres: DataFrame, n: int = CARD_SIZE
) -> DataFrame:
    """Return the top ``n`` entries from each of the three rolling leaderboards, with display titles."""

    def build_card(
        name: str,
        leaderboard: DataFrame,
        title: Column,
        subtitle: Column,
        image_url: Column,
    ) -> DataFrame:
        return get_top_rolling(leaderboard, CARD_WINDOWS[name], n).select(
            "listener_id",
            F.lit(name).alias("card"),
            "rank",
            title.alias("title"),
            subtitle.alias("subtitle"),
            image_url.alias("image_url"),
            "play_count",
        )

    null_column = F.lit(None)
    artist_display = default_if_empty("artist_names", "Unknown Artist")
    return (
        build_card(
            "tracks",
            tracks,
            F.col("track_name"),
            artist_display,
            F.col("album_cover_url"),
        )
        .union(
            build_card(
                "artists",
                artists,
                F.col("artist_names"),
                null_column,
                F.col("image_url"),
            )
        )
        .union(
            build_card(
                "genres", genres, format_genre("genre"), null_column, null_column
            )
        )
    )


def list_items(responses: DataFrame) -> DataFrame:
    """Format all fetched items for display, including invalid ones, with artists in credit order."""
    items = explode_items(responses).withColumn(
        "played_at", parse_timestamp("item.played_at")
    )
    formatted_items = items.selectExpr(
        "response_id",
        "item_position",
        "listener_id",
        "coalesce(left(string(played_at), 19) || ' UTC', item.played_at, '') AS played_at_text",
        "coalesce(item.track.name, 'Unknown Title') AS title",
        "coalesce(array_join(item.track.artists.name, ', '), '') AS artists",
        "coalesce(item.track.album.name, 'Unknown Album') AS album",
        "coalesce(item.track.external_urls.web, 'N/A') AS url",
    )
    # Deduplicate redelivered responses after the projection, where rows are much smaller than the raw payload.
    return formatted_items.distinct()


def _round_chart_minutes(minutes: Column) -> Column:
    return round_for_display(F.coalesce(minutes, F.lit(0.0)), places=2).alias("minutes")
