"""Streaming jobs that incrementally maintain totals and leaderboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.artists.by_name import count_artists_by_main_genre
from playmart.functions import named
from playmart.functions.times import total_duration_columns
from playmart.ingest.items import extract_plays
from playmart.ingest.loading import filter_newer_than_stored
from playmart.marts.maintenance import DAY_KEY, read_plays_for_affected_days
from playmart.marts.totals import daily_totals
from playmart.operators.joins import lookup_join
from playmart.operators.periods import WINDOW_DAYS, RollingScope
from playmart.operators.plays import (
    LEADERBOARD_SIZE,
    MOST_PLAYED_FIRST,
    filter_dated_plays,
    filter_plays_with_artist,
    filter_plays_with_track,
)
from playmart.operators.ranking import top_k
from playmart.schemas import PLAY_KEY
from playmart.session import cached, materialize
from playmart.sources.stored_table import StoredTable
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import drain

_COUNTED_PLAY_SCHEMA = (
    "listener_id BIGINT, played_at TIMESTAMP_NTZ, track_id STRING, duration_ms INT"
)


def live_daily_totals(warehouse: Warehouse) -> StoredTable:
    """Return the output table of :func:`maintain_daily_totals`."""
    schema = """
        listener_id BIGINT, play_date DATE, play_count BIGINT, distinct_track_count BIGINT,
        total_duration_ms BIGINT"""
    return warehouse.table("live_daily_totals", schema, "play_date")


def maintain_daily_totals(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Update daily totals from a snapshot stream, counting each play once.

    The latest record for each play is kept in a narrow state table, from which the days affected by a
    batch are recomputed. A newer record therefore replaces the previous track and duration in the totals.
    """
    schema = f"{_COUNTED_PLAY_SCHEMA}, ingested_at TIMESTAMP_NTZ, snapshot_id BIGINT"

    def process_batch(
        batch_warehouse: Warehouse, batch: DataFrame, _batch_id: int
    ) -> None:
        state_table = batch_warehouse.table(
            "live_daily_totals_plays", schema, "played_at"
        )
        with cached(extract_plays(batch).select(*state_table.schema.names)) as plays:
            state_table.upsert(filter_newer_than_stored(state_table, plays), PLAY_KEY)
            live_daily_totals(batch_warehouse).upsert(
                daily_totals(read_plays_for_affected_days(state_table, plays)), DAY_KEY
            )

    drain(snapshots, warehouse, "live_daily_totals", process_batch)


def live_top_tracks(warehouse: Warehouse, window_key: str = "30d") -> StoredTable:
    """Return the output table of :func:`maintain_top_tracks`."""
    schema = """
        listener_id BIGINT, rank BIGINT, track_id STRING, play_count BIGINT, total_minutes DOUBLE,
        last_played_at TIMESTAMP_NTZ"""
    return warehouse.table(f"live_top_tracks_{window_key}", schema)


def maintain_top_tracks(
    warehouse: Warehouse, plays: DataFrame, window_key: str = "30d"
) -> None:
    """Update each listener's rolling-window track leaderboard from a play stream.

    Windows only move forward, so plays that arrive outside their window are dropped. The rest go to an append-only
    state table, and each batch reads only the months that overlap its listeners' windows. Duplicate plays all
    count and there is no unique key, so each append records its batch id to avoid appending a replayed batch twice.
    """
    job_name = f"live_top_tracks_{window_key}"
    listener_key = ["listener_id"]
    window_days = WINDOW_DAYS[window_key]

    def process_batch(
        batch_warehouse: Warehouse, batch: DataFrame, batch_id: int
    ) -> None:
        state_table = batch_warehouse.table(
            f"{job_name}_plays", _COUNTED_PLAY_SCHEMA, "played_at"
        )
        anchors_table = batch_warehouse.table(
            f"{job_name}_anchors", "listener_id BIGINT, anchor TIMESTAMP_NTZ"
        )
        anchors = materialize(
            batch.groupBy(*listener_key)
            .agg(*named(latest="max(played_at)"))
            .join(anchors_table.read(), listener_key, "left")
            .selectExpr("listener_id", "greatest(latest, anchor) AS anchor"),
            "anchors",
        )
        scope = RollingScope([window_key], anchors)
        anchors_table.upsert(anchors, listener_key)
        if state_table.notes().get("batch_id") != batch_id:
            state_table.append(scope.with_age(batch), batch_id=batch_id)

        window_dates_sql = f"explode(sequence(to_date(anchor) - {window_days}, to_date(anchor))) AS played_at"
        candidate_plays = (
            state_table.read_months_of(anchors.selectExpr(window_dates_sql))
            if window_days
            else state_table.read()
        )
        ranked = top_k(
            scope.totals(candidate_plays, ["track_id"]),
            listener_key,
            f"{MOST_PLAYED_FIRST}, track_id",
            LEADERBOARD_SIZE,
        )
        live_top_tracks(batch_warehouse, window_key).upsert(
            ranked.select("*", *total_duration_columns("minutes")),
            listener_key,
            anchors,
        )

    valid_plays = filter_plays_with_track(filter_dated_plays(plays)).select(
        "listener_id", "played_at", "track_id", "duration_ms"
    )
    drain(valid_plays, warehouse, job_name, process_batch)


def live_genre_trends(warehouse: Warehouse) -> StoredTable:
    """Return the output table of :func:`maintain_genre_trends`."""
    schema = """
        window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, genre STRING, play_count BIGINT,
        total_minutes DOUBLE"""
    return warehouse.table("live_genre_trends", schema)


def maintain_genre_trends(
    warehouse: Warehouse, plays: DataFrame, artists: DataFrame
) -> None:
    """Update play totals per genre over seven-day sliding windows that start daily at midnight UTC.

    This is a native streaming aggregation. Its state is one row per day and genre, small enough to
    retain indefinitely, so no watermark is needed and late plays are never dropped.
    """
    valid_plays = filter_plays_with_artist(filter_dated_plays(plays))
    genres = count_artists_by_main_genre(artists).filter("genre IS NOT NULL")
    trends = (
        lookup_join(
            valid_plays, genres, ["artist_name"], spread_by=["listener_id", "played_at"]
        )
        .groupBy(F.window("played_at", "7 days", "1 day"), "genre")
        .agg(
            *named(play_count="sum(artist_count)"),
            *total_duration_columns(
                "minutes", milliseconds="sum(duration_ms * artist_count)"
            ),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )

    def process_batch(
        batch_warehouse: Warehouse, updated_trends: DataFrame, _batch_id: int
    ) -> None:
        live_genre_trends(batch_warehouse).upsert(
            updated_trends, ["window_start", "genre"]
        )

    drain(trends, warehouse, "live_genre_trends", process_batch, mode="update")
