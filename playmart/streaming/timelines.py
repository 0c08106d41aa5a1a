"""Streaming jobs that maintain time intervals: listening sessions and gaps between polls.

A late event can extend, merge or split intervals that were stored long ago. Each batch therefore
reloads a listener's intervals from the earliest one it could affect, merges in the new events and
upserts the result. Earlier events are never reread, so a long-running session costs no more to
update than a short one.
"""

from pyspark.sql import DataFrame

from playmart.functions import named
from playmart.functions.times import interval_sql, seconds_between
from playmart.ingest.items import extract_play_times
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import SESSION_GAP, merge_runs, aggregate_slot_spans
from playmart.quality.freshness import WARN_AFTER, classify_freshness
from playmart.schemas import PLAY_KEY
from playmart.session import cached
from playmart.sources.stored_table import StoredTable
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import drain

_SPAN_SCHEMA = "listener_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"
_SPAN_KEY = ["listener_id", "first_at"]


def maintain_sessions(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Update listening sessions from a snapshot stream, deduplicating plays by listener and timestamp."""
    drain(snapshots, warehouse, "live_sessions", _update_sessions)


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Read the stored sessions, including those that may still be open."""
    sessions = _sessions_table(warehouse).read()
    return sessions.selectExpr(
        "listener_id",
        "first_at AS first_played_at",
        "last_at AS last_played_at",
        "event_count AS play_count",
    )


def _sessions_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "live_sessions",
        f"{_SPAN_SCHEMA}, event_count BIGINT, batch_id BIGINT",
        "last_at",
    )


def _update_sessions(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    processed_plays = warehouse.table(
        "live_sessions_plays",
        "listener_id BIGINT, played_at TIMESTAMP_NTZ",
        "played_at",
    )
    with (
        cached(extract_play_times(batch).distinct()) as batch_plays,
        cached(processed_plays.without_stored(batch_plays, PLAY_KEY)) as new_plays,
    ):
        _merge_into_sessions(_sessions_table(warehouse), new_plays, batch_id)
        processed_plays.append(new_plays)


def _merge_into_sessions(
    sessions: StoredTable, plays: DataFrame, batch_id: int
) -> None:
    lower_bounds = _get_earliest_times(
        plays, f"played_at - {interval_sql(SESSION_GAP)}"
    )
    with cached(
        _beside(sessions, lower_bounds).filter("last_at >= since")
    ) as affected_sessions:
        # Skip replays: sessions with this batch id were committed before a failure and already include its plays.
        if affected_sessions.filter(f"batch_id = {batch_id}").isEmpty():
            new_spans = aggregate_slot_spans(plays, "played_at", SESSION_GAP)
            spans = affected_sessions.unionByName(new_spans, allowMissingColumns=True)
            merged = merge_runs(spans, SESSION_GAP).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )
            sessions.upsert(merged, _SPAN_KEY, stale=affected_sessions)


def maintain_silences(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Incrementally update the gaps between snapshots. A late snapshot splits the gap it falls in.

    A timestamp within an existing run of polls has no effect, so the runs are the only state needed.
    """
    drain(
        snapshots.select("listener_id", "collected_at"),
        warehouse,
        "live_poll_runs",
        _update_poll_runs,
    )


def read_freshness_gaps(warehouse: Warehouse) -> DataFrame:
    """Read the gaps between each listener's snapshots that exceed a freshness threshold."""
    return (
        _poll_runs_table(warehouse)
        .read()
        .filter("next_at IS NOT NULL")
        .selectExpr("listener_id", "last_at AS gap_start", "next_at AS gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .select("*", classify_freshness("gap_seconds"))
    )


def _poll_runs_table(warehouse: Warehouse) -> StoredTable:
    """Return the table of poll runs with no long gap. ``next_at`` is the next run's start, or null for the last."""
    return warehouse.table(
        "live_poll_runs", f"{_SPAN_SCHEMA}, next_at TIMESTAMP_NTZ", "next_at"
    )


def _update_poll_runs(warehouse: Warehouse, batch: DataFrame, _batch_id: int) -> None:
    runs = _poll_runs_table(warehouse)
    with cached(aggregate_slot_spans(batch, "collected_at", WARN_AFTER)) as new_spans:
        affected_runs = _beside(
            runs, _get_earliest_times(new_spans, "first_at")
        ).filter("next_at IS NULL OR next_at > since")
        with cached(affected_runs):
            spans = affected_runs.unionByName(new_spans, allowMissingColumns=True)
            merged = merge_runs(spans, WARN_AFTER).selectExpr(
                "*",
                "lead(first_at) OVER (PARTITION BY listener_id ORDER BY first_at) AS next_at",
            )
            runs.upsert(merged, _SPAN_KEY, stale=affected_runs)


def _get_earliest_times(df: DataFrame, time_expr: str) -> DataFrame:
    """Return the minimum of ``time_expr`` per listener as ``since``."""
    return df.groupBy("listener_id").agg(*named(since=f"min({time_expr})"))


def _beside(table: StoredTable, lower_bounds: DataFrame) -> DataFrame:
    """Join stored rows to each listener's ``since`` bound, pruning months before the earliest bound."""
    stored_df = table.read_months_from(lower_bounds, "since")
    return lookup_join(stored_df, lower_bounds, ["listener_id"], spread_by=[table.time])
