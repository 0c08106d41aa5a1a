"""Sessionization and transition counts over each listener's time-ordered events.

A window partitioned only by listener would put the busiest account into one task. These operators
bucket events into time slots instead. Events are compared only within a slot, and per-listener windows
sort at most one row per slot, so their size is bounded by the time range rather than the event count.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.times import interval_sql, time_bucket

# An inactivity gap strictly longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

# Slot width for counting transitions, as a multiple of the gap. One event in this many is copied to a second slot.
_GAPS_PER_SLOT = 8


def aggregate_slot_spans(events: DataFrame, time_col: str, gap: timedelta) -> DataFrame:
    """Aggregate events to ``first_at``, ``last_at`` and ``event_count`` per listener and slot.

    Slots are ``gap`` wide, so a span cannot contain a period of inactivity longer than ``gap``.
    """
    return events.groupBy("listener_id", time_bucket(time_col, gap).alias("slot")).agg(
        *named(
            first_at=f"min({time_col})",
            last_at=f"max({time_col})",
            event_count="count(*)",
        )
    )


def assign_run_numbers(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add a 1-based ``run`` number per listener, shared by spans at most ``gap`` apart.

    Spans extend from ``first_at`` to ``last_at`` and may overlap or be duplicated.
    """
    listener_window = Window.partitionBy("listener_id").orderBy("first_at", "last_at")
    preceding_window = listener_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_run = F.expr(f"if(first_at - _reach <= {interval_sql(gap)}, 0, 1)")
    return (
        spans.withColumn("_reach", F.max("last_at").over(preceding_window))
        .withColumn("run", F.sum(starts_run).over(listener_window))
        .drop("_reach")
    )


def merge_runs(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each run into one span with ``listener_id``, ``first_at``, ``last_at`` and ``event_count``."""
    return (
        assign_run_numbers(spans, gap)
        .groupBy("listener_id", "run")
        .agg(
            *named(
                first_at="min(first_at)",
                last_at="max(last_at)",
                event_count="sum(event_count)",
            )
        )
        .drop("run")
    )


def deduplicate_by_timestamp(plays: DataFrame, value: Column) -> DataFrame:
    """Return one row per listener and timestamp, keeping the smallest non-null ``value``."""
    return (
        plays.select("listener_id", "played_at", value.alias("value"))
        .dropna()
        .groupBy("listener_id", "played_at")
        .agg(*named(value="min(value)"))
    )


def count_transitions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Count how often value ``dst`` directly follows ``src`` within ``gap``, as ``(src, dst, weight)``.

    ``events`` comes from :func:`deduplicate_by_timestamp`. An event near the start of a slot is copied to the
    previous slot, where it can end a transition but not start one, so no transition is lost at a slot boundary.
    """
    slot_width = gap * _GAPS_PER_SLOT
    own_slot = time_bucket("played_at", slot_width)
    slots = F.sequence(
        time_bucket(f"played_at - {interval_sql(gap)}", slot_width), own_slot
    )
    slot_window = "OVER (PARTITION BY listener_id, slot ORDER BY played_at)"
    return (
        events.select("*", own_slot.alias("own_slot"), F.explode(slots).alias("slot"))
        .selectExpr(
            "*",
            f"lead(value) {slot_window} AS dst",
            f"lead(played_at) {slot_window} AS next_at",
        )
        .filter(f"slot = own_slot AND next_at - played_at <= {interval_sql(gap)}")
        .groupBy(*named(src="value"), "dst")
        .agg(*named(weight="count(*)"))
    )
