"""Approximate distinct counts using HyperLogLog sketches, which can be stored and merged."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.text import lead_artist
from playmart.functions.times import timestamp_literal
from playmart.operators.periods import CalendarScope, RollingScope
from playmart.operators.plays import filter_dated_plays, filter_plays_with_artist
from playmart.sources.stored_table import StoredTable
from playmart.sources.warehouse import Warehouse

# A sketch has 2**precision registers and a standard error of about 1.04 / sqrt(2**precision).
SERVICE_HLL_PRECISION = 14
ARTIST_HLL_PRECISION = 13


def estimate_window_reach(plays: DataFrame, as_of: datetime) -> DataFrame:
    """Count plays and estimate distinct listeners, tracks and lead artists per window ending at ``as_of``.

    Each play is added only to the sketches of its narrowest window, which are then merged for wider windows.
    """
    scope = RollingScope()
    entity_columns = {
        "listener": "listener_id",
        "track": "track_id",
        "artist": "artist_name",
    }
    partial_sketches = (
        plays.filter(F.col("played_at") <= timestamp_literal(as_of))
        .withColumns(
            {
                "age": timestamp_literal(as_of) - F.col("played_at"),
                "artist_name": lead_artist(),
            }
        )
        .groupBy(scope.narrowest())
        .agg(
            *named(age="min(age)", plays="count(*)"),
            *named(
                **{
                    name: _hll_sketch_sql(column, SERVICE_HLL_PRECISION)
                    for name, column in entity_columns.items()
                }
            ),
        )
    )
    estimates = {f"{name}_estimate": _estimate(name) for name in entity_columns}
    return (
        scope.assign(partial_sketches)
        .groupBy("window_key")
        .agg(*named(play_count="sum(plays)", **estimates))
    )


def daily_audience_table(warehouse: Warehouse) -> StoredTable:
    """Return the table that stores the output of :func:`build_daily_audience_sketches`."""
    schema = "artist_name STRING, play_date DATE, play_count BIGINT, listeners BINARY"
    return warehouse.table("daily_artist_audience", schema, "play_date")


def build_daily_audience_sketches(plays: DataFrame) -> DataFrame:
    """Compute the play count and a listener sketch (at most 8 KB) per lead artist and day."""
    return (
        filter_plays_with_artist(filter_dated_plays(plays))
        .groupBy("artist_name", *named(play_date="to_date(played_at)"))
        .agg(
            *named(
                play_count="count(*)",
                listeners=_hll_sketch_sql("listener_id", ARTIST_HLL_PRECISION),
            )
        )
    )


def estimate_period_audience(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into monthly and yearly play counts and listener estimates per artist."""
    scope = CalendarScope()
    return (
        scope.assign(daily_sketches, "play_date")
        .groupBy(*scope.keys, "artist_name")
        .agg(
            *named(
                play_count="sum(play_count)", listener_estimate=_estimate("listeners")
            )
        )
    )


def _hll_sketch_sql(column: str, precision: int) -> str:
    # Hash the values first: HLL sketches ignore empty strings, which count as a distinct value here.
    return (
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {precision})"
    )


def _estimate(sketch_column: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_column}))"
