"""Freshness checks and ingestion lag metrics for the snapshot log and the play table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.times import timestamp_literal, micros_between, seconds_between
from playmart.ingest.items import extract_play_times
from playmart.operators.plays import filter_dated_plays
from playmart.operators.quantiles import exact_percentiles, count_leading_digits
from playmart.session import materialize

WARN_AFTER = timedelta(hours=3)
ERROR_AFTER = timedelta(hours=6)


def classify_freshness(age_col: str) -> Column:
    """Map an age in seconds to a ``status``. Thresholds must be strictly exceeded; a null age is an error."""
    return F.expr(f"""
        CASE
            WHEN {age_col} IS NULL OR {age_col} > {ERROR_AFTER.total_seconds()}D THEN 'error'
            WHEN {age_col} > {WARN_AFTER.total_seconds()}D THEN 'warn'
            ELSE 'pass'
        END AS status""")


def check_freshness(
    snapshots: DataFrame, now: datetime, by: Sequence[str] = ("listener_id",)
) -> DataFrame:
    """Check the latest snapshot's age per ``by`` group. Empty polls aren't logged, so idle listeners appear stale."""
    return (
        snapshots.groupBy(*by)
        .agg(
            *named(last_collected_at="max(collected_at)"),
            timestamp_literal(now).alias("now"),
        )
        .withColumn("age_seconds", seconds_between("last_collected_at", "now"))
        .select(
            *by, "last_collected_at", "age_seconds", classify_freshness("age_seconds")
        )
    )


def reconcile_latest(snapshots: DataFrame, plays: DataFrame) -> DataFrame:
    """Compare each listener's latest raw and stored play timestamps, and count their stored plays."""
    raw_plays = extract_play_times(snapshots).selectExpr("*", "false AS stored")
    polled_listeners = snapshots.selectExpr(
        "listener_id", "NULL AS played_at", "false AS stored"
    )
    return (
        plays.selectExpr("listener_id", "played_at", "true AS stored")
        .union(raw_plays)
        .union(polled_listeners)
        .groupBy("listener_id")
        .agg(
            *named(
                plays_row_count="count_if(stored)",
                latest_raw_played_at="max(played_at) FILTER (WHERE NOT stored)",
                latest_fact_played_at="max(played_at) FILTER (WHERE stored)",
            )
        )
        .selectExpr("*", "latest_raw_played_at <=> latest_fact_played_at AS in_sync")
    )


def get_latest_plays(plays: DataFrame, n: int, as_of: datetime) -> DataFrame:
    """Return the ``n`` latest plays across all listeners up to ``as_of``. Each task emits only its local top ``n``."""
    output_cols = [
        "listener_id",
        "track_name",
        "artist_names",
        "context_uri",
        "ingested_at",
    ]
    newest_first = [F.desc("played_at"), *map(F.asc_nulls_last, output_cols)]
    plays_as_of = plays.filter(F.col("played_at") <= timestamp_literal(as_of))
    return plays_as_of.select("played_at", *output_cols).orderBy(*newest_first).limit(n)


def compute_ingest_lag(plays: DataFrame) -> DataFrame:
    """Compute lag statistics per ingestion date, including the exact median and 95th percentile."""
    lags = filter_dated_plays(plays).select(
        F.to_date("ingested_at").alias("ingest_date"),
        micros_between("played_at", "ingested_at").alias("lag"),
    )
    is_late = f"lag > {ERROR_AFTER // timedelta(microseconds=1)}"
    extra_aggs = named(
        future="count_if(lag < 0)", late=f"count_if({is_late})", longest="max(lag)"
    )
    leading_counts = materialize(
        count_leading_digits(lags, "ingest_date", "lag", *extra_aggs), "lags"
    )
    daily_stats = leading_counts.groupBy("ingest_date").agg(
        *named(
            play_count="sum(count)",
            future_count="sum(future)",
            late_count="sum(late)",
            max_lag_seconds="max(longest) / 1e6",
        )
    )
    percentiles = (
        exact_percentiles(lags, "ingest_date", "lag", [50, 95], leading_counts)
        .groupBy("ingest_date")
        .agg(
            *named(
                median_lag_seconds="max(lag) FILTER (WHERE percent = 50) / 1e6",
                p95_lag_seconds="max(lag) FILTER (WHERE percent = 95) / 1e6",
            )
        )
    )
    return daily_stats.join(percentiles, "ingest_date").selectExpr(
        "* EXCEPT (max_lag_seconds)", "max_lag_seconds"
    )
