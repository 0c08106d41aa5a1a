"""Data quality checks and audits over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.ingest.items import extract_plays
from playmart.marts.publishing import build_marts
from playmart.quality import (
    attribution,
    data_tests,
    deliveries,
    field_profile,
    freshness,
    gate,
)
from playmart.report_dates import PLAYS_UNTIL, RESPONSES_UNTIL, SNAPSHOTS_UNTIL
from playmart.sources.inputs import read_table, read_tables


def declared_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the 32 not-null, accepted-value and uniqueness tests."""
    plays = read_table(spark, data_dir, "plays")
    marts = build_marts(plays, read_table(spark, data_dir, "artists"), share_work=True)
    return data_tests.check_warehouse(plays, marts)


def warehouse_check(
    spark: SparkSession, data_dir: str, now: datetime = RESPONSES_UNTIL
) -> DataFrame:
    """Return failing test rows and any log freshness finding. The ``gate`` command fails if any is an error."""
    plays, artists, snapshots = read_tables(
        spark, data_dir, "plays", "artists", "snapshots"
    )
    return gate.findings(
        plays, build_marts(plays, artists, share_work=True), snapshots, now
    )


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOTS_UNTIL
) -> DataFrame:
    """Check the age of each listener's latest snapshot: a warning after 3 hours, an error after 6."""
    return freshness.check_freshness(read_table(spark, data_dir, "snapshots"), now)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listener's latest raw play has been loaded into the plays table."""
    return freshness.reconcile_latest(
        *read_tables(spark, data_dir, "snapshots", "plays")
    )


def spot_check_plays(
    spark: SparkSession, data_dir: str, n: int = 20, as_of: datetime = PLAYS_UNTIL
) -> DataFrame:
    """Return the latest plays up to ``as_of`` for spot-checking the most recent load."""
    return freshness.get_latest_plays(read_table(spark, data_dir, "plays"), n, as_of)


def poll_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls that were logged, skipped as empty or quarantined each day."""
    return deliveries.summarize_poll_outcomes(
        read_table(spark, data_dir, "poll_responses")
    )


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion lag of plays per load date."""
    return freshness.compute_ingest_lag(read_table(spark, data_dir, "plays"))


def duplicate_play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``(listener_id, played_at)`` keys in the plays table."""
    return deliveries.find_duplicate_play_keys(read_table(spark, data_dir, "plays"))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays delivered more than once and flag those with conflicting values."""
    return deliveries.find_redelivered_plays(read_table(spark, data_dir, "snapshots"))


def skipped_snapshot_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that the incremental load skips because of the high-water mark."""
    return deliveries.find_skipped_plays(
        *read_tables(spark, data_dir, "snapshots", "plays")
    )


def poll_overflow_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible gaps in listening history caused by fetching only one page per poll."""
    return deliveries.find_overflow_gaps(read_table(spark, data_dir, "snapshots"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path and JSON type in the snapshot log."""
    return field_profile.profile_fields(read_table(spark, data_dir, "snapshots"))


def lead_artist_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the lead artist in the marts and the first-credited artist in the dimension."""
    return attribution.find_lead_artist_mismatches(
        extract_plays(read_table(spark, data_dir, "snapshots"))
    )


def genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many plays the genre marts drop, count once or count multiple times each month."""
    return attribution.summarize_genre_attribution(
        *read_tables(spark, data_dir, "plays", "artists")
    )


def artist_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names shared by multiple ids, and the plays that fan out when joined on name."""
    return attribution.find_ambiguous_artist_names(
        *read_tables(spark, data_dir, "artists", "plays")
    )
