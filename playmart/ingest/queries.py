"""Ingest jobs that read a directory of input tables and write stored tables to the scratch directory."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart import report_dates
from playmart.ingest import cursors, items, loading
from playmart.ingest.responses import (
    classify_responses,
    log_responses,
    quarantine_responses,
)
from playmart.schemas import PLAY_COLUMNS
from playmart.session import is_local_mode
from playmart.sources.inputs import read_table, read_tables
from playmart.sources.relational import DatabaseNotConfigured, RelationalTable
from playmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def ingest_responses(
    spark: SparkSession, data_dir: str, now: datetime = report_dates.RESPONSES_UNTIL
) -> DataFrame:
    """Append landed responses that contain plays to the snapshot log and return the log."""
    warehouse = Warehouse.scratch(spark, data_dir, "snapshots")
    log_responses(warehouse, read_table(spark, data_dir, "poll_responses"), now)
    snapshots = warehouse.snapshots.read()
    return snapshots.select("snapshot_id", "listener_id", "collected_at", "payload")


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the deduplicated ``null_payload`` and ``bad_json`` responses, with full payloads."""
    warehouse = Warehouse.scratch(spark, data_dir)
    quarantine_responses(
        warehouse, classify_responses(read_table(spark, data_dir, "poll_responses"))
    )
    return warehouse.rejected_responses.read()


def track_history(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Rebuild the plays table from raw snapshots and return one typed row per listener and timestamp."""
    warehouse = Warehouse.scratch(spark, data_dir, "snapshots")
    loading.rebuild_plays(warehouse, strict)
    return warehouse.plays.read().select(*PLAY_COLUMNS)


def track_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots newer than each listener's high-water mark and return the plays table."""
    warehouse = Warehouse.scratch(spark, data_dir, "snapshots", "plays")
    loading.load_new_snapshots(warehouse)
    return warehouse.plays.read().select(*PLAY_COLUMNS)


def pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots newer than the high-water marks, which the next incremental load will process."""
    snapshots, plays = read_tables(spark, data_dir, "snapshots", "plays")
    return loading.filter_new_snapshots(
        snapshots, loading.high_water_marks(plays)
    ).drop("payload")


def rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every payload and item that fails validation, with the rejection reason."""
    warehouse = Warehouse.scratch(spark, data_dir)
    validated_items = items.validate_items(read_table(spark, data_dir, "snapshots"))
    loading.quarantine_rejects(warehouse, validated_items)
    return warehouse.rejected_items.read()


def track_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from each play to all its credited artists, in credit order."""
    plays = items.extract_plays(read_table(spark, data_dir, "snapshots"))
    return items.explode_credits(plays)


def resume_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor from which each listener's next poll resumes."""
    return cursors.get_latest_cursors(read_table(spark, data_dir, "snapshots"))


def plays_after_cursor(
    spark: SparkSession, data_dir: str, page_size: int = cursors.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return each listener's next page: their latest landed plays after the resume cursor."""
    responses = read_table(spark, data_dir, "poll_responses")
    return cursors.get_plays_after_cursor(
        responses, resume_cursors(spark, data_dir), page_size
    )


def relational_round_trip(
    spark: SparkSession, data_dir: str, table: RelationalTable | None = None
) -> DataFrame:
    """Append the snapshot log to a relational table and read the table back.

    ``table`` defaults to the one in the session config. If neither is set, the job fails on a
    cluster; in local mode it logs a warning and falls back to an in-process database.
    """
    try:
        table = table or RelationalTable.from_session(spark)
    except DatabaseNotConfigured as error:
        if not is_local_mode(spark):
            raise
        logger.warning(
            "%s An in-memory database that only this process sees stands in.", error
        )
        table = RelationalTable.in_process(spark)
    table.append(read_table(spark, data_dir, "snapshots"), "snapshot_id")
    return table.read(spark, "snapshot_id")
