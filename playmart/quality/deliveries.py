"""Audits of plays that were delivered twice, skipped by the load or never fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import named
from playmart.functions.fields import parse_timestamp, parse_integer
from playmart.ingest.cursors import DEFAULT_PAGE_SIZE
from playmart.ingest.items import validate_items, extract_plays, get_valid_items
from playmart.ingest.loading import high_water_marks, with_high_water_mark
from playmart.ingest.responses import classify_responses
from playmart.operators.joins import lookup_join
from playmart.operators.payloads import parse_payloads
from playmart.operators.ranking import partition_by_range
from playmart.schemas import PLAY_COLUMNS, PLAY_KEY
from playmart.session import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def summarize_poll_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses, listeners and items by collection date and ingestion outcome."""
    outcome = "coalesce(reason, if(item_count > 0, 'logged', 'no_items'))"
    return (
        classify_responses(responses)
        .groupBy(*named(poll_date="to_date(collected_at)", outcome=outcome))
        .agg(
            *named(
                response_count="count(*)",
                listener_count="count(DISTINCT listener_id)",
                item_count="sum(item_count)",
            )
        )
    )


def find_duplicate_play_keys(plays: DataFrame) -> DataFrame:
    """Return duplicate play keys, including those with null timestamps, with total and distinct row counts.

    Duplicates are rare, so candidates are found by key hash and only their rows are compared in
    full. A hash collision adds a candidate but never a false positive to the result.
    """
    hashed = plays.withColumn("key_hash", F.xxhash64(*PLAY_KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter("count > 1"), "repeated-keys"
    )
    return (
        lookup_join(
            hashed,
            duplicate_hashes,
            ["key_hash"],
            "left_semi",
            spread_by=["ingested_at"],
        )
        .groupBy(*PLAY_COLUMNS)
        .count()
        .groupBy(*PLAY_KEY)
        .agg(*named(row_count="sum(count)", distinct_row_count="count(*)"))
        .filter("row_count > 1")
    )


def find_redelivered_plays(snapshots: DataFrame) -> DataFrame:
    """Return plays delivered more than once, counting distinct versions of their track, duration and context."""
    version = "struct(track_id, track_name, duration_ms, context_uri)"
    return (
        get_valid_items(validate_items(snapshots))
        .groupBy(*PLAY_KEY)
        .agg(
            *named(
                copy_count="count(*)",
                snapshot_count="count(DISTINCT snapshot_id)",
                version_count=f"count(DISTINCT {version})",
                first_collected_at="min(ingested_at)",
                last_collected_at="max(ingested_at)",
            )
        )
        .filter("copy_count > 1")
    )


def find_skipped_plays(snapshots: DataFrame, plays: DataFrame) -> DataFrame:
    """Return plays an incremental load misses: not stored, and collected at or before the high-water mark."""
    # A play is skipped only if all its duplicates are, so apply the high-water mark after deduplication.
    raw_plays = with_high_water_mark(extract_plays(snapshots), high_water_marks(plays))
    late_plays = materialize(
        raw_plays.filter("ingested_at <= high_water_mark").selectExpr(
            *PLAY_KEY,
            "track_id",
            "snapshot_id",
            "ingested_at AS collected_at",
            "high_water_mark",
        ),
        "stragglers",
    )
    # Late-arriving plays are rare, so semi-join first to keep the full play table out of the anti-join.
    stored_plays = lookup_join(
        plays, late_plays, PLAY_KEY, "left_semi", spread_by=["ingested_at"]
    )
    return late_plays.join(
        stored_plays.select(*PLAY_KEY).distinct(), PLAY_KEY, "left_anti"
    )


def find_overflow_gaps(snapshots: DataFrame) -> DataFrame:
    """Find full pages that start after all previously fetched plays, so plays in between may be missing.

    Each listener's running maximum is computed within range partitions of the log and then across
    them. This keeps a heavily polled account out of a single task, even if its timestamps are equal.
    """
    pages = partition_by_range(
        _compute_page_spans(snapshots), ["listener_id", "collected_at", "snapshot_id"]
    )
    listener_window = (
        f"OVER (PARTITION BY listener_id ORDER BY range_id {_PRECEDING_ROWS_FRAME})"
    )
    range_window = f"OVER (PARTITION BY listener_id, range_id ORDER BY range_index {_PRECEDING_ROWS_FRAME})"
    key_cols = ["listener_id", "range_id"]
    ranges = pages.groupBy(*key_cols).agg(
        *named(before_range=f"max(max(newest)) {listener_window}")
    )
    return (
        pages.join(ranges, key_cols)
        .selectExpr(
            "*", f"greatest(before_range, max(newest) {range_window}) AS gap_start"
        )
        .filter(
            f"item_count >= coalesce(page_size, {DEFAULT_PAGE_SIZE}) AND gap_start < oldest"
        )
        .selectExpr(
            "snapshot_id", "listener_id", "item_count", "gap_start", "oldest AS gap_end"
        )
    )


def _compute_page_spans(snapshots: DataFrame) -> DataFrame:
    """Return the size and min/max ``played_at`` of each snapshot with at least one valid item timestamp."""
    page_cols = [
        "snapshot_id",
        "listener_id",
        "collected_at",
        "item_count",
        "page_size",
    ]
    return (
        parse_payloads(
            snapshots, schemas.history_payload_schema(schemas.ITEM_TIME_SCHEMA)
        )
        .select(
            "*",
            parse_integer("body.limit", "BIGINT").alias("page_size"),
            *named(item_count="array_size(body.items)"),
        )
        .selectExpr(*page_cols, "explode(body.items.played_at) AS time_text")
        .withColumn("played_at", parse_timestamp("time_text"))
        .groupBy(*page_cols)
        .agg(*named(oldest="min(played_at)", newest="max(played_at)"))
        .filter("oldest IS NOT NULL")
    )
