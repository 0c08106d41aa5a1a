"""Entry points that run the streaming jobs over all available data in a folder of input tables.

Each returns the contents of the job's output table, which is stored in the scratch folder.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.artists.catalog import get_landed_catalog
from playmart.report_dates import RESPONSES_UNTIL
from playmart.schemas import PLAY_COLUMNS
from playmart.sources.inputs import read_table, stream_table
from playmart.sources.warehouse import Warehouse
from playmart.streaming import loads, timelines, totals


def stream_snapshots(
    spark: SparkSession, data_dir: str, now: datetime = RESPONSES_UNTIL
) -> DataFrame:
    """Build a new snapshot log from the poll response stream."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loads.log_response_stream(
        warehouse, stream_table(spark, data_dir, "poll_responses"), now
    )
    snapshots = warehouse.snapshots.read()
    return snapshots.select(
        "response_id", "listener_id", "collected_at", "item_count", "payload"
    )


def stream_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshot stream into the play table and return the result."""
    warehouse = Warehouse.scratch(spark, data_dir, "plays")
    loads.load_play_stream(warehouse, stream_table(spark, data_dir, "snapshots"))
    return warehouse.plays.read().select(*PLAY_COLUMNS)


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals from the snapshot stream."""
    warehouse = Warehouse.scratch(spark, data_dir)
    totals.maintain_daily_totals(warehouse, stream_table(spark, data_dir, "snapshots"))
    return totals.live_daily_totals(warehouse).read()


def stream_rolling_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's rolling 30-day track leaderboard from the play stream."""
    warehouse = Warehouse.scratch(spark, data_dir)
    totals.maintain_top_tracks(warehouse, stream_table(spark, data_dir, "plays"))
    return totals.live_top_tracks(warehouse).read()


def stream_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play counts per genre over seven-day sliding windows from the play stream."""
    warehouse = Warehouse.scratch(spark, data_dir)
    artists = read_table(spark, data_dir, "artists")
    totals.maintain_genre_trends(
        warehouse, stream_table(spark, data_dir, "plays"), artists
    )
    return totals.live_genre_trends(warehouse).read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listening sessions from the snapshot stream."""
    warehouse = Warehouse.scratch(spark, data_dir)
    timelines.maintain_sessions(warehouse, stream_table(spark, data_dir, "snapshots"))
    return timelines.read_sessions(warehouse)


def stream_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three hours in each listener's snapshot stream."""
    warehouse = Warehouse.scratch(spark, data_dir)
    timelines.maintain_silences(warehouse, stream_table(spark, data_dir, "snapshots"))
    return timelines.read_freshness_gaps(warehouse)
