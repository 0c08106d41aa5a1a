"""Artist jobs that run on a directory of input tables. Stored tables are written to the scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.artists import backfill, documents, linking
from playmart.artists.catalog import Catalog, get_landed_catalog, resolve_artist_ids
from playmart.report_dates import RESPONSES_UNTIL
from playmart.sources.inputs import read_table, read_tables
from playmart.sources.warehouse import Warehouse


def credited_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (id, name) pairs of first-credited artists in the snapshot log."""
    return backfill.get_credited_artists(read_table(spark, data_dir, "snapshots"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists a backfill would add or update, without writing anything."""
    return backfill.plan_backfill(*read_tables(spark, data_dir, "snapshots", "artists"))


def backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the artists a backfill would find, add, update and fail to resolve."""
    snapshots, artists = read_tables(spark, data_dir, "snapshots", "artists")
    return backfill.summarize_backfill(snapshots, artists, get_landed_catalog(data_dir))


def link_play_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each stored play to an artist id using its track's logged credit, falling back to name matching."""
    return linking.link_plays(
        *read_tables(spark, data_dir, "plays", "snapshots", "artists")
    )
