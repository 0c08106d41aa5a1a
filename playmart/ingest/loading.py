"""Load snapshots into the plays table by full rebuild, high-water mark or batch upsert."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.functions.times import EPOCH
from playmart.ingest.items import validate_items, deduplicate_items, get_rejected_items
from playmart.marts.maintenance import refresh_daily_totals, write_daily_totals
from playmart.operators.joins import lookup_join
from playmart.operators.sizing import repartition_if_small
from playmart.schemas import PLAY_KEY
from playmart.session import bounded_tasks, cached
from playmart.sources.stored_table import StoredTable
from playmart.sources.warehouse import Warehouse


class RejectedInputError(ValueError):
    """Raised when a strict load encounters an unparseable payload or an invalid item."""


def high_water_marks(plays: DataFrame) -> DataFrame:
    """Return each listener's latest ``ingested_at`` as ``high_water_mark``."""
    return plays.groupBy("listener_id").agg(*named(high_water_mark="max(ingested_at)"))


def get_high_water_marks(warehouse: Warehouse) -> DataFrame:
    """Update and return the high-water marks, reading only unprocessed folders of the plays table."""
    table = warehouse.high_water_marks
    folders = warehouse.plays.folders()
    processed_folders = folders.keys() & table.notes().get("absorbed", ())
    new_rows = warehouse.plays.read(skipping=processed_folders).select(
        "listener_id", "ingested_at"
    )
    # Only a rebuild can lower a high-water mark, and a rebuild replaces all processed folders.
    table.overwrite(
        high_water_marks(
            new_rows.union(table.read()) if processed_folders else new_rows
        ),
        absorbed=list(folders),
    )
    return table.read()


def with_high_water_mark(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add ``high_water_mark`` to snapshots or items, defaulting to the epoch for listeners with no stored plays."""
    joined = lookup_join(
        df, watermarks, ["listener_id"], "left", spread_by=["snapshot_id"]
    )
    return joined.withColumn(
        "high_water_mark", F.expr(f"coalesce(high_water_mark, {EPOCH})")
    )


def filter_new_snapshots(snapshots: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the snapshots collected strictly after their listener's high-water mark."""
    with_watermark = with_high_water_mark(snapshots, watermarks)
    return with_watermark.filter("collected_at > high_water_mark").select(
        *snapshots.columns
    )


def quarantine_rejects(warehouse: Warehouse, validated_items: DataFrame) -> None:
    """Append rejected payloads and items to the quarantine table, skipping those already stored."""
    key = ["snapshot_id", "item_position", "collected_at"]
    warehouse.rejected_items.append_missing(get_rejected_items(validated_items), key)


@contextmanager
def accepted_plays(
    warehouse: Warehouse, snapshots: DataFrame, strict: bool = False
) -> Iterator[DataFrame]:
    """Parse ``snapshots`` once, quarantine rejected records and yield the deduplicated plays.

    The quarantine is written first: storing plays advances the high-water mark, after which a
    restarted run would skip these snapshots. With ``strict``, invalid input raises before any write.
    """
    with (
        bounded_tasks(snapshots.sparkSession),
        cached(validate_items(snapshots).drop("credits")) as validated_items,
    ):
        if strict and (rejected := get_rejected_items(validated_items).first()):
            raise RejectedInputError(
                f"Snapshot {rejected.snapshot_id}, position {rejected.item_position}: {rejected.reason}."
            )
        quarantine_rejects(warehouse, validated_items)
        yield deduplicate_items(validated_items)


@contextmanager
def new_plays(warehouse: Warehouse, strict: bool = False) -> Iterator[DataFrame]:
    """Yield plays from snapshots newer than the high-water marks, to be stored inside the ``with`` block.

    High-water marks only increase, so a snapshot processed by a completed load can never add a play. Its
    file is not read again, even though a snapshot without valid items stays above its high-water mark.
    """
    watermarks = get_high_water_marks(warehouse)
    with (
        warehouse.snapshots.read_past(
            f"{warehouse.plays.location}/examined"
        ) as unprocessed,
        accepted_plays(
            warehouse,
            filter_new_snapshots(repartition_if_small(unprocessed), watermarks),
            strict,
        ) as plays,
    ):
        yield plays


def rebuild_plays(warehouse: Warehouse, strict: bool = False) -> None:
    """Rebuild the plays table from the full snapshot log."""
    with accepted_plays(warehouse, warehouse.snapshots.read(), strict) as plays:
        warehouse.plays.overwrite(plays)
    if warehouse.daily_totals.exists():
        write_daily_totals(warehouse)


def load_new_snapshots(warehouse: Warehouse, strict: bool = False) -> None:
    """Upsert plays from snapshots newer than the high-water marks.

    An incoming play replaces every stored row with the same listener and timestamp. High-water marks
    are derived from the target table, so they advance exactly when the upsert commits.
    """
    with new_plays(warehouse, strict) as plays:
        upsert_plays(warehouse, plays)


def load_with_daily_totals(warehouse: Warehouse, strict: bool = False) -> None:
    """Load new snapshots, creating the daily totals table if needed so that every load maintains it."""
    if not warehouse.daily_totals.exists():
        write_daily_totals(warehouse)
    load_new_snapshots(warehouse, strict)


def upsert_plays(warehouse: Warehouse, plays: DataFrame) -> None:
    """Upsert ``plays``, first refreshing the affected daily totals if that table exists."""
    if not warehouse.daily_totals.exists():
        return warehouse.plays.upsert(plays, PLAY_KEY)
    with cached(plays):
        refresh_daily_totals(warehouse, plays)
        warehouse.plays.upsert(plays, PLAY_KEY)


def filter_newer_than_stored(table: StoredTable, plays: DataFrame) -> DataFrame:
    """Return the plays that are missing from ``table`` or newer than the stored version. Cache ``plays`` first.

    Versions are ordered by ``ingested_at``, then ``snapshot_id``; a stored row with a null ``snapshot_id``
    counts as older on a tie. Upserting the result is idempotent and independent of batch order.
    """
    stored_versions = (
        table.read_matching(plays, PLAY_KEY)
        .groupBy(*PLAY_KEY)
        .agg(*named(stored_delivery="max(struct(ingested_at, snapshot_id))"))
    )
    return plays.join(stored_versions, PLAY_KEY, "left").filter(
        "stored_delivery IS NULL OR struct(ingested_at, snapshot_id) > stored_delivery"
    )
