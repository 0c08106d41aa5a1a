"""Streaming jobs that load the base tables: the snapshot log, plays and artists."""

from datetime import datetime

from pyspark.sql import DataFrame

from playmart.artists.catalog import Catalog
from playmart.artists.dimension import add_new_artists
from playmart.ingest.loading import (
    accepted_plays,
    filter_newer_than_stored,
    upsert_plays,
)
from playmart.ingest.responses import log_responses
from playmart.session import bounded_tasks, cached
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import drain


def log_response_stream(
    warehouse: Warehouse, responses: DataFrame, now: datetime
) -> None:
    """Append non-empty responses to the snapshot log, dropping duplicates however late they arrive."""

    def process_batch(
        batch_warehouse: Warehouse, batch: DataFrame, _batch_id: int
    ) -> None:
        log_responses(batch_warehouse, batch, now)

    drain(responses, warehouse, "snapshots", process_batch)


def load_play_stream(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Upsert plays from each snapshot, keeping the most recently collected record regardless of the play's age."""

    def process_batch(
        batch_warehouse: Warehouse, batch: DataFrame, _batch_id: int
    ) -> None:
        with accepted_plays(batch_warehouse, batch) as plays, cached(plays):
            upsert_plays(
                batch_warehouse, filter_newer_than_stored(batch_warehouse.plays, plays)
            )

    # A streaming query splits micro-batches into tasks using the config captured when it started.
    with bounded_tasks(snapshots.sparkSession):
        drain(snapshots, warehouse, "plays", process_batch)


def enrich_from_stream(
    warehouse: Warehouse, snapshots: DataFrame, catalog: Catalog, now: datetime
) -> None:
    """Add new first-credited artists to the dimension. Failed lookups are retried in the next batch."""

    def process_batch(
        batch_warehouse: Warehouse, batch: DataFrame, _batch_id: int
    ) -> None:
        add_new_artists(batch_warehouse, batch, catalog, now)

    drain(snapshots, warehouse, "artists", process_batch)
