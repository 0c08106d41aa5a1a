"""Backfill missing and incomplete artists from the full snapshot log."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from playmart.artists.catalog import Catalog
from playmart.artists.dimension import INCOMPLETE, first_credits, upsert_documents
from playmart.functions import named
from playmart.session import materialize
from playmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_STATUS = "CASE WHEN incomplete IS NULL THEN 'NEW' WHEN incomplete THEN 'UPDATE' END AS status"


@dataclass(frozen=True)
class Backfill:
    """The result of a backfill: its plan and the number of artists added and updated."""

    plan: DataFrame
    added: int = 0
    updated: int = 0


def get_credited_artists(snapshots: DataFrame) -> DataFrame:
    """Return the distinct (id, name) pairs of first-credited artists."""
    return first_credits(snapshots).dropna().distinct()


def plan_backfill(snapshots: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the credited artists to backfill: ``NEW`` if not stored, ``UPDATE`` if incomplete.

    An artist credited under multiple names has one row per name.
    """
    return (
        get_credited_artists(snapshots)
        .join(_flag_incomplete_artists(artists), "artist_id", "left")
        .selectExpr("artist_name", "artist_id", _STATUS)
        .filter("status IS NOT NULL")
    )


def run_backfill(
    warehouse: Warehouse, catalog: Catalog, now: datetime, dry_run: bool = False
) -> Backfill:
    """Look up each planned id once and upsert the artists found in the catalog.

    A dry run returns the plan without calling the catalog or writing anything.
    """
    plan = plan_backfill(warehouse.snapshots.read(), warehouse.artists.read())
    if dry_run:
        return Backfill(plan)

    plan = materialize(plan, "backfill-plan")
    planned_ids = plan.select("artist_id", "status").distinct()
    documents = materialize(
        catalog.look_up(planned_ids).join(planned_ids, "artist_id"),
        "backfill-documents",
    )
    upsert_documents(warehouse, documents, now)
    added, updated = documents.selectExpr(
        "count_if(status = 'NEW')", "count_if(status = 'UPDATE')"
    ).first()
    logger.info("The backfill added %d artists and updated %d.", added, updated)
    return Backfill(plan, added, updated)


def summarize_backfill(
    snapshots: DataFrame, artists: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row counting the ids a backfill would find, look up, add, update and fail to resolve."""
    credited_ids = (
        first_credits(snapshots)
        .dropna()
        .selectExpr("artist_id", "true AS credited")
        .distinct()
    )
    ids = materialize(
        credited_ids.join(
            _flag_incomplete_artists(artists), "artist_id", "full"
        ).selectExpr("*", _STATUS),
        "backfill-ids",
    )
    needs_backfill = "credited AND status IS NOT NULL"
    return ids.join(
        catalog.look_up(ids.filter(needs_backfill)), "artist_id", "left"
    ).agg(
        *named(
            history_artists="count(credited)",
            stored_artists="count(incomplete)",
            wanted=f"count_if({needs_backfill})",
            added="count_if(status = 'NEW' AND artist_name IS NOT NULL)",
            updated="count_if(status = 'UPDATE' AND artist_name IS NOT NULL)",
            unresolved=f"count_if({needs_backfill} AND artist_name IS NULL)",
        )
    )


def _flag_incomplete_artists(artists: DataFrame) -> DataFrame:
    return artists.selectExpr("artist_id", f"{INCOMPLETE} AS incomplete")
