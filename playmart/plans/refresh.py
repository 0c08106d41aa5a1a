"""The scheduled refresh pipeline: ingest landed responses, then publish and test the marts."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from playmart.artists.catalog import Catalog
from playmart.artists.dimension import add_new_artists
from playmart.functions import named
from playmart.ingest.loading import load_new_snapshots
from playmart.ingest.responses import (
    RESPONSE_KEY,
    log_responses,
    get_unprocessed_responses,
)
from playmart.marts.publishing import DATABASE, publish_warehouse
from playmart.operators.periods import ALL_TIME
from playmart.quality.data_tests import run_and_record_tests
from playmart.quality.freshness import check_freshness
from playmart.serving.getters import get_top_rolling, filter_mart
from playmart.session import releasing_shuffles, run_concurrently
from playmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """Output of a refresh: a per-listener ``report``, plus data test and freshness results."""

    report: DataFrame
    tests: DataFrame
    freshness: DataFrame


def refresh(
    warehouse: Warehouse,
    responses: DataFrame,
    catalog: Catalog,
    now: datetime,
    database: str = DATABASE,
) -> RefreshResult:
    """Log ``responses``, add their artists, load their plays, publish the marts and test them.

    Each step is atomic and idempotent, so an interrupted run can simply be restarted. Catalog errors
    and failed tests do not block the remaining steps. Responses processed by a completed run are not
    parsed again, so ``responses`` may be the entire landing directory.
    """
    responses, response_keys = get_unprocessed_responses(warehouse, responses)

    def load_plays() -> None:
        log_responses(warehouse, responses, now)
        load_new_snapshots(warehouse)

    run_concurrently(
        warehouse.spark,
        load_plays,
        lambda: add_new_artists(warehouse, responses, catalog, now),
    )
    with releasing_shuffles(warehouse.spark):
        marts = publish_warehouse(warehouse, database)
        test_results = run_and_record_tests(warehouse, marts)
    freshness = check_freshness(warehouse.snapshots.read(), now)
    new_snapshots = warehouse.snapshots.read_matching(response_keys, RESPONSE_KEY)
    warehouse.handled_responses.append(response_keys)
    return RefreshResult(
        _build_report(new_snapshots, marts, freshness), test_results, freshness
    )


def _build_report(
    new_snapshots: DataFrame, marts: Mapping[str, DataFrame], freshness: DataFrame
) -> DataFrame:
    snapshot_counts = new_snapshots.groupBy("listener_id").agg(
        *named(snapshots_added="count(*)")
    )
    totals = filter_mart(marts["listening_totals_windows"], {"window_key": ALL_TIME})
    top_track = get_top_rolling(marts["top_tracks_rolling"], "30d", limit=1)
    top_genre = get_top_rolling(marts["top_genres_rolling"], ALL_TIME, limit=1)
    return (
        totals.join(top_track.select("listener_id", "track_id"), "listener_id", "left")
        .join(top_genre.select("listener_id", "genre"), "listener_id", "left")
        .join(
            freshness.join(snapshot_counts, "listener_id", "left"),
            "listener_id",
            "full",
        )
        .selectExpr(
            "listener_id",
            "coalesce(snapshots_added, 0) AS snapshots_added",
            "coalesce(play_count, 0) AS play_count",
            "last_played_at",
            "track_id AS top_track_id",
            "genre AS top_genre",
            "coalesce(status, 'error') AS freshness",
        )
    )
