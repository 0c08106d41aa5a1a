"""Keep the daily totals table in sync with the plays table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.marts.totals import daily_totals
from playmart.operators.joins import bloom_filter_join
from playmart.schemas import PLAY_KEY
from playmart.session import materialize
from playmart.sources.stored_table import StoredTable
from playmart.sources.warehouse import Warehouse

DAY_KEY = ["listener_id", "play_date"]
_DAILY_TOTALS_INPUT_COLUMNS = [*PLAY_KEY, "track_id", "duration_ms"]


def read_plays_for_affected_days(table: StoredTable, plays: DataFrame) -> DataFrame:
    """Read the plays in ``table`` whose listener and play date match a row in ``plays``."""
    play_date = F.to_date("played_at").alias("play_date")
    existing = table.read_months_of(plays).select("*", play_date)
    affected_days = plays.select("listener_id", play_date).distinct()
    return bloom_filter_join(
        existing, affected_days, "left_semi", spread_by=["played_at"]
    )


def write_daily_totals(warehouse: Warehouse) -> None:
    """Rebuild the daily totals table from the full plays table."""
    totals = daily_totals(warehouse.plays.read())
    warehouse.daily_totals.overwrite(totals.withColumn("refreshed", F.lit(False)))


def refresh_daily_totals(warehouse: Warehouse, incoming: DataFrame) -> None:
    """Upsert the daily totals that result from merging ``incoming`` into the plays table.

    Only the affected (listener, date) pairs are recomputed. The result is the same before and after the
    merge, so call this first: a run that fails between the two steps can then be safely retried.
    """
    existing = materialize(
        read_plays_for_affected_days(warehouse.plays, incoming).select(
            *_DAILY_TOTALS_INPUT_COLUMNS
        ),
        "touched-plays",
    )
    unchanged = bloom_filter_join(
        existing, incoming.select(*PLAY_KEY), "left_anti", spread_by=["track_id"]
    )
    totals = daily_totals(
        unchanged.select(*_DAILY_TOTALS_INPUT_COLUMNS).union(
            incoming.select(*_DAILY_TOTALS_INPUT_COLUMNS)
        )
    )
    warehouse.daily_totals.upsert(totals.withColumn("refreshed", F.lit(True)), DAY_KEY)
