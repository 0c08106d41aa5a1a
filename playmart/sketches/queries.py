"""Approximate reports over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.marts.totals import daily_totals
from playmart.report_dates import PLAYS_UNTIL
from playmart.sketches import distributions, reach
from playmart.sources.inputs import read_table
from playmart.sources.warehouse import Warehouse


def approx_window_reach(
    spark: SparkSession, data_dir: str, as_of: datetime = PLAYS_UNTIL
) -> DataFrame:
    """Estimate service-wide distinct listeners, tracks and artists per rolling window."""
    return reach.estimate_window_reach(read_table(spark, data_dir, "plays"), as_of)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and yearly distinct listeners per artist from stored daily sketches."""
    sketch_table = reach.daily_audience_table(Warehouse.scratch(spark, data_dir))
    sketch_table.overwrite(
        reach.build_daily_audience_sketches(read_table(spark, data_dir, "plays"))
    )
    return reach.estimate_period_audience(sketch_table.read())


def approx_daily_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of daily listening time across listeners."""
    return distributions.estimate_daily_minutes_quantiles(
        daily_totals(read_table(spark, data_dir, "plays"))
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks that account for at least 0.2% of a year's plays, with approximate counts."""
    return distributions.find_heavy_hitter_tracks(read_table(spark, data_dir, "plays"))
