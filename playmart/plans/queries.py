"""Run the scheduled refresh on a directory of input tables, writing output to the scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playmart.artists.catalog import get_landed_catalog
from playmart.plans.refresh import refresh
from playmart.report_dates import RESPONSES_UNTIL
from playmart.sources.inputs import read_table
from playmart.sources.warehouse import Warehouse

# Scratch marts use a separate database so that they never replace published marts.
SCRATCH_DATABASE = "analytics_scratch"


def hourly_refresh(
    spark: SparkSession, data_dir: str, now: datetime = RESPONSES_UNTIL
) -> DataFrame:
    """Run one refresh from landed responses to tested marts and return the per-listener report."""
    warehouse = Warehouse.scratch(spark, data_dir, "snapshots", "plays", "artists")
    responses = read_table(spark, data_dir, "poll_responses")
    return refresh(
        warehouse, responses, get_landed_catalog(data_dir), now, SCRATCH_DATABASE
    ).report
