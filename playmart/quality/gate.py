"""End-of-run data quality gate: collect findings and decide whether they should fail the run."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import conform_to_schema, named
from playmart.quality.data_tests import EVIDENCE_SCHEMA, check_warehouse, failing_rows
from playmart.quality.freshness import check_freshness

FINDING_SCHEMA = f"""
    model STRING, column_name STRING, test STRING, severity STRING, {EVIDENCE_SCHEMA}, last_collected_at TIMESTAMP_NTZ"""


def findings(
    plays: DataFrame,
    marts: Mapping[str, DataFrame],
    snapshots: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return one error per declared test and failing row, plus any finding from :func:`check_log_freshness`."""
    errors = check_warehouse(plays, marts, failing_rows).withColumn(
        "severity", F.lit("error")
    )
    return conform_to_schema(errors, FINDING_SCHEMA).union(
        check_log_freshness(snapshots, now)
    )


def check_log_freshness(snapshots: DataFrame, now: datetime) -> DataFrame:
    """Return a warning if the latest snapshot is over 3 hours old, or an error if over 6 hours old or missing.

    Freshness is checked across the whole log, because an inactive listener looks stale even while polling works.
    """
    stale = check_freshness(snapshots, now, by=()).filter("status != 'pass'")
    finding_columns = named(
        model="'snapshots'",
        column_name="'collected_at'",
        test="'freshness'",
        severity="status",
    )
    return conform_to_schema(
        stale.select(*finding_columns, "last_collected_at"), FINDING_SCHEMA
    )


def passes_gate(findings_df: DataFrame) -> bool:
    """Return True if the findings contain no errors. Warnings do not fail the run."""
    return findings_df.filter("severity = 'error'").isEmpty()
