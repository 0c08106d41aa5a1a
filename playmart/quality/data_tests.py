"""Declarative data quality tests for the play table and the marts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import conform_to_schema
from playmart.operators.periods import PERIOD_TYPES, WINDOW_KEYS
from playmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Columns that identify a failing row in any model.
EVIDENCE_SCHEMA = """
    listener_id BIGINT, played_at TIMESTAMP_NTZ, play_date DATE, period_type STRING, period_start TIMESTAMP_NTZ,
    window_key STRING, rank BIGINT, track_id STRING, artist_names STRING, play_count BIGINT"""


@dataclass(frozen=True)
class Expectations:
    """Column constraints for one table. Uniqueness is checked per listener."""

    not_null: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique: Sequence[str] = ()


def _calendar_leaderboard_expectations(entity_col: str) -> Expectations:
    columns = ["period_type", "period_start", entity_col, "play_count", "rank"]
    return Expectations(columns, {"period_type": PERIOD_TYPES})


def _rolling_leaderboard_expectations(entity_col: str) -> Expectations:
    return Expectations(
        ["window_key", entity_col, "play_count", "rank"], {"window_key": WINDOW_KEYS}
    )


TABLE_EXPECTATIONS = {
    "track_history": Expectations(["played_at", "track_id"]),
    "recent_tracks": Expectations(["played_at", "track_id"], unique=["played_at"]),
    "top_tracks_calendar": _calendar_leaderboard_expectations("track_id"),
    "top_artists_calendar": _calendar_leaderboard_expectations("artist_names"),
    "top_tracks_rolling": _rolling_leaderboard_expectations("track_id"),
    "top_artists_rolling": _rolling_leaderboard_expectations("artist_names"),
    "daily_listening_totals": Expectations(["play_date", "play_count"]),
    "listening_totals_windows": Expectations(
        ["window_key", "play_count"], {"window_key": WINDOW_KEYS}
    ),
}


def repeated_keys(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``count``. Keys containing nulls are ignored."""
    return (
        rows.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .count()
        .filter("count > 1")
    )


def find_unexpected_values(
    rows: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return the values of ``column`` not in ``accepted``, with their ``count``. Nulls are ignored."""
    return rows.filter(_is_unexpected(column, accepted)).groupBy(column).count()


def check_table(rows: DataFrame, expected: Expectations) -> DataFrame:
    """Return ``column_name``, ``test``, ``failures`` and ``status`` for each expectation.

    All not-null and accepted-values tests share one table scan. A failure never stops other tests.
    """
    counts = [
        _build_test_result(c, "not_null", F.expr(f"count_if(`{c}` IS NULL)"))
        for c in expected.not_null
    ]
    for column, accepted in expected.accepted_values.items():
        unexpected_count = F.count_distinct(
            F.when(_is_unexpected(column, accepted), F.col(column))
        )
        counts.append(_build_test_result(column, "accepted_values", unexpected_count))

    result_dfs = [rows.agg(F.array(*counts).alias("results"))] if counts else []
    for column in expected.unique:
        duplicates = repeated_keys(rows, ["listener_id", column])
        result_dfs.append(
            duplicates.agg(
                F.array(_build_test_result(column, "unique", F.count("*"))).alias(
                    "results"
                )
            )
        )

    results = reduce(DataFrame.union, result_dfs).selectExpr(
        "inline(results) AS (column_name, test, failures)"
    )
    return results.selectExpr("*", "if(failures = 0, 'pass', 'fail') AS status")


def failing_rows(
    rows: DataFrame, expected: Expectations, evidence: str = EVIDENCE_SCHEMA
) -> DataFrame:
    """Return ``column_name``, ``test`` and the ``evidence`` columns per test and failing row, including duplicates.

    All tests share one table scan. Uniqueness tests use a window partitioned by listener and value, so they are
    intended for marts, where the number of rows per listener is bounded.
    """

    def is_duplicate(column: str) -> Column:
        return F.count(column).over(Window.partitionBy("listener_id", column)) > 1

    tests = [
        *((c, "not_null", F.col(c).isNull()) for c in expected.not_null),
        *(
            (c, "accepted_values", _is_unexpected(c, accepted))
            for c, accepted in expected.accepted_values.items()
        ),
        *((c, "unique", is_duplicate(c)) for c in expected.unique),
    ]
    flags = {f"_fails_{i}": condition for i, (_, _, condition) in enumerate(tests)}
    results = F.array(
        *(
            _build_test_result(column, test, F.col(flag))
            for (column, test, _), flag in zip(tests, flags)
        )
    )
    # Filter first so that the scan can skip files with no failures and only failing rows are exploded.
    invalid_rows = rows.withColumns(flags).filter(" OR ".join(flags))
    exploded = invalid_rows.select(
        F.inline(results).alias("column_name", "test", "_fails"), *rows.columns
    )
    return conform_to_schema(
        exploded.filter("_fails"), f"column_name STRING, test STRING, {evidence}"
    )


def check_warehouse(
    plays: DataFrame,
    marts: Mapping[str, DataFrame],
    check: Callable[..., DataFrame] = check_table,
) -> DataFrame:
    """Return the result of every declared test, or the failing rows if ``check`` is :func:`failing_rows`.

    The play table is reported under the ``model`` name ``track_history``.
    """
    models = {"track_history": plays, **marts}
    results = (
        check(models[name], expected).selectExpr(f"'{name}' AS model", "*")
        for name, expected in TABLE_EXPECTATIONS.items()
    )
    return reduce(DataFrame.union, results)


def run_and_record_tests(
    warehouse: Warehouse, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the declared tests, store the results in the warehouse and log each failure."""
    warehouse.test_results.overwrite(check_warehouse(warehouse.plays.read(), marts))
    results = warehouse.test_results.read()
    for failure in results.filter("status = 'fail'").collect():
        logger.warning(
            "%(model)s.%(column_name)s has %(failures)d %(test)s failures.",
            failure.asDict(),
        )
    return results


def _is_unexpected(column: str, accepted: Sequence[str]) -> Column:
    return ~F.col(column).isin(*accepted)


def _build_test_result(column: str, test: str, failures: Column) -> Column:
    return F.struct(F.lit(column), F.lit(test), failures.alias("failures"))
