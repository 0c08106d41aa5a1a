"""Filter and order mart rows for one listener or all listeners.

Each function takes a published or newly built mart. Marts have a bounded number of rows per listener,
a few per day or period, so sorting within a listener is safe at any scale. Tables are unordered, so
the sort order is stored in the ``position`` column and applied by :func:`get_listener_rows`.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.marts.totals import NEWEST_FIRST, RECENT_PLAYS_LIMIT
from playmart.operators.plays import LEADERBOARD_SIZE
from playmart.operators.ranking import top_k


def filter_mart(
    mart: DataFrame,
    equals: Mapping[str, object] | None = None,
    since: Mapping[str, object] | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Filter by the exact values in ``equals`` and the inclusive lower bounds in ``since``, then select ``columns``."""
    for column, value in (equals or {}).items():
        mart = mart.filter(F.col(column) == value)
    for column, value in (since or {}).items():
        mart = mart.filter(F.col(column) >= value)
    return mart.select(*columns)


def get_listener_rows(
    mart: DataFrame, listener_id: int, *getter_args: object
) -> DataFrame:
    """Return one listener's rows from any of the nine marts in display order, passing ``getter_args`` to its getter."""
    getters = {
        "rank": get_chart,
        "window_key": get_totals,
        "play_date": get_daily,
        "played_at": get_recent,
    }
    getter = next(getters[column] for column in getters if column in mart.columns)
    return getter(
        filter_mart(mart, {"listener_id": listener_id}), *getter_args
    ).orderBy("position")


def get_chart(chart: DataFrame) -> DataFrame:
    """Add ``position`` to a full leaderboard, ordering by window key (lexicographic) or latest period, then rank."""
    scope_order = (
        "window_key"
        if "window_key" in chart.columns
        else "period_type, period_start DESC NULLS FIRST"
    )
    return _add_position(chart, f"{scope_order}, rank")


def get_recent(recent: DataFrame, limit: int = RECENT_PLAYS_LIMIT) -> DataFrame:
    """Return each listener's latest ``limit`` rows from the recent-plays mart, with their ``position``."""
    return _add_position(recent, NEWEST_FIRST, limit)


def get_top_rolling(
    chart: DataFrame, window_key: str = "30d", limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top entries for one window of a rolling leaderboard. An unknown key returns no rows."""
    window_rows = filter_mart(chart, {"window_key": window_key})
    return window_rows.filter(F.col("rank") <= limit).selectExpr(
        "*", "int(rank) AS position"
    )


def get_top_calendar(
    chart: DataFrame, period_type: str = "month", limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each listener's first ``limit`` calendar leaderboard rows by latest period, then rank.

    The limit applies across periods, so earlier periods fill the remainder if the latest has too few rows.
    """
    period_rows = filter_mart(chart, {"period_type": period_type})
    return _add_position(period_rows, "period_start DESC NULLS FIRST, rank", limit)


def get_totals(window_totals: DataFrame, window_key: str | None = None) -> DataFrame:
    """Return totals for one window or all windows, with ``position`` in lexicographic window key order."""
    filters = {} if window_key is None else {"window_key": window_key}
    return _add_position(filter_mart(window_totals, filters), "window_key")


def get_daily(
    daily: DataFrame, from_date: date | None = None, newest_first: bool = False
) -> DataFrame:
    """Return daily totals on or after ``from_date``, with their ``position``."""
    daily_rows = filter_mart(
        daily, since={} if from_date is None else {"play_date": from_date}
    )
    return _add_position(
        daily_rows,
        "play_date DESC NULLS FIRST" if newest_first else "play_date NULLS LAST",
    )


def _add_position(df: DataFrame, order_by: str, limit: int | None = None) -> DataFrame:
    if limit is None:
        position_sql = (
            f"row_number() OVER (PARTITION BY listener_id ORDER BY {order_by})"
        )
        return df.selectExpr("*", f"{position_sql} AS position")
    top_rows = top_k(df, ["listener_id"], order_by, limit, rank="position")
    return top_rows.withColumn("position", F.expr("int(position)"))
