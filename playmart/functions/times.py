"""Column expressions for timestamps and durations.

Spark's ``date_trunc``, ``date_format`` and ``unix_micros`` convert a ``TIMESTAMP_NTZ`` through the session
time zone, which shifts values around DST transitions. These expressions avoid that conversion.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

MILLISECONDS_PER_UNIT = {"minutes": 60_000, "hours": 3_600_000, "days": 86_400_000}


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a UTC ``TIMESTAMP_NTZ`` literal. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def interval_sql(duration: timedelta) -> str:
    """Format ``duration`` as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts a ``TIMESTAMP`` expression to a UTC ``TIMESTAMP_NTZ``."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {EPOCH})"


def micros_between(start: str, end: str) -> Column:
    """Return the whole microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.expr(f"(({end}) - ({start})) DIV INTERVAL '0.000001' SECOND")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def time_bucket(timestamp: str, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``timestamp``."""
    # Counting from year 0 keeps the dividend positive, so the division also rounds down before 1970.
    return F.expr(
        f"(({timestamp}) - TIMESTAMP_NTZ '0000-01-01 00:00:00') DIV {interval_sql(width)}"
    )


def month_start(timestamp: str = "played_at") -> Column:
    """Truncate ``timestamp`` to the first day of its month, aliased as ``month_start``."""
    return F.expr(f"trunc(to_date({timestamp}), 'month') AS month_start")


def total_duration_columns(
    *units: str, milliseconds: str = "total_duration_ms"
) -> list[Column]:
    """Convert a total duration to ``total_<unit>`` columns. Units default to minutes, hours and days."""
    return [
        F.expr(f"{milliseconds} / {MILLISECONDS_PER_UNIT[unit]}D AS total_{unit}")
        for unit in units or MILLISECONDS_PER_UNIT
    ]


def round_for_display(value: Column, places: int = 0) -> Column:
    """Round half up in double precision to match browser rounding: 1.005 rounds to 1.0, not 1.01."""
    scale = 10.0**places
    return F.floor(value * scale + 0.5) / scale
