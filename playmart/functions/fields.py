"""Parse JSON fields read as strings into typed columns. Malformed values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.times import to_utc_sql

INTEGER_PATTERN = r"^[+-]?\d+\z"

# ISO 8601 calendar date, time and time zone, in extended or basic format. Seconds, or both minutes and
# seconds, may be omitted. Fractional seconds may follow a period or a comma.
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"
_ISO_EXTENDED_PATTERN = r"\d{4}-\d\d-\d\dT\d\d(:\d\d(:\d\d([.,]\d+)?)?)?"
_ISO_BASIC_PATTERN = r"\d{8}T\d\d(\d\d(\d\d([.,]\d+)?)?)?"
_ISO_COMPONENTS_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d|):?(\d\d|)[.,]?(\d*)"

# The format that Spark can cast directly, which covers nearly all input timestamps.
_ISO_COMMON_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"


def parse_timestamp(text: str) -> Column:
    """Parse a valid ISO 8601 date and time with ``Z`` or an offset into a UTC ``TIMESTAMP_NTZ``."""
    reformatted = f"regexp_replace(regexp_replace({text}, r'{_ISO_COMPONENTS_PATTERN}', '$1-$2-$3T$4:$5:$6.$70'), ':(?=[:.])', ':00')"
    normalized = f"""CASE
        WHEN {text} RLIKE r'^{_ISO_COMMON_PATTERN}{_TIMEZONE_PATTERN}' THEN {text}
        WHEN {text} RLIKE r'^({_ISO_EXTENDED_PATTERN}|{_ISO_BASIC_PATTERN}){_TIMEZONE_PATTERN}' THEN {reformatted}
    END"""
    return F.expr(to_utc_sql(f"try_cast({normalized} AS TIMESTAMP)"))


def parse_integer(text: str, sql_type: str = "INT") -> Column:
    """Parse ASCII digits with an optional sign as ``sql_type``, returning null on overflow."""
    return F.expr(
        f"if({text} RLIKE r'{INTEGER_PATTERN}', try_cast({text} AS {sql_type}), NULL)"
    )


def parse_boolean(text: str) -> Column:
    """Parse exactly ``true`` or ``false``. A cast would also accept ``1``, ``y`` and ``TRUE``."""
    return F.expr(f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END")


def get_album_cover_url(images: str) -> Column:
    """Return the URL of the tallest image. Missing heights rank last and ties go to the first image."""
    return _get_tallest_image_url(images, f"try_cast({images}.height AS ARRAY<BIGINT>)")


def get_artist_image_url(images: str) -> Column:
    """Return the URL of the tallest image. Missing heights count as 0 and ties go to the first image."""
    return _get_tallest_image_url(
        images, f"transform({images}.height, h -> coalesce(try_cast(h AS BIGINT), 0))"
    )


def _get_tallest_image_url(images: str, heights: str) -> Column:
    position = f"coalesce(array_position({heights}, array_max({heights})), 1)"
    return F.expr(f"try_element_at({images}, int({position})).url")
