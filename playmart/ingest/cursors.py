"""Per-listener polling cursors and cursor-based pagination of plays."""

from pyspark.sql import DataFrame

from playmart import schemas
from playmart.functions import named
from playmart.functions.fields import parse_timestamp, parse_integer
from playmart.functions.times import EPOCH, micros_between
from playmart.ingest.items import explode_items
from playmart.operators.joins import lookup_join
from playmart.operators.payloads import parse_payloads
from playmart.operators.ranking import keep_first, top_k

# The service's default and maximum number of plays per page.
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 50


def get_latest_cursors(snapshots: DataFrame) -> DataFrame:
    """Return each listener's most recently collected non-null cursor, which may not be their largest.

    If that cursor is not an integer, ``after_ms`` is null; there is no fallback to an older cursor.
    """
    cursors = parse_payloads(snapshots, schemas.CURSOR_PAYLOAD_SCHEMA).selectExpr(
        "listener_id",
        "snapshot_id",
        "body.cursors.after",
        "if(body.cursors.after IS NULL, NULL, collected_at) AS cursor_collected_at",
    )
    latest = keep_first(
        cursors,
        ["listener_id"],
        "cursor_collected_at DESC NULLS LAST, snapshot_id DESC",
    )
    return latest.select(
        "listener_id",
        parse_integer("after", "BIGINT").alias("after_ms"),
        "cursor_collected_at",
    )


def get_plays_after_cursor(
    responses: DataFrame, cursors: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return a page of each listener's latest landed plays strictly after their cursor, ranked newest first.

    ``page_size`` is clamped to between 1 and 50. If a listener has no cursor, all of their plays are eligible.
    """
    items = explode_items(
        responses, "STRUCT<played_at: STRING, track: STRUCT<id: STRING>>"
    )
    parsed_items = items.select(
        "*",
        parse_timestamp("item.played_at").alias("played_at"),
        *named(track_id="item.track.id")
    )
    # Compare as decimals because a 64-bit cursor can overflow when converted to microseconds.
    items_after_cursor = (
        lookup_join(
            parsed_items, cursors, ["listener_id"], "left", spread_by=["response_id"]
        )
        .withColumn("played_us", micros_between(EPOCH, "played_at"))
        .filter(
            "if(after_ms IS NULL, played_at IS NOT NULL, played_us > after_ms * 1000BD)"
        )
    )
    plays = keep_first(
        items_after_cursor,
        schemas.PLAY_KEY,
        "collected_at DESC, response_id DESC, item_position",
    )
    page = top_k(
        plays, ["listener_id"], "played_at DESC", max(1, min(page_size, MAX_PAGE_SIZE))
    )
    return page.selectExpr(
        "listener_id", "int(rank) AS position", "played_at", "track_id"
    )
