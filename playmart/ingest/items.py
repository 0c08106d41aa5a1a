"""Parse pages of listening history into typed, validated and deduplicated plays."""

from pyspark.sql import DataFrame

from playmart import schemas
from playmart.functions import named
from playmart.functions.fields import (
    get_album_cover_url,
    parse_boolean,
    parse_timestamp,
    parse_integer,
)
from playmart.functions.text import join_artist_names
from playmart.operators.payloads import parse_payloads
from playmart.operators.ranking import keep_first

# Sort order for deduplication: the first record per play is kept.
DEDUP_ORDER = "ingested_at DESC, snapshot_id DESC, item_position"

# The first matching rejection reason for a payload or item. Null for valid items.
_REJECTION_REASON = """
    CASE
        WHEN item_position = 0 THEN 'bad_json'
        WHEN item.played_at IS NULL THEN 'missing_time'
        WHEN played_at IS NULL THEN 'bad_time'
        WHEN duration_ms IS NULL AND item.track.duration_ms != '' THEN 'bad_duration'
        WHEN explicit IS NULL AND item.track.explicit IS NOT NULL THEN 'bad_explicit'
    END"""


def explode_items(
    pages: DataFrame, item_schema: str = schemas.ITEM_SCHEMA
) -> DataFrame:
    """Explode each snapshot or response into one row per ``item``, with a 1-based ``item_position``."""
    return (
        parse_payloads(pages, schemas.history_payload_schema(item_schema))
        .selectExpr(
            "* EXCEPT (payload, parseable, body)", "posexplode(body.items) AS (i, item)"
        )
        .selectExpr("* EXCEPT (i)", "i + 1 AS item_position")
    )


def extract_play_times(pages: DataFrame) -> DataFrame:
    """Return ``listener_id`` and ``played_at`` for items with a valid timestamp. Other fields are not validated."""
    return (
        explode_items(pages, schemas.ITEM_TIME_SCHEMA)
        .select("listener_id", parse_timestamp("item.played_at").alias("played_at"))
        .filter("played_at IS NOT NULL")
    )


def validate_items(snapshots: DataFrame, collation: str | None = None) -> DataFrame:
    """Return every item with its play columns, ``credits`` and rejection ``reason`` (null if valid).

    An unparseable payload produces one row at position 0, so a single pass over the JSON feeds both
    the play table and the quarantine. ``collation`` sets the sort order of ``artist_names``.
    """
    items = parse_payloads(snapshots, schemas.history_payload_schema()).selectExpr(
        "snapshot_id",
        "listener_id",
        "collected_at AS ingested_at",
        "parseable",
        "posexplode(if(parseable, body.items, array(NULL))) AS (i, item)",
    )
    parsed_items = items.select(
        "*",
        parse_timestamp("item.played_at").alias("played_at"),
        join_artist_names("item.track.artists", collation).alias("artist_names"),
        get_album_cover_url("item.track.album.images").alias("album_cover_url"),
        parse_integer("item.track.duration_ms").alias("duration_ms"),
        parse_boolean("item.track.explicit").alias("explicit"),
        *named(
            item_position="if(parseable, i + 1, 0)",
            track_id="item.track.id",
            track_name="item.track.name",
            album_name="item.track.album.name",
            context_uri="item.context.uri",
            credits="item.track.artists",
        ),
    )
    return parsed_items.selectExpr(
        *schemas.PLAY_COLUMNS,
        "snapshot_id",
        "item_position",
        "credits",
        f"{_REJECTION_REASON} AS reason",
    )


def get_valid_items(validated_items: DataFrame) -> DataFrame:
    """Return the valid items from the output of :func:`validate_items`, including duplicates."""
    return validated_items.filter("reason IS NULL").drop("reason")


def get_rejected_items(validated_items: DataFrame) -> DataFrame:
    """Return the rejected payloads and items from the output of :func:`validate_items`."""
    return validated_items.filter("reason IS NOT NULL").selectExpr(
        "snapshot_id",
        "item_position",
        "listener_id",
        "ingested_at AS collected_at",
        "reason",
    )


def deduplicate_items(validated_items: DataFrame) -> DataFrame:
    """Keep the most recently collected valid item for each listener and play timestamp."""
    return keep_first(get_valid_items(validated_items), schemas.PLAY_KEY, DEDUP_ORDER)


def extract_plays(snapshots: DataFrame, collation: str | None = None) -> DataFrame:
    """Return the deduplicated plays in ``snapshots``, with their ``snapshot_id`` and ``credits``."""
    return deduplicate_items(validate_items(snapshots, collation))


def explode_credits(plays: DataFrame) -> DataFrame:
    """Return one row per play and credited artist. Plays with no credits are kept at position 0."""
    exploded = plays.selectExpr("*", "posexplode_outer(credits) AS (i, credit)")
    return exploded.selectExpr(
        "listener_id",
        "played_at",
        "coalesce(i + 1, 0) AS credit_position",
        "track_id",
        "credit.id AS artist_id",
        "credit.name AS artist_name",
    )
