"""Explicit schemas for the tables and their JSON payloads. Schema inference is never used.

All timestamps are ``TIMESTAMP_NTZ`` values in UTC, so results do not depend on the session time zone.
"""

PLAYS_SCHEMA = """
    listener_id BIGINT, played_at TIMESTAMP_NTZ, track_id STRING, track_name STRING,
    artist_names STRING, album_name STRING, album_cover_url STRING, duration_ms INT,
    explicit BOOLEAN, context_uri STRING, ingested_at TIMESTAMP_NTZ"""
PLAY_COLUMNS = [field.split()[0] for field in PLAYS_SCHEMA.split(",")]
PLAY_KEY = ["listener_id", "played_at"]

SNAPSHOTS_SCHEMA = (
    "snapshot_id BIGINT, listener_id BIGINT, collected_at TIMESTAMP_NTZ, payload STRING"
)

POLL_RESPONSES_SCHEMA = (
    "response_id BIGINT, listener_id BIGINT, collected_at TIMESTAMP_NTZ, payload STRING"
)

ARTISTS_SCHEMA = """
    artist_id STRING, artist_name STRING, image_url STRING, profile_url STRING,
    genres ARRAY<STRING>, popularity INT, first_seen_at TIMESTAMP_NTZ,
    last_updated_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"""

ARTIST_LOOKUPS_SCHEMA = "lookup_id BIGINT, fetched_at TIMESTAMP_NTZ, payload STRING"

# JSON leaf fields are read as strings and cast later, to distinguish malformed values from missing
# ones and to accept quoted numbers and booleans.
_CREDITS_SCHEMA = "ARRAY<STRUCT<id: STRING, name: STRING>>"
_IMAGES_SCHEMA = "ARRAY<STRUCT<url: STRING, height: STRING>>"

ITEM_SCHEMA = f"""STRUCT<
    played_at: STRING,
    track: STRUCT<
        id: STRING, name: STRING, duration_ms: STRING, explicit: STRING, artists: {_CREDITS_SCHEMA},
        album: STRUCT<name: STRING, images: {_IMAGES_SCHEMA}>, external_urls: STRUCT<web: STRING>>,
    context: STRUCT<uri: STRING>>"""

# Pruned item schemas. The JSON parser skips fields that are not in the schema.
ITEM_TIME_SCHEMA = "STRUCT<played_at: STRING>"
ITEM_CREDITS_SCHEMA = f"STRUCT<track: STRUCT<artists: {_CREDITS_SCHEMA}>>"
ITEM_CREDITED_IDS_SCHEMA = (
    "STRUCT<track: STRUCT<id: STRING, artists: ARRAY<STRUCT<id: STRING>>>>"
)

CURSOR_PAYLOAD_SCHEMA = "STRUCT<cursors: STRUCT<after: STRING>>"

CATALOG_PAYLOAD_SCHEMA = f"""STRUCT<artists: ARRAY<STRUCT<
    id: STRING, name: STRING, images: {_IMAGES_SCHEMA}, external_urls: STRUCT<web: STRING>,
    genres: ARRAY<STRING>, popularity: STRING>>>"""


def history_payload_schema(item_schema: str = ITEM_SCHEMA) -> str:
    """Return the schema for one page of listening history, using ``item_schema`` for its items."""
    return f"STRUCT<items: ARRAY<{item_schema}>, limit: STRING>"
