"""Test data builders and assertion helpers."""

import json
import random
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from playmart.sources.inputs import INPUT_SCHEMAS
from playmart.sources.versions import VersionLog

NOW = datetime(2025, 3, 15, 18)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def at(text):
    return text and datetime.fromisoformat(text)


def play(
    played_at,
    track_id="t1",
    artist_names="Alba",
    duration_ms=60_000,
    listener_id=1,
    **others,
):
    return {
        "listener_id": listener_id,
        "played_at": at(played_at),
        "track_id": track_id,
        "track_name": track_id,
        "artist_names": artist_names,
        "duration_ms": duration_ms,
        "ingested_at": at("2024-01-01"),
        **others,
    }


def artist(artist_id, name, genres=("pop",), image_url="image", popularity=50):
    timestamps = dict.fromkeys(
        ["first_seen_at", "last_updated_at", "updated_at"], at("2023-01-01")
    )
    details = {"image_url": image_url, "genres": genres, "popularity": popularity}
    return {"artist_id": artist_id, "artist_name": name, **details, **timestamps}


def item(played_at, track_id="t1", credits=(("a1", "Alba"),), **track):
    artists = [{"id": artist_id, "name": name} for artist_id, name in credits]
    details = {
        "id": track_id,
        "name": track_id,
        "duration_ms": 60_000,
        "artists": artists,
        **track,
    }
    return {"played_at": played_at, "track": details}


def page(page_id, collected_at, payload, listener_id=1):
    """Build a snapshot or poll response row. ``payload`` is a list of items, a full document or raw text."""
    if isinstance(payload, list | dict):
        payload = json.dumps(
            {"items": payload} if isinstance(payload, list) else payload
        )
    ids = {"snapshot_id": page_id, "response_id": page_id, "listener_id": listener_id}
    return {**ids, "collected_at": at(collected_at), "payload": payload}


def lookup(lookup_id, fetched_at, documents):
    payload = json.dumps({"artists": documents})
    return {"lookup_id": lookup_id, "fetched_at": at(fetched_at), "payload": payload}


def arrow_table(table, rows):
    fields = (field.split() for field in INPUT_SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields),
    )


def frame(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows), INPUT_SCHEMAS[table])


def write_tables(folder, **rows_by_table):
    """Write the five input tables, empty where no rows are given, and return their folder."""
    for table in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])),
            Path(folder, f"{table}.parquet"),
        )
    return str(folder)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def collect_sorted(df, *columns):
    """Collect rows as tuples (scalars if one column is given), sorted ascending with nulls last."""
    rows = _sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_table(df, expected):
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance for rounding error in sums."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts, expected_counts = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    extra = _sort_rows((actual_counts - expected_counts).elements())
    missing = _sort_rows((expected_counts - actual_counts).elements())
    assert len(extra) == len(missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert row == tuple(
            pytest.approx(v, rel=1e-11) if isinstance(v, float) else v
            for v in expected_row
        )


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(table):
    """Inject a failure just before a commit to the named table and assert that the block raises it."""
    original_commit = VersionLog.commit

    def commit_or_fail(log, *args):
        if log.folder.endswith(f"/{table}/versions"):
            raise OSError("stopped by the test")
        original_commit(log, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionLog, "commit", commit_or_fail)
        yield


def measure_leftover_shuffle_bytes(spark, job):
    """Run ``job`` and return the total size in bytes of the new shuffle files left on disk."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for file in (
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def write_long_history(folder):
    """Write 60,000 plays in one month and a snapshot that updates listener 1's only play to track ``new``."""
    # Use random synthetic IDs so that they cannot be compressed.
    rng = random.Random(0)
    listener_ids = [rng.getrandbits(62) for _ in range(20)]
    timestamps = (
        f"2024-02-05 00:{i % 60:02}:{rng.randrange(60):02}.{rng.randrange(10**6):06}"
        for i in range(59_999)
    )
    plays = [
        play(timestamp, "old", duration_ms=1000, listener_id=rng.choice(listener_ids))
        for timestamp in timestamps
    ]
    snapshot = page(1, "2024-02-06", [item("2024-02-05T00:00:00Z", "new")])
    return write_tables(
        folder, plays=[play("2024-02-05", "old"), *plays], snapshots=[snapshot]
    )


def write_bulky_history(folder):
    """Write 2,000 plays with 4 MB of album names and a snapshot that updates one play to track ``new``."""
    # Use random synthetic names so that they cannot be compressed.
    album_names = (random.Random(i).randbytes(1000).hex() for i in range(2000))
    plays = [
        play("2024-02-05", "old", listener_id=i, album_name=name)
        for i, name in enumerate(album_names)
    ]
    return write_tables(
        folder,
        plays=plays,
        snapshots=[page(1, "2024-02-06", [item("2024-02-05T00:00:00Z", "new")])],
    )
