"""Tests that stored tables commit atomically, prune partitions and never delete data directories."""

from pathlib import Path

import pytest

from playmart.schemas import PLAY_KEY, PLAYS_SCHEMA
from playmart.sources.stored_table import StoredTable
from playmart.sources.versions import ConcurrentWriteError, VersionLog
from tests.support import (
    frame,
    get_physical_plan,
    play,
    collect_sorted,
    settings,
    stopped_at_commit,
    write_tables,
)

STORED_PLAYS = [
    play("2024-01-05", "jan"),
    *[play("2024-02-05", "feb")] * 2,
    play(None, "undated"),
]


@pytest.fixture
def table(spark, tmp_path):
    plays_table = StoredTable(
        spark, f"{tmp_path}/a folder/plays", PLAYS_SCHEMA, "played_at"
    )
    plays_table.overwrite(frame(spark, "plays", STORED_PLAYS))
    return plays_table


def test_table_without_commits_is_empty(spark, tmp_path):
    plays_table = StoredTable(spark, f"{tmp_path}/plays", PLAYS_SCHEMA)
    assert not plays_table.exists()
    assert plays_table.read().dtypes == frame(spark, "plays", []).dtypes
    assert plays_table.read().isEmpty()


def test_upsert_replaces_all_matching_rows_and_rewrites_only_their_partitions(
    spark, table
):
    before = table.folders()
    table.upsert(
        frame(spark, "plays", [play("2024-02-05", "new"), play("2024-01-06", "added")]),
        PLAY_KEY,
    )
    assert collect_sorted(table.read(), "track_id") == [
        "added",
        "jan",
        "new",
        "undated",
    ]
    assert [before[folder] for folder in before.keys() - table.folders().keys()] == [
        202402
    ]


def test_upsert_deletes_stale_keys_without_replacement_rows(spark, table):
    table.upsert(
        frame(spark, "plays", []),
        PLAY_KEY,
        stale=frame(spark, "plays", [play("2024-01-05")]),
    )
    assert collect_sorted(table.read(), "track_id") == ["feb", "feb", "undated"]


def test_late_rows_in_large_batch_use_broadcast_join_for_old_partitions(spark, table):
    current_plays = [play(f"2024-02-05 00:{minute:02}", "new") for minute in range(50)]
    batch_df = frame(spark, "plays", [*current_plays, play("2024-01-05", "late")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        matched_df = table.read_matching(batch_df, PLAY_KEY)
        assert "BroadcastHashJoin" in get_physical_plan(
            matched_df
        ) and "SortMergeJoin" in get_physical_plan(matched_df)
        assert collect_sorted(matched_df, "track_id") == ["feb", "feb", "jan"]
        table.upsert(batch_df, PLAY_KEY)
    assert collect_sorted(table.read(), "track_id") == [
        "late",
        *["new"] * 50,
        "undated",
    ]


def test_append_missing_is_idempotent(spark, table):
    batch_df = frame(
        spark, "plays", [play("2024-01-05", "again"), play("2024-03-05", "mar")]
    )
    for _ in range(2):
        table.append_missing(batch_df, PLAY_KEY)
    assert collect_sorted(table.read(), "track_id") == [
        "feb",
        "feb",
        "jan",
        "mar",
        "undated",
    ]


def test_reads_prune_month_partitions(spark, table):
    february_df = frame(spark, "plays", [play("2024-02-20")])
    assert collect_sorted(table.read_months_of(february_df), "track_id") == [
        "feb",
        "feb",
    ]
    assert collect_sorted(table.read_months_from(february_df), "track_id") == [
        "feb",
        "feb",
        "undated",
    ]
    assert table.read_months_from(frame(spark, "plays", [])).isEmpty()


def test_incremental_read_advances_bookmark_only_on_success(spark, table, tmp_path):
    bookmark_path = f"{tmp_path}/bookmark"
    with pytest.raises(InterruptedError), table.read_past(bookmark_path):
        raise InterruptedError
    with table.read_past(bookmark_path) as incremental_df:
        table.append(frame(spark, "plays", [play("2024-01-06", "meanwhile")]))
        assert incremental_df.count() == len(STORED_PLAYS)
    with table.read_past(bookmark_path) as incremental_df:
        assert collect_sorted(incremental_df, "track_id") == ["meanwhile"]


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.overwrite(frame(spark, "plays", []))
    assert (snapshot_df.count(), table.read().count()) == (4, 0)


def test_failed_commit_preserves_previous_version(spark, table):
    with stopped_at_commit("plays"):
        table.upsert(frame(spark, "plays", [play("2024-02-05", "new")]), PLAY_KEY)
    assert collect_sorted(table.read(), "track_id") == ["feb", "feb", "jan", "undated"]


def test_bootstrap_source_files_are_not_modified(spark, tmp_path):
    source_path = Path(write_tables(tmp_path, plays=STORED_PLAYS), "plays.parquet")
    original_bytes = source_path.read_bytes()
    plays_table = StoredTable(spark, f"{tmp_path}/plays", PLAYS_SCHEMA, "played_at")
    plays_table.start_from(str(source_path))
    plays_table.upsert(frame(spark, "plays", [play("2024-02-05", "new")]), PLAY_KEY)
    plays_table.start_from(str(source_path))
    assert collect_sorted(plays_table.read(), "track_id") == ["jan", "new", "undated"]
    assert source_path.read_bytes() == original_bytes


def test_bootstrap_preserves_source_partition_column(spark, tmp_path):
    frame(spark, "plays", STORED_PLAYS).write.parquet(
        f"{tmp_path}/old", partitionBy="listener_id"
    )
    plays_table = StoredTable(spark, f"{tmp_path}/plays", PLAYS_SCHEMA, "played_at")
    plays_table.start_from(f"{tmp_path}/old")
    assert collect_sorted(plays_table.read(), "listener_id") == [1] * 4


def test_version_log_returns_latest_version_and_rejects_conflicting_commit(
    spark, tmp_path
):
    log = VersionLog(spark, f"{tmp_path}/versions")
    for version in range(1, 13):
        log.commit(version, {"number": version})
        assert log.latest() == (version, {"number": version})
    with pytest.raises(ConcurrentWriteError):
        log.commit(12, {})
    assert log.latest() == (12, {"number": 12})


def test_version_tracks_directories_regardless_of_file_count(spark, table):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        table.overwrite(frame(spark, "plays", [play("2024-01-05")] * 9))
    assert len(table.read().inputFiles()) == 9 and list(table.folders().values()) == [
        202401
    ]


def test_month_filter_applies_to_bootstrapped_data(spark, tmp_path):
    plays_table = StoredTable(spark, f"{tmp_path}/plays", PLAYS_SCHEMA, "played_at")
    plays_table.start_from(
        f"{write_tables(tmp_path, plays=STORED_PLAYS)}/plays.parquet"
    )
    assert collect_sorted(
        plays_table.read_months_of(frame(spark, "plays", [play("2024-01-31")])),
        "track_id",
    ) == ["jan"]
