"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from playmart.ingest.responses import log_responses
from playmart.schemas import PLAY_COLUMNS
from playmart.sources.inputs import read_table, stream_files, table_path
from playmart.streaming import loads, timelines, totals
from playmart.streaming.catalog_index import IndexedCatalog
from playmart.streaming.runner import drain
from tests.support import (
    NOW,
    arrow_table,
    at,
    frame,
    item,
    lookup,
    page,
    play,
    collect_sorted,
    stopped_at_commit,
)


class LandingZone:
    """A landing directory for test files and the streaming source that reads it."""

    def __init__(self, spark, folder, table_name):
        self.folder, self.table = Path(folder), table_name
        self.folder.mkdir()
        self.stream = stream_files(spark, str(folder), table_name)

    def land(self, rows):
        file_index = len(list(self.folder.iterdir()))
        file_path = self.folder / f"{file_index}.parquet"
        pq.write_table(arrow_table(self.table, rows), file_path)
        return file_path


@pytest.fixture
def landing(spark, tmp_path):
    return lambda table_name: LandingZone(spark, tmp_path / "landing", table_name)


@pytest.fixture
def rough_delivery(warehouse, landing, odd_dir, as_if_large):
    """Return a function that feeds a table's rows to a job in random order, split into three batches.

    The first batch runs normally. On the second, the job fails before committing to ``stop_at`` and is
    restarted. The third is applied twice to simulate a failure between the last commit and the checkpoint.
    """

    def drain_with_replay(stream, tables, name, process_batch, **options):
        drain(
            stream,
            tables,
            name,
            lambda *args: [process_batch(*args), process_batch(*args)],
            **options,
        )

    def run_with_failures(table_name, job, *job_args, stop_at):
        rows = pq.read_table(table_path(odd_dir, table_name)).to_pylist()
        random.Random(0).shuffle(rows)
        source = landing(table_name)
        run_job = partial(job, warehouse, source.stream, *job_args)

        source.land(rows[0::3])
        run_job()

        source.land(rows[1::3])
        with stopped_at_commit(stop_at):
            run_job()
        run_job()

        source.land(rows[2::3])
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(f"{job.__module__}.drain", drain_with_replay)
            run_job()

    return run_with_failures


def test_late_play_merges_sessions_across_month_boundary(warehouse, landing):
    source = landing("snapshots")
    for timestamps in (
        ["2024-01-31T23:30:00Z", "2024-02-01T00:30:00Z"],
        ["2024-02-01T00:00:00Z"],
    ):
        source.land(
            [
                page(
                    len(timestamps),
                    "2025-01-01",
                    [item(timestamp) for timestamp in timestamps],
                )
            ]
        )
        timelines.maintain_sessions(warehouse, source.stream)
    sessions = collect_sorted(timelines.read_sessions(warehouse))
    assert sessions == [(1, at("2024-01-31 23:30"), at("2024-02-01 00:30"), 3)]


def test_rolling_window_evicts_tracks_per_listener(warehouse, landing):
    source = landing("plays")
    for rows in (
        [play("2024-01-01", "old", listener_id=i) for i in (1, 2)],
        [play("2024-03-01", "new")],
    ):
        source.land(rows)
        totals.maintain_top_tracks(warehouse, source.stream)
    top_tracks_df = totals.live_top_tracks(warehouse).read()
    assert collect_sorted(top_tracks_df, "listener_id", "track_id") == [
        (1, "new"),
        (2, "old"),
    ]


def test_late_file_with_old_modification_time_is_processed(warehouse, landing):
    source = landing("snapshots")
    source.land([page(1, "2024-01-01 00:00", ""), page(2, "2024-01-01 07:00", "")])
    timelines.maintain_silences(warehouse, source.stream)
    os.utime(
        source.land([page(3, "2024-01-01 03:00", "")]),
        (0, at("2001-01-01T00:00Z").timestamp()),
    )
    timelines.maintain_silences(warehouse, source.stream)
    assert collect_sorted(
        timelines.read_freshness_gaps(warehouse), "gap_seconds", "status"
    ) == [(4 * 3600, "warn")]


def test_snapshot_log_works_as_streaming_source(warehouse, landing):
    source = landing("poll_responses")
    for i in (1, 2):
        source.land(
            [page(i, f"2024-0{i}-02", [item("2024-01-01T10:00:00Z", f"copy {i}")])]
        )
        loads.log_response_stream(warehouse, source.stream, NOW)
        loads.load_play_stream(warehouse, warehouse.snapshots.read_stream())
    assert collect_sorted(warehouse.plays.read(), "track_id", "snapshot_id") == [
        ("copy 2", 2)
    ]


def test_snapshot_stream_ignores_uncommitted_append(spark, warehouse):
    def append_responses(*responses):
        log_responses(warehouse, frame(spark, "poll_responses", responses), NOW)

    valid = page(1, "2024-03-02", [item("2024-03-01T10:00:00Z")])
    invalid = page(2, "2024-03-02", [item("soon")])
    with stopped_at_commit("snapshots"):
        append_responses(invalid)
    append_responses(valid, invalid)
    loads.load_play_stream(warehouse, warehouse.snapshots.read_stream())
    assert collect_sorted(warehouse.rejected_items.read(), "snapshot_id") == [2]


def test_artists_missed_during_catalog_outage_are_retried_in_next_batch(
    spark, warehouse, landing, tmp_path
):
    def enrich_batch(batch_id):
        source.land(
            [
                page(
                    batch_id,
                    "2024-03-02",
                    [item(None, credits=[(f"a{batch_id}", "Name")])],
                )
            ]
        )
        loads.enrich_from_stream(
            warehouse,
            source.stream,
            IndexedCatalog(warehouse, f"{tmp_path}/answers"),
            NOW,
        )
        return collect_sorted(warehouse.artists.read(), "artist_id")

    source = landing("snapshots")
    assert enrich_batch(1) == []
    documents = [{"id": artist_id, "name": "Name"} for artist_id in ("a1", "a2", "a3")]
    lookup_file = LandingZone(spark, tmp_path / "answers", "artist_lookups").land(
        [lookup(1, "2024-03-01", documents)]
    )
    assert enrich_batch(2) == ["a1", "a2"]
    lookup_file.write_text("corrupted on purpose: it must not be read again")
    assert enrich_batch(3) == ["a1", "a2", "a3"]


def test_new_play_does_not_rewrite_existing_state(warehouse, landing):
    source = landing("plays")
    for rows in (
        [play(f"2024-03-0{day}") for day in range(1, 9)],
        [play("2024-03-09")],
    ):
        source.land(rows)
        totals.maintain_top_tracks(warehouse, source.stream)
    state_files = Path(warehouse.location("live_top_tracks_30d_plays")).glob(
        "**/*.parquet"
    )
    assert sum(pq.read_metadata(file).num_rows for file in state_files) == 9
    assert collect_sorted(totals.live_top_tracks(warehouse).read(), "play_count") == [9]
