"""Parsing, validation, logging and loading, on made-up payloads that are corrupted on purpose."""

import json
import os
from pathlib import Path

import pytest

from playmart.ingest import cursors, items, loading
from playmart.ingest.queries import relational_round_trip
from playmart.ingest.responses import (
    classify_responses,
    log_responses,
    quarantine_responses,
)
from playmart.schemas import PLAY_COLUMNS
from playmart.sources.inputs import read_files, read_table, stream_files
from playmart.sources.relational import DatabaseNotConfigured, RelationalTable
from playmart.sources.warehouse import Warehouse
from playmart.streaming.loads import log_response_stream
from tests.support import (
    NOW,
    at,
    frame,
    item,
    page,
    collect_sorted,
    stopped_at_commit,
    write_tables,
)

NOON = "2024-03-01T12:00:00Z"


def check_payload_items(spark, *payloads, collation=None):
    pages = [page(i, "2024-03-02", payload) for i, payload in enumerate(payloads)]
    return items.validate_items(frame(spark, "snapshots", pages), collation)


def test_rejects_nonstandard_or_truncated_json_and_trailing_content(spark):
    valid_json = json.dumps({"items": [item(NOON)]})
    malformed = [
        valid_json[:-1],
        valid_json + "}",
        valid_json + " x",
        f"{valid_json},{valid_json}",
        valid_json.replace('"', "'"),
        '{"a":NaN}',
        "",
    ]
    actual = collect_sorted(
        check_payload_items(spark, f" {valid_json}\n", *malformed),
        "snapshot_id",
        "item_position",
        "reason",
    )
    assert actual == [
        (0, 1, None),
        *((i + 1, 0, "bad_json") for i in range(len(malformed))),
    ]


def test_type_mismatch_does_not_affect_other_values(spark):
    payload = [7, item(NOON, album="text", artists=["x", {"name": "Alba"}])]
    assert collect_sorted(
        check_payload_items(spark, payload),
        "item_position",
        "artist_names",
        "album_name",
        "reason",
    ) == [
        (1, None, None, "missing_time"),
        (2, "Alba", None, None),
    ]


def test_duplicate_json_key_uses_last_value(spark):
    payload = f'{{"items": [{{"played_at": "soon", "played_at": "{NOON}"}}]}}'
    assert collect_sorted(check_payload_items(spark, payload), "played_at") == [
        at("2024-03-01 12:00")
    ]


def test_rejects_suffixes_that_close_the_parser_wrapper(spark):
    valid_json = json.dumps({"items": [item(NOON)]})
    suffixes = ['],"x":[1', "]}", ",{}]}", f'],"values":[{valid_json}']
    assert collect_sorted(
        check_payload_items(spark, *(valid_json + suffix for suffix in suffixes)),
        "reason",
    ) == ["bad_json"] * len(suffixes)


def test_items_are_validated_independently(spark):
    cases = [
        item(NOON),
        item(NOON, duration_ms=1000.0),
        item(NOON, name=1.50, explicit=0),
        item(NOON, album=[]),
    ]
    cases += [item(NOON, name='é"\n🎸'), {"track": 7, "played_at": NOON, "context": ""}]
    isolated_rows = collect_sorted(
        check_payload_items(spark, *([case] for case in cases)).drop(
            "snapshot_id", "credits"
        )
    )
    for template in ('{"items":[%s,7]}', '{"x":1,"x":2,"items":[%s,7]}'):
        mixed_df = check_payload_items(
            spark, *(template % json.dumps(case) for case in cases)
        )
        assert (
            collect_sorted(
                mixed_df.filter("item_position < 2").drop("snapshot_id", "credits")
            )
            == isolated_rows
        )
    assert sorted(row[-1] or "" for row in isolated_rows) == [
        "",
        "",
        "",
        "",
        "bad_duration",
        "bad_explicit",
    ]


def test_double_encoded_json_is_not_parsed(spark):
    payloads = [
        json.dumps(json.dumps({"items": [item(NOON)]})),
        {"items": "[{}]"},
        [json.dumps(item(NOON))],
        "7",
    ]
    assert collect_sorted(
        check_payload_items(spark, *payloads), "snapshot_id", "reason"
    ) == [(2, "missing_time")]


def test_parses_reduced_precision_and_basic_iso_8601_timestamps(spark):
    expected_by_input = {
        "2024-03-01T12:00Z": "2024-03-01 12:00",
        "2024-03-01T12+01": "2024-03-01 11:00",
        "20240301T120000Z": "2024-03-01 12:00",
        "20240301T1230-0130": "2024-03-01 14:00",
        "2024-03-01T12:00:00,5Z": "2024-03-01 12:00:00.5",
        **dict.fromkeys(
            [
                "2024-03-01T1200Z",
                "20240230T1200Z",
                "2024-03-01T12:Z",
                "2024-03-01T12:00",
            ]
        ),
    }
    actual = collect_sorted(
        check_payload_items(spark, list(map(item, expected_by_input))),
        "item_position",
        "played_at",
    )
    assert [played_at for _, played_at in actual] == list(
        map(at, expected_by_input.values())
    )


def test_item_is_rejected_with_first_applicable_reason(spark):
    cases = [
        (item(None, duration_ms="x"), "missing_time"),
        (item("", duration_ms="x"), "bad_time"),
        (item("2023-02-29T10:00:00Z"), "bad_time"),
        (item(NOON + "\n"), "bad_time"),
        (item(NOON, duration_ms=2**31, explicit="x"), "bad_duration"),
        (item(NOON, duration_ms=1000.0), "bad_duration"),
        (item(NOON, explicit=1), "bad_explicit"),
        (item(NOON, duration_ms="", explicit="false"), None),
        ({"played_at": NOON}, None),
    ]
    actual = collect_sorted(
        check_payload_items(spark, [case for case, _ in cases]),
        "item_position",
        "reason",
    )
    assert [reason for _, reason in actual] == [reason for _, reason in cases]


def test_deduplicates_plays_by_normalized_timestamp_keeping_latest_snapshot(spark):
    snapshots = [
        page(9, "2024-03-01 13:00", [item("2024-02-29T22:30:00Z", "early")]),
        page(2, "2024-03-01 14:00", [item("2024-02-29T22:30:00.000Z", "low id")]),
        page(
            3,
            "2024-03-01 14:00",
            [item("2024-03-01T00:30:00+02:00", name) for name in ("kept", "second")],
        ),
    ]
    plays = items.extract_plays(frame(spark, "snapshots", snapshots))
    actual = collect_sorted(plays, "played_at", "track_id", "artist_names")
    assert actual == [(at("2024-02-29 22:30"), "kept", "Alba")]


def test_artist_names_sort_by_code_point_unless_a_collation_is_given(spark):
    payload = [
        item(NOON, credits=[("1", "abe"), ("2", None), ("3", "Zed"), ("1", "abe")])
    ]
    assert collect_sorted(check_payload_items(spark, payload), "artist_names") == [
        "Zed, abe, abe"
    ]
    assert collect_sorted(
        check_payload_items(spark, payload, collation="UNICODE"), "artist_names"
    ) == ["abe, abe, Zed"]


def test_album_cover_is_first_image_with_max_height(spark):
    def make_album(*heights):
        return {
            "images": [
                {"url": f"u{i}", "height": height} for i, height in enumerate(heights)
            ]
        }

    albums = [
        make_album(None, 640, 640),
        make_album(None, 0),
        make_album(None, None),
        make_album(),
    ]
    payload = [item(NOON, album=album) for album in albums]
    covers = collect_sorted(
        check_payload_items(spark, payload), "item_position", "album_cover_url"
    )
    assert covers == [(1, "u1"), (2, "u1"), (3, "u0"), (4, None)]


def test_response_logging_is_idempotent_and_quarantines_invalid_payloads(
    spark, warehouse
):
    payloads = {
        8: [item(NOON)],
        5: [item(NOON)],
        1: [],
        2: {"error": {}},
        3: None,
        4: "<html>",
    }
    responses = frame(
        spark,
        "poll_responses",
        [page(i, "2024-03-02", p) for i, p in payloads.items()] * 2,
    )
    with stopped_at_commit("snapshots"):
        log_responses(warehouse, responses, NOW)
    for _ in range(2):
        log_responses(warehouse, responses, NOW)
    assert collect_sorted(warehouse.snapshots.read(), "snapshot_id", "response_id") == [
        (1, 5),
        (2, 8),
    ]
    quarantined = collect_sorted(
        warehouse.rejected_responses.read(), "response_id", "payload", "reason"
    )
    assert quarantined == [(3, None, "null_payload"), (4, "<html>", "bad_json")]


def test_new_snapshot_ids_are_unique_when_max_bigint_is_in_use(spark, tmp_path):
    existing_ids = [2**63 - 1, 2**63 - 2**40 - 1, -(2**63), 0]
    data_dir = write_tables(
        tmp_path, snapshots=[page(i, "2024-03-01", "") for i in existing_ids]
    )
    warehouse = Warehouse.scratch(spark, data_dir, "snapshots")
    for response_id in (1, 2):
        log_responses(
            warehouse,
            frame(
                spark, "poll_responses", [page(response_id, "2024-03-02", [item(NOON)])]
            ),
            NOW,
        )
    assert (
        len(set(collect_sorted(warehouse.snapshots.read(), "snapshot_id")))
        == len(existing_ids) + 2
    )


def test_incremental_load_prunes_unaffected_month_partitions(spark, warehouse):
    def load_month(month):
        response = page(
            month, f"2024-0{month}-02", [item(f"2024-0{month}-01T12:00:00Z")]
        )
        log_responses(warehouse, frame(spark, "poll_responses", [response]), NOW)
        loading.load_new_snapshots(warehouse)

    load_month(1)
    load_month(2)
    january_files = {
        file: file.read_bytes()
        for file in Path(warehouse.root).glob("**/*=202401/*.parquet")
    }
    for file in january_files:
        file.write_text("corrupted on purpose")
    load_month(3)
    for file, content in january_files.items():
        file.write_bytes(content)
    assert len(january_files) == 2 and collect_sorted(
        warehouse.plays.read(), "snapshot_id"
    ) == [1, 2, 3]


def test_strict_load_fails_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, snapshots=[page(7, "2024-03-02", [item(NOON), item("soon")])]
    )
    warehouse = Warehouse.scratch(spark, data_dir, "snapshots")
    with pytest.raises(
        loading.RejectedInputError, match="Snapshot 7, position 2: bad_time"
    ):
        loading.rebuild_plays(warehouse, strict=True)
    assert not warehouse.plays.exists() and not warehouse.rejected_items.exists()


def test_snapshot_without_valid_items_is_not_reprocessed(spark, tmp_path):
    data_dir = write_tables(tmp_path, snapshots=[page(1, "2024-03-02", [item("soon")])])
    warehouse = Warehouse.scratch(spark, data_dir, "snapshots")
    loading.load_new_snapshots(warehouse)
    log_responses(
        warehouse,
        frame(spark, "poll_responses", [page(1, "2024-03-03", [item(NOON)])]),
        NOW,
    )
    loading.load_new_snapshots(warehouse, strict=True)
    assert collect_sorted(warehouse.plays.read(), "snapshot_id") == [2]


def test_incremental_load_in_collection_order_matches_full_rebuild(
    spark, odd_dir, warehouse
):
    responses = read_table(spark, odd_dir, "poll_responses").filter(
        "year(collected_at) = 2025"
    )
    for month in (1, 3):
        log_responses(
            warehouse, responses.filter(f"month(collected_at) = {month}"), NOW
        )
        loading.load_new_snapshots(warehouse)
    incremental_df = warehouse.plays.read()
    loading.rebuild_plays(warehouse)
    assert (
        collect_sorted(incremental_df) == collect_sorted(warehouse.plays.read()) != []
    )


@pytest.mark.parametrize(("asked", "served"), [(0, 1), (3, 3), (99, 50)])
def test_page_size_is_clamped(spark, asked, served):
    payload = [item(f"2024-03-01T12:{minute:02}:00Z") for minute in range(60)]
    responses = frame(spark, "poll_responses", [page(1, "2024-03-02", payload)])
    empty_cursors = cursors.get_latest_cursors(frame(spark, "snapshots", []))
    assert collect_sorted(
        cursors.get_plays_after_cursor(responses, empty_cursors, asked), "position"
    ) == [*range(1, served + 1)]


def test_reads_responses_from_json_lines(spark, tmp_path):
    record = {
        "response_id": 1,
        "listener_id": 2,
        "collected_at": "2024-03-10T02:30:00.000001",
        "payload": "{}",
    }
    (tmp_path / "landed.json").write_text(json.dumps(record))
    responses = read_files(spark, str(tmp_path), "poll_responses", "json")
    assert collect_sorted(responses) == [(1, 2, at("2024-03-10 02:30:00.000001"), "{}")]


def test_ingests_one_response_per_raw_file(spark, tmp_path, warehouse):
    payload = json.dumps({"items": [item(NOON)]}, indent=2)
    file = tmp_path / "landing" / "listener_id=7" / "poll.json"
    file.parent.mkdir(parents=True)
    file.write_text(payload)
    os.utime(file, (0, at("2024-03-10T02:30Z").timestamp()))

    source_args = spark, str(tmp_path / "landing"), "poll_responses", "raw"
    log_response_stream(warehouse, stream_files(*source_args), NOW)
    log_responses(warehouse, read_files(*source_args), NOW)
    logged = collect_sorted(
        warehouse.snapshots.read(), "listener_id", "collected_at", "payload"
    )
    assert logged == [(7, at("2024-03-10 02:30"), payload)]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_jdbc_url(spark, odd_dir, monkeypatch, master):
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(DatabaseNotConfigured, match="spark.playmart.jdbc.url"):
        relational_round_trip(spark, odd_dir)


def test_database_append_is_idempotent_and_preserves_long_payloads(spark):
    snapshots = frame(
        spark, "snapshots", [page(1, "2024-03-10 02:30:00.123456", "é🎸\x00{" * 30_000)]
    )
    table = RelationalTable.in_process(spark)
    for _ in range(2):
        table.append(snapshots, "snapshot_id")
    assert collect_sorted(table.read(spark, "snapshot_id")) == collect_sorted(snapshots)


def test_quarantines_only_null_and_invalid_json_without_duplicates(spark, warehouse):
    invalid = [
        "",
        " \n",
        "<html>",
        "<html>",
        '{"items":[',
        "{} x",
        "{}{}",
        "1,2",
        "nul",
        "[1,]",
        "x" * 100_000,
    ]
    valid = [
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        " {} \n",
        '{"a":1,"a":2}',
        '{"items":[7]}',
        '{"items":3}',
    ]
    responses = [
        page(i, "2024-03-01", payload)
        for i, payload in enumerate([None, *invalid, *valid])
    ]
    for _ in range(2):
        quarantine_responses(
            warehouse, classify_responses(frame(spark, "poll_responses", responses * 2))
        )
    assert collect_sorted(
        warehouse.rejected_responses.read(), "response_id", "payload", "reason"
    ) == [
        (0, None, "null_payload"),
        *((i, payload, "bad_json") for i, payload in enumerate(invalid, start=1)),
    ]
