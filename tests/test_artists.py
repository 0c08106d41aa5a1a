"""Tests for catalog lookups and artist dimension maintenance."""

import json
import uuid

import pytest

from playmart.artists import backfill
from playmart.artists.catalog import (
    ServiceCatalog,
    get_landed_catalog,
    resolve_artist_ids,
)
from playmart.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    artist,
    at,
    item,
    lookup,
    page,
    collect_sorted,
    stopped_at_commit,
    write_tables,
)


@pytest.fixture
def history(tmp_path):
    credited_artists = [
        ("whole", "W"),
        ("gappy", "G"),
        ("new", "N"),
        ("new", "N again"),
        ("lost", "L"),
    ]
    catalog_artists = [
        {"id": name, "name": name} for name in ("whole", "gappy", "new", "guest")
    ]
    return write_tables(
        tmp_path,
        snapshots=[
            page(
                1,
                "2024-03-02",
                [item(None, credits=[c, ("guest", "X")]) for c in credited_artists],
            )
        ],
        artists=[
            artist("whole", "W", genres=[]),
            artist("gappy", "G", popularity=None),
        ],
        artist_lookups=[
            lookup(2, "2024-01-01", [{"id": "new", "name": "Outdated"}]),
            lookup(1, "2024-01-02", [None, *catalog_artists]),
            lookup(3, "2024-01-03", [{"id": "new", "name": None}]),
        ],
    )


class FailingCatalog:
    def look_up(self, ids):
        raise ConnectionError("the catalog is down")


def test_backfill_overwrites_with_nulls_and_preserves_first_seen_at(spark, history):
    warehouse = Warehouse.scratch(spark, history, "snapshots", "artists")
    result = backfill.run_backfill(warehouse, get_landed_catalog(history), NOW)
    assert (result.added, result.updated) == (1, 1)
    original_timestamp = at("2023-01-01")
    assert collect_sorted(
        warehouse.artists.read(),
        "artist_name",
        "image_url",
        "first_seen_at",
        "updated_at",
    ) == [
        ("W", "image", original_timestamp, original_timestamp),
        ("gappy", None, original_timestamp, NOW),
        ("new", None, NOW, NOW),
    ]


def test_dry_run_returns_plan_without_catalog_lookups_or_writes(spark, history):
    warehouse = Warehouse.scratch(spark, history, "snapshots", "artists")
    original_folders = warehouse.artists.folders()
    result = backfill.run_backfill(warehouse, FailingCatalog(), NOW, dry_run=True)
    assert collect_sorted(result.plan, "artist_name", "status") == [
        ("G", "UPDATE"),
        ("L", "NEW"),
        ("N", "NEW"),
        ("N again", "NEW"),
    ]
    assert warehouse.artists.folders() == original_folders


def test_interrupted_backfill_leaves_dimension_unchanged(spark, history):
    warehouse = Warehouse.scratch(spark, history, "snapshots", "artists")
    original_rows = collect_sorted(warehouse.artists.read())
    with stopped_at_commit("artists"):
        backfill.run_backfill(warehouse, get_landed_catalog(history), NOW)
    assert collect_sorted(warehouse.artists.read()) == original_rows


def test_service_catalog_requests_each_id_once_and_isolates_failures(spark, tmp_path):
    def fetch(ids):
        (tmp_path / uuid.uuid4().hex).write_text(json.dumps(ids))
        if "a050" in ids:
            raise TimeoutError
        return [
            None if artist_id == "a000" else {"id": artist_id, "name": "Found"}
            for artist_id in ids
        ]

    ids_df = spark.range(120).selectExpr("format_string('a%03d', id) AS artist_id")
    resolved_df = resolve_artist_ids(ids_df, ServiceCatalog(fetch))

    assert collect_sorted(resolved_df.groupBy("request_id").count()) == [
        (1, 50),
        (2, 50),
        (3, 20),
    ]
    assert collect_sorted(resolved_df.filter("NOT resolved"), "artist_id") == [
        f"a{i:03}" for i in (0, *range(50, 100))
    ]
    requests = sorted(json.loads(file.read_text()) for file in tmp_path.iterdir())
    assert [len(request) for request in requests] == [50, 50, 20]
    assert [
        artist_id for request in requests for artist_id in request
    ] == collect_sorted(ids_df, "artist_id")
