"""End-to-end tests for the CLI commands, starting from an empty warehouse."""

import pytest

from playmart.cli import main
from playmart.streaming.timelines import read_sessions
from tests.support import item, lookup, page, play, collect_sorted, write_tables


@pytest.fixture
def landed(tmp_path):
    polls = [page(1, "2024-03-01 12:00", [item("2024-03-01T11:00:00Z")])]
    return write_tables(
        tmp_path,
        poll_responses=polls,
        snapshots=polls,
        artist_lookups=[
            lookup(1, "2024-03-01", [{"id": "a1", "name": "Alba", "genres": ["folk"]}])
        ],
        plays=[play(None)],
    )


@pytest.fixture
def run(spark, warehouse):
    return lambda command, *options: main(
        [command, "--warehouse", warehouse.root, *options], spark
    )


def sources(data_dir, lookup_table="artist_lookups"):
    return [
        "--responses",
        f"{data_dir}/poll_responses.parquet",
        "--lookups",
        f"{data_dir}/{lookup_table}.parquet",
    ]


def test_refresh_loads_plays_without_catalog_and_backfill_adds_artists(
    spark, warehouse, landed, run
):
    report_path = f"{landed}/report"
    assert (
        run(
            "refresh",
            *sources(landed, "missing"),
            "--now",
            "2024-03-01T16:00",
            "--output",
            report_path,
        )
        == 0
    )
    columns = [
        "snapshots_added",
        "play_count",
        "top_track_id",
        "top_genre",
        "freshness",
    ]
    assert collect_sorted(spark.read.parquet(report_path), *columns) == [
        (1, 1, "t1", None, "warn")
    ]

    assert run("backfill", *sources(landed)[2:]) == 0
    assert run("publish", "--database", "website") == 0
    assert set(collect_sorted(spark.table("website.top_genres_rolling"), "genre")) == {
        "folk"
    }


def test_stream_and_rebuild_produce_same_plays(warehouse, landed, run):
    assert run("stream", *sources(landed), "--live", "sessions") == 0
    assert collect_sorted(read_sessions(warehouse), "play_count") == [1]
    streamed_plays = collect_sorted(warehouse.plays.read())
    assert run("rebuild", "--strict") == 0
    assert collect_sorted(warehouse.plays.read()) == streamed_plays != []
    assert collect_sorted(warehouse.artists.read(), "genres") == [["folk"]]


def test_load_can_refresh_daily_totals(warehouse, landed, run):
    assert run("init", "--snapshots", f"{landed}/snapshots.parquet") == 0
    assert run("load", "--daily-totals", "--strict") == 0
    assert collect_sorted(warehouse.daily_totals.read(), "play_count", "refreshed") == [
        (1, True)
    ]


def test_check_exits_nonzero_on_failed_data_test(landed, run, capsys):
    assert run("init", "--plays", f"{landed}/plays.parquet") == 0
    assert run("check") == 1
    assert "fail" in capsys.readouterr().out


def test_gate_outputs_failing_rows(spark, landed, run):
    run("init", "--plays", f"{landed}/plays.parquet")
    assert run("gate", "--output", f"{landed}/evidence") == 1
    failure = (
        spark.read.parquet(f"{landed}/evidence")
        .filter("model = 'track_history'")
        .first()
    )
    assert (failure.column_name, failure.test, failure.track_id) == (
        "played_at",
        "not_null",
        "t1",
    )


def test_check_exits_nonzero_on_stale_snapshot_log(landed, run):
    run("init", "--snapshots", f"{landed}/snapshots.parquet")
    run("load")
    assert [
        run("check", "--now", now) for now in ("2024-03-01T18:00", "2024-03-01T18:01")
    ] == [0, 1]


@pytest.mark.parametrize(
    ("now", "severities", "status"),
    [("15:00", [], 0), ("18:00", ["warn"], 0), ("18:01", ["error"], 1)],
)
def test_gate_fails_on_freshness_error_but_not_on_warning(
    spark, tmp_path, now, severities, status
):
    data_dir = write_tables(
        tmp_path,
        plays=[play("2024-03-01")],
        snapshots=[page(1, "2024-03-01 12:00", "")],
    )
    table_args = [
        f"--{table}={data_dir}/{table}.parquet"
        for table in ("plays", "artists", "snapshots")
    ]
    assert (
        main(
            [
                "gate",
                *table_args,
                f"--now=2024-03-01T{now}",
                f"--output={data_dir}/found",
            ],
            spark,
        )
        == status
    )
    assert (
        collect_sorted(spark.read.parquet(f"{data_dir}/found"), "severity")
        == severities
    )


def test_dashboard_is_identical_from_files_and_published_tables(spark, landed, run):
    table_args = [
        f"--{table}={landed}/{table}.parquet" for table in ("plays", "artists")
    ]
    run("init", *table_args)
    run("publish", "--database", "pages")
    for name, source_args in {
        "views": table_args,
        "tables": ["--database=pages"],
    }.items():
        assert (
            main(
                [
                    "dashboard",
                    *source_args,
                    "--listener=1",
                    f"--output={landed}/{name}",
                ],
                spark,
            )
            == 0
        )
    assert (
        collect_sorted(spark.read.parquet(f"{landed}/views"))
        == collect_sorted(spark.read.parquet(f"{landed}/tables"))
        != []
    )


def test_show_filters_mart_by_listener(landed, run, capsys):
    run("init", "--plays", f"{landed}/plays.parquet")
    for listener in ("1", "2"):
        assert run("show", "top_tracks_rolling", "--listener", listener) == 0
        assert ("Alba" in capsys.readouterr().out) == (listener == "1")


@pytest.mark.parametrize("command", ["check", "gate", "publish", "rebuild"])
def test_missing_warehouse_is_not_treated_as_empty(run, command, caplog):
    assert run(command) == 1
    assert "There is no" in caplog.text


def test_query_runs_by_name(spark, landed, capsys):
    assert main(["query", "headline_totals", landed], spark) == 0
    assert "total_songs" in capsys.readouterr().out
