"""Tests that data quality checks pass on clean data and detect injected violations."""

from playmart.marts.publishing import build_marts
from playmart.quality import data_tests, gate
from playmart.quality.field_profile import count_fields
from playmart.quality.freshness import check_freshness
from tests.support import artist, at, frame, page, play, collect_sorted


def test_all_declared_checks_pass_on_clean_data(spark):
    plays = frame(
        spark, "plays", [play("2024-03-01"), play("2024-03-01", listener_id=2)]
    )
    marts = build_marts(plays, frame(spark, "artists", [artist("a1", "Alba")]))
    assert (
        collect_sorted(data_tests.check_warehouse(plays, marts), "status")
        == ["pass"] * 32
    )


def test_each_check_type_counts_its_violations(spark):
    rows = [
        (1, "ok"),
        (2, "ok"),
        (1, None),
        (1, None),
        (1, None),
        (1, "bad"),
        (1, "bad"),
        (1, "worse"),
    ]
    df = spark.createDataFrame(rows, "listener_id BIGINT, kind STRING")
    expectations = data_tests.Expectations(
        ["kind", "listener_id"], {"kind": ["ok"]}, ["kind"]
    )
    assert collect_sorted(data_tests.check_table(df, expectations)) == [
        ("kind", "accepted_values", 2, "fail"),
        ("kind", "not_null", 3, "fail"),
        ("kind", "unique", 1, "fail"),
        ("listener_id", "not_null", 0, "pass"),
    ]
    assert collect_sorted(data_tests.find_unexpected_values(df, "kind", ["ok"])) == [
        ("bad", 2),
        ("worse", 1),
    ]
    assert collect_sorted(data_tests.repeated_keys(df, ["kind"])) == [
        ("bad", 2),
        ("ok", 2),
    ]


def test_failing_rows_are_reported_per_check_including_duplicates(spark):
    schema = "listener_id BIGINT, kind STRING"
    df = spark.createDataFrame(
        [(1, "ok"), (2, "ok"), (1, None), (1, None), (1, "bad"), (1, "bad")], schema
    )
    expectations = data_tests.Expectations(
        ["kind", "listener_id"], {"kind": ["ok"]}, ["kind"]
    )
    assert collect_sorted(data_tests.failing_rows(df, expectations, schema)) == [
        *[("kind", "accepted_values", 1, "bad")] * 2,
        *[("kind", "not_null", 1, None)] * 2,
        *[("kind", "unique", 1, "bad")] * 2,
    ]


def test_log_freshness_passes_with_one_active_listener_and_fails_on_empty_log(spark):
    snapshots = [
        page(1, "2020-01-01", ""),
        page(2, "2024-03-08 15:00", "", listener_id=2),
    ]
    assert gate.check_log_freshness(
        frame(spark, "snapshots", snapshots), at("2024-03-08 18:00")
    ).isEmpty()
    violations = gate.check_log_freshness(
        frame(spark, "snapshots", []), at("2024-03-08 18:00")
    )
    assert collect_sorted(violations) == [
        ("snapshots", "collected_at", "freshness", "error", *[None] * 11)
    ]


def test_freshness_thresholds_must_be_strictly_exceeded(spark):
    times = ["19:00", "15:00", "14:59:59.999999", "12:00", "11:59:59.999999"]
    snapshots = [
        page(i, f"2024-03-08 {time}", "", listener_id=i) for i, time in enumerate(times)
    ]
    freshness_df = check_freshness(
        frame(spark, "snapshots", snapshots), at("2024-03-08 19:00+01:00")
    )
    statuses = [
        status for _, status in collect_sorted(freshness_df, "listener_id", "status")
    ]
    assert statuses == ["pass", "pass", "warn", "warn", "error"]


def test_fields_are_counted_at_any_depth_but_only_in_json_objects():
    assert count_fields('{"a": [[1, 2.5], {"B": "3"}], "c": null}') == {
        ("a", "array"): 1,
        ("a[]", "array"): 1,
        ("a[]", "object"): 1,
        ("a[][]", "number"): 2,
        ("a[].B", "string"): 1,
        ("c", "null"): 1,
    }
    assert not any(
        count_fields(payload)
        for payload in ("[1]", '{"a": NaN}', '{"a": 1} x', "", None)
    )


def test_fields_nested_beyond_default_recursion_limit_are_counted():
    assert count_fields('{"a":' + "[" * 12_000 + "]" * 12_000 + "}").total() == 12_000
