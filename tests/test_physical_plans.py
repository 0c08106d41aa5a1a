"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from playmart.marts import queries as marts
from playmart.marts.leaderboards import artist_totals
from playmart.marts.publishing import build_marts
from playmart.networks.collaborations import build_collaboration_graph
from playmart.operators.periods import RollingScope
from playmart.registry import discover_queries
from playmart.session import materialize
from playmart.sources.inputs import read_tables
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark, as_if_large):
    untruncated_plan_conf = {
        "spark.sql.maxMetadataStringLength": 2000,
        "spark.sql.debug.maxToStringFields": 99,
    }
    with settings(spark, untruncated_plan_conf):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of intermediate results materialized by the marts and collaboration graph."""

    def record_and_materialize(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    plans = []
    for module in ("marts.publishing", "operators.periods", "networks.collaborations"):
        monkeypatch.setattr(f"playmart.{module}.materialize", record_and_materialize)
    return plans


def find_play_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/plays.parquet" in line
    ]


def test_marts_avoid_python_udfs_cross_joins_broadcasts_and_single_partitions(
    spark, odd_dir
):
    for name, mart in build_marts(
        *read_tables(spark, odd_dir, "plays", "artists")
    ).items():
        plan = get_physical_plan(mart)
        assert not re.search(
            "Python|Cartesian|NestedLoop|Broadcast|SinglePartition", plan
        ), name
        if name.startswith(("top_", "recent_")):
            assert re.search(
                r"WindowGroupLimit \[listener_id.*, 50, Partial", plan
            ), name


def test_single_listener_read_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir
):
    plan = get_physical_plan(
        marts.top_tracks_rolling(spark, odd_dir).filter("listener_id = 7")
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2
    assert all(
        "EqualTo(listener_id,7)" in scan and "context_uri" not in scan for scan in scans
    )


@pytest.mark.parametrize(
    "name", ["track_credits", "redelivery_conflicts", "backfill_plan", "resume_cursors"]
)
def test_filters_do_not_reparse_payloads(spark, odd_dir, name):
    from_json_pattern = r"from_json\(StructField\(frame_\w+,ArrayType\(StructType"
    assert (
        len(
            re.findall(
                from_json_pattern,
                get_physical_plan(discover_queries()[name](spark, odd_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "get_recent",
        "get_top_rolling",
        "get_totals",
        "leaderboard_cards",
        "listener_dashboard",
    ],
)
def test_getters_push_listener_filter_down_to_every_plays_scan(spark, odd_dir, name):
    scans = find_play_scans(
        get_physical_plan(discover_queries()[name](spark, odd_dir, listener_id=7))
    )
    assert scans and all("EqualTo(listener_id,7)" in scan for scan in scans)


def test_publishing_all_nine_marts_scans_plays_seven_times(
    spark, odd_dir, written_plans
):
    final_plan = get_physical_plan(marts.publish_marts(spark, odd_dir))
    assert len(find_play_scans("\n".join([*written_plans, final_plan]))) == 7


def test_artist_credits_are_repartitioned_before_pair_generation(
    spark, odd_dir, written_plans
):
    build_collaboration_graph(*read_tables(spark, odd_dir, "snapshots"))
    plan_nodes = re.findall(r"Generate explode\(line_up|Exchange", written_plans[0])
    assert plan_nodes[1:4] == [
        "Generate explode(line_up",
        "Exchange",
        "Generate explode(line_up",
    ]


def test_aqe_splits_skewed_join_when_a_third_of_plays_are_duplicates(spark):
    plays = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS listener_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(if(id % 3 = 0, 0, id % 97)) AS played_at",
        "'Alba' AS artist_names",
        "hash(id) AS duration_ms",
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, skew_join_conf):
        totals = artist_totals(plays, RollingScope(["7d"]))
        totals.collect()
    assert "skew=true" in get_physical_plan(totals)
