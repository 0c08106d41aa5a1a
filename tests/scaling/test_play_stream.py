"""A micro-batch of the play stream shuffles incoming rows, not stored rows."""

import pyarrow.parquet as pq
import pytest

from playmart.operators.joins import bloom_filter_join
from playmart.schemas import PLAY_KEY
from playmart.session import bounded_tasks
from playmart.sources.warehouse import Warehouse
from playmart.streaming.queries import stream_plays
from tests.support import (
    frame,
    play,
    collect_sorted,
    settings,
    measure_leftover_shuffle_bytes,
    write_bulky_history,
    write_long_history,
)


def test_micro_batch_does_not_shuffle_unchanged_plays(spark, tmp_path, as_if_large):
    def load():
        stored_df = stream_plays(spark, write_bulky_history(tmp_path))
        assert collect_sorted(stored_df, "track_id") == ["new", *["old"] * 1999]

    assert measure_leftover_shuffle_bytes(spark, load) < 500_000


def test_micro_batch_does_not_shuffle_keys_of_unchanged_plays(
    spark, tmp_path, as_if_large
):
    def load():
        stored_df = stream_plays(spark, write_long_history(tmp_path))
        assert collect_sorted(stored_df, "track_id") == ["new", *["old"] * 59_999]

    assert measure_leftover_shuffle_bytes(spark, load) < 100_000

    # Spark may clean up early shuffle files before the load ends, but retains those of a referenced DataFrame.
    table = Warehouse.scratch(spark, str(tmp_path), "plays").plays
    matched_df = table.read_matching(
        frame(spark, "plays", [play("2024-02-05")]), PLAY_KEY
    )
    assert measure_leftover_shuffle_bytes(spark, matched_df.collect) < 100_000
    assert collect_sorted(matched_df, "listener_id") == [1]


def test_unchanged_plays_are_sorted_in_tasks_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("playmart.session._TASK_BYTES", 500_000, raising=False)
    plays_path = f"{write_bulky_history(tmp_path)}/plays.parquet"
    pq.write_table(pq.read_table(plays_path), plays_path, row_group_size=100)
    stored_df = stream_plays(spark, str(tmp_path))
    rows_per_file = [pq.read_metadata(file).num_rows for file in stored_df.inputFiles()]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) <= 300


def test_partition_sizes_are_only_lowered_and_are_restored_after_error(spark):
    size_configs = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(spark, size_configs):
        with pytest.raises(InterruptedError), bounded_tasks(spark):
            with bounded_tasks(spark):
                pass
            assert [spark.conf.get(key) for key in size_configs] == [
                str(16 * 2**20),
                "1m",
            ]
            raise InterruptedError
        assert {key: spark.conf.get(key) for key in size_configs} == size_configs


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_join_with_undersized_bloom_filters_matches_regular_join(
    spark, as_if_large, monkeypatch, how, key_type
):
    monkeypatch.setattr("playmart.operators.joins._SIEVE_WORDS", 4)
    df = spark.range(1000).selectExpr("nullif(id DIV 2, 450) AS key", "id")
    keys_df = spark.range(800, 1200).selectExpr(
        f"{key_type}(nullif(id DIV 2, 460)) AS key"
    )
    assert collect_sorted(
        bloom_filter_join(df, keys_df, how, spread_by=["id"])
    ) == collect_sorted(df.join(keys_df, "key", how))
