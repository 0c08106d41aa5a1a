"""Tests for materialization, scratch paths and concurrent execution."""

from pathlib import Path

import pytest

from playmart.session import (
    CHECKPOINT_DIR_CONF,
    materialize,
    run_concurrently,
    new_scratch_path,
)


@pytest.fixture
def unconfigured(spark, monkeypatch):
    """Return the Spark session patched to have no checkpoint directory configured."""
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    return spark


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_CONF) in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster(unconfigured, monkeypatch):
    monkeypatch.setattr(unconfigured.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(unconfigured, "numbers")


def test_scratch_paths_share_temp_dir_in_local_mode(unconfigured):
    first, second = (Path(new_scratch_path(unconfigured, "numbers")) for _ in range(2))
    assert (
        first != second and first.parent == second.parent and first.parents[1].is_dir()
    )


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
