"""Spark session setup and shared scratch storage for truncating lineage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Plays take ten times their Parquet size in memory, so a task of this size sorts them in under 200 MB.
_TASK_BYTES = 16 * 2**20

# Performance tuning only: these settings do not affect job results.
TUNING = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tasks are small in local mode. Zeroing a default 64 MB page for each sort costs more than the sort,
# and coalescing shuffle partitions to the default 1 MB minimum leaves most cores idle.
LOCAL_MODE_TUNING = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(
    app_name: str = "playmart",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's tuning defaults, extended or overridden by ``conf``."""
    local_conf = LOCAL_MODE_TUNING if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**TUNING, **local_conf, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return True if all tasks run in the driver JVM, sharing its memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory set by ``spark.checkpoint.dir``.

    The checkpoint directory is optional only in local mode, which falls back to a temporary
    directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        root = _get_temp_dir()
    return (
        f"{root.rstrip('/')}/playmart-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"
    )


@cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="playmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared scratch directory as Parquet and read them back.

    This truncates lineage. The result survives executor loss and has accurate size statistics, so
    downstream joins choose between broadcast and shuffle without relying on compounded estimates.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until the next garbage collection, so a job with several materialized steps
    needs disk space for all of its shuffles instead of just the largest.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file and shuffle partition sizes so that tasks can sort or aggregate in memory.

    Spark sizes partitions by compressed bytes and lets them grow with the table, until each task spills
    most of its rows to disk. Settings already below the cap are left unchanged.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_sizes = {
        key: size
        for key in _PARTITION_SIZE_CONFS
        if parse_bytes(size := spark.conf.get(key)) > _TASK_BYTES
    }
    try:
        for key in original_sizes:
            spark.conf.set(key, _TASK_BYTES)
        yield
    finally:
        for key, size in original_sizes.items():
            spark.conf.set(key, size)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Results are returned in input order. If a step fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
