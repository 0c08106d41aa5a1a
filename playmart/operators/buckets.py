"""Bucketing helpers that shuffle rows once and reuse the partitioning in downstream steps."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.session import materialize, new_scratch_path
from playmart.sources.paths import qualify_path

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def write_buckets(df: DataFrame, key: str, buckets: int, purpose: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so aggregations and windows whose keys include it need no shuffle."""
    spark = df.sparkSession
    table = f"playmart_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key)
    writer.saveAsTable(
        table, "parquet", path=qualify_path(spark, new_scratch_path(spark, purpose))
    )
    bucketed = spark.table(table)
    # Dropping an external table removes only its catalog entry. The DataFrame keeps the files and bucket spec.
    spark.sql(f"DROP TABLE {table}")
    return bucketed


def split_off_large_groups(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows whose ``key`` has at most ``max_rows`` rows, the rest, and a bucket count for the former.

    Buckets average ``2 * max_rows`` rows, or fewer if that would leave cores idle.
    """
    group_sizes = materialize(
        df.groupBy(F.col(key).alias("_group")).count(), "group-sizes"
    )
    # Small enough to broadcast: there is at most one hot key per max_rows rows.
    hot_keys = F.broadcast(
        group_sizes.filter(F.col("count") > max_rows).select("_group")
    )
    join_condition = F.col(key).eqNullSafe(F.col("_group"))
    regular_row_count = (
        group_sizes.filter(F.col("count") <= max_rows).agg(F.sum("count")).first()[0]
        or 0
    )
    buckets = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(regular_row_count / (2 * max_rows)),
    )
    return (
        df.join(hot_keys, join_condition, "left_anti"),
        df.join(hot_keys, join_condition, "left_semi"),
        buckets,
    )


def find_bucket_labels(spark: SparkSession, buckets: int) -> list[int]:
    """Return integers that hash to distinct buckets. Consecutive ones would leave about a third of them empty."""
    candidates = spark.range(32 * buckets).selectExpr("int(id) AS label")
    bucket_labels = candidates.groupBy(F.pmod(F.hash("label"), F.lit(buckets))).agg(
        F.min("label")
    )
    return sorted(label for _, label in bucket_labels.collect())


@contextmanager
def joining_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily let joins skip the shuffle when both sides are co-partitioned on just one of the join keys."""
    previous_value = spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF)
    spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, previous_value)
