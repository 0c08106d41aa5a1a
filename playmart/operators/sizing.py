"""Broadcast and repartition decisions based on estimated DataFrame size. None triggers a Spark job."""

from pyspark.sql import DataFrame, SparkSession

# Below this size, shuffle overhead outweighs the gain in parallelism.
_MIN_REPARTITION_BYTES = 512 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table on disk is its total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small for Spark to create that many splits.

    Spark splits files by compressed size, and JSON compresses tenfold or more, so an hour of payloads
    would be parsed by a few tasks while the other cores idle. Large inputs are returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    full_parallelism_bytes = num_cores * spark._jconf.filesOpenCostInBytes()
    if (
        df.isStreaming
        or not _MIN_REPARTITION_BYTES
        < estimate_size_bytes(df)
        < full_parallelism_bytes / 2
    ):
        return df
    return df.repartition(num_cores)
