"""Path utilities for Hadoop-compatible file systems."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str) -> JavaObject:
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as Spark would resolve it for a read or write."""
    return file_system(spark, path).makeQualified(hadoop_path(spark, path)).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    return file_system(spark, path).isFile(hadoop_path(spark, path))


def list_subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``."""
    entries = file_system(spark, path).listStatus(hadoop_path(spark, path))
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]
