"""Batch and streaming readers for the five input tables."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playmart import schemas
from playmart.functions.times import to_utc_sql
from playmart.sources.paths import is_file

INPUT_SCHEMAS = {
    "plays": schemas.PLAYS_SCHEMA,
    "snapshots": schemas.SNAPSHOTS_SCHEMA,
    "poll_responses": schemas.POLL_RESPONSES_SCHEMA,
    "artists": schemas.ARTISTS_SCHEMA,
    "artist_lookups": schemas.ARTIST_LOOKUPS_SCHEMA,
}

# Each raw file holds one unmodified payload from the service. The row id is a hash of the file path and the
# timestamp is the file's modification time. Listener ids come from listener_id=<id> partition directories.
RAW = "raw"
FILE_FORMATS = ("parquet", "orc", "json", RAW)

# The id column, timestamp column and partition columns of each table that supports the raw format.
_RAW_COLUMNS = {
    "poll_responses": ("response_id", "collected_at", ["listener_id"]),
    "artist_lookups": ("lookup_id", "fetched_at", []),
}


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_files(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path``, in one of the ``FILE_FORMATS``, using the declared schema of ``table``."""
    return _load(spark.read, path, table, file_format)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which can be a single file or a directory."""
    return read_files(spark, table_path(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir`` and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream the files arriving at ``path``, with a soft limit of ``batch_bytes`` per micro-batch."""
    if is_file(spark, path):
        # The streaming file source rejects a single-file path but accepts a glob matching only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    # Raise maxFileAge: by default, files more than a week older than the latest one seen are ignored.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return _load(reader, path, table, file_format)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream."""
    return stream_files(spark, table_path(data_dir, table), table)


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, table: str, file_format: str
) -> DataFrame:
    if file_format != RAW:
        return reader.load(path, file_format, INPUT_SCHEMAS[table])
    id_column, timestamp_column, partition_columns = _RAW_COLUMNS[table]
    schema = ", ".join(
        ["payload STRING", *(f"{column} BIGINT" for column in partition_columns)]
    )
    return reader.load(path, "text", schema, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias(id_column),
        *partition_columns,
        F.expr(to_utc_sql("_metadata.file_modification_time")).alias(timestamp_column),
        "payload",
    )
