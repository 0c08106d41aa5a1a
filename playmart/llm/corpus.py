"""Corpus table schemas, and helpers for joining operator results back to their source rows.

Operators do not assume that ``doc_id`` is unique or non-null. Rows are keyed by id and text hash, so duplicate
rows get the same results and rows that share only an id are processed independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import get_unique_column_name
from playmart.operators.sizing import repartition_if_small
from playmart.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

ROW_KEY = ["doc_id", "text_hash"]
ROW_KEY_SCHEMA = "doc_id BIGINT, text_hash BIGINT"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "coalesce(text, '') AS text",
    )


def repartition_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_keyed_texts`` and repartition small tables so that expensive per-row work runs in parallel."""
    return repartition_if_small(select_keyed_texts(docs))


def join_on_row_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results``, which must have at most one row per ``ROW_KEY``.

    Unmatched rows get nulls. Added columns replace any columns of ``docs`` with the same name.
    """
    hash_col = get_unique_column_name(docs, "text_hash")
    result_col = get_unique_column_name(docs, "found")
    result = F.col(result_col)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.col(hash_col) == result["text_hash"]
    )
    return (
        docs.withColumn(hash_col, F.xxhash64("text"))
        .join(results.select(F.struct("*").alias(result_col)), join_condition, "left")
        .withColumns(
            {name: result[name] for name in results.columns if name not in ROW_KEY}
        )
        .drop(hash_col, result_col)
    )


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, good)`` per labelled id, dropping nulls, conflicting labels and values other than 0 or 1."""
    return (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter("lowest = highest")
        .selectExpr("doc_id", "lowest = 1 AS good")
    )
