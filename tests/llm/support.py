"""Helpers that build synthetic text and small tables for the corpus operator tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from playmart.llm.corpus import SCHEMAS

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "text_hash",
    "found",
    "given_id",
    "document",
    "copies",
    "place",
    "count",
    "rank",
    "group",
    "node",
    "split",
    "stratum",
    "stratum_key",
    "statistics",
    "n_words",
    "kept",
    "removed_spans",
    "leaked",
    "contaminated",
    "licence",
    "features",
    "score",
    "host",
    "rule",
    "terms",
    "digest",
    "part",
    "perspective",
    "_salt",
]

_ARROW_TYPES = {"BIGINT": pa.int64(), "STRING": pa.string()}


def prose(seed, num_words):
    """Generate random lowercase words. Texts with different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(4, 7)))
        for _ in range(num_words)
    )


def arrow_table(schema, rows):
    fields = [field.split() for field in schema.split(",")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[sql_type])
            for (name, sql_type), values in zip(fields, columns)
        }
    )


def table(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def write_corpus(folder, **rows_by_table):
    """Write the corpus tables and return their folder. Tables with no rows provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
