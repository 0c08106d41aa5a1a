"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is
the data directory containing ``documents``, ``labels`` and ``benchmark``. Every stage except the last preserves
the columns of ``docs``, including extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe
from playmart.llm.corpus import read_corpus
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.near_dedup import drop_near_duplicates
from playmart.llm.quality_rules import drop_low_quality
from playmart.llm.suffix_dedup import drop_repeated_passages
from playmart.session import build_session, materialize, releasing_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or per-language thresholds, including null and empty texts."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (similarity 0.8). Texts with no words are kept."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte span that appears in an earlier document and recompute ``n_chars``.

    A document is dropped if all of its text is removed. Null and empty texts are kept with ``n_chars`` set to 0.
    """
    deduplicated = drop_repeated_passages(docs, threshold=50)
    return deduplicated.withColumn(
        "n_chars", F.expr("bigint(coalesce(length(text), 0))")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Null and empty texts produce no tokens.
    """
    return bpe.tokenize(docs, bpe.load_default_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("suffix_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the tokens as Parquet")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir).write.parquet(
        options.output
    )
