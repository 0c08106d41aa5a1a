"""Queries that run the corpus operators on full tables in a data directory. Large outputs are returned as digests."""

from pyspark.sql import DataFrame, SparkSession

from playmart.llm import bpe, quality_classifier, quality_rules, warc
from playmart.llm.chat import render_perspectives
from playmart.llm.corpus import read_corpus
from playmart.llm.decontamination import find_contamination
from playmart.llm.licences import scan_licences
from playmart.llm.near_dedup import find_near_duplicate_groups
from playmart.llm.suffix_dedup import remove_repeats
from playmart.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from playmart.session import materialize, new_scratch_path

URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)

_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return their record metadata, payload size and digest."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    captures = warc.read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_id",
        "status",
    )
    resolved = warc.resolve_revisits(
        materialize(captures, "captures"), ["payload_bytes", "payload_digest"]
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing substrings of 50+ bytes that occur in an earlier document."""
    return remove_repeats(
        read_corpus(spark, data_dir, "documents"), threshold=50
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "matched_tokens", "reparameterised"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or terms."""
    classified = classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "terms.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good. A third of the ids are held out from training."""
    features = quality_classifier.extract_features(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    features = materialize(features.drop("text"), "features")
    model = quality_classifier.fit(
        features, read_corpus(spark, data_dir, "labels").filter(f"NOT {_HELD_OUT}")
    )
    return quality_classifier.score(features, model).selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and its language's thresholds."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang")
    stats = materialize(
        quality_rules.compute_text_statistics(docs).drop("text"), "text-statistics"
    )
    thresholds = quality_rules.calibrate_thresholds(
        stats, read_corpus(spark, data_dir, "labels")
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.apply_quality_rules(stats, thresholds).select(
        "doc_id", *stat_cols, "base_failed", "kept", "broken_rules"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 over five-word shingles."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), similarity=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document and report the Dice score of the best match."""
    return scan_licences(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "licence", "dice", "licences"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant's loss mask."""
    return render_perspectives(read_corpus(spark, data_dir, "conversations"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the 50k byte-level vocabulary and decode it again."""
    vocabulary = bpe.load_default_vocabulary(tokenizer_dir)
    encoded = bpe.encode(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return bpe.decode(bpe.pack_ids(encoded, vocabulary), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
