"""Exact substring deduplication across documents, using a depth-limited radix sort of all suffixes.

Suffixes are sorted on their first ``threshold`` bytes, most significant digit first, and those still tied at
that depth are exactly the duplicate windows. The first pass is a Spark shuffle that partitions the suffixes into
buckets of bounded size. The remaining passes run in NumPy, one bucket at a time (see ``suffix_sort``).
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import let, get_unique_column_name
from playmart.llm.arrays import run_offsets, iter_text_blocks
from playmart.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_on_row_key,
    select_keyed_texts,
    repartition_texts,
)
from playmart.llm.suffix_sort import SuffixRuns
from playmart.session import materialize, releasing_shuffles

_MAX_DOC_ID = 2**63 - 1
_BLOCK_BYTES = 4 * 2**20

# Hot anchors are estimated from a sample, like range partition bounds. The list only affects which
# bucket sorts a suffix, never whether it is sorted, and takes at most 4 MB.
_SAMPLES_PER_HOT_ANCHOR = 100
_MAX_HOT_ANCHORS = 2**20


def remove_repeats(
    docs: DataFrame,
    threshold: int = 50,
    *,
    waves: int = 2,
    bucket_bytes: int = 8 * 2**20,
    crowd_size: int = 10_000,
) -> DataFrame:
    """Remove every substring of at least ``threshold`` bytes that also occurs in a row with a smaller ``doc_id``.

    Texts are compared as UTF-8. Matches never cross document boundaries, may overlap and use the original input.
    Returns every row of ``docs (doc_id, text, ...)`` with these columns added or replaced:

    - ``removed_spans``: the maximal removed byte ranges ``(start, stop)``, zero-based and sorted.
    - ``kept_bytes``: the remaining bytes, concatenated.
    - ``kept_text``: the remaining text, without partial characters left at span boundaries.

    Null text is treated as empty, and a null id as the largest id. Rows with equal ids, including duplicate rows,
    are not matched against each other, nor is a text matched against itself. Empty input gives empty output.

    The other arguments only affect performance. Buckets are sorted in sequential ``waves``, with only one wave's
    shuffle on disk at a time. Each bucket holds the suffixes of about ``bucket_bytes`` of text and needs twelve
    times that in memory. Anchors shared by at least ``crowd_size`` documents are split across buckets to avoid skew.
    """
    if not 1 <= threshold < 2**16:
        raise ValueError("threshold must be from 1 to 65,535 bytes")
    original_id_col = get_unique_column_name(docs, "given_id")
    keyed_docs = docs.withColumns(
        {
            original_id_col: F.col("doc_id"),
            "doc_id": F.coalesce("doc_id", F.lit(_MAX_DOC_ID)),
        }
    )
    with releasing_shuffles(docs.sparkSession):
        spans = _find_duplicate_spans(
            keyed_docs, SuffixRuns(threshold), waves, bucket_bytes, crowd_size
        )
    return (
        join_on_row_key(keyed_docs, spans)
        .withColumns(
            {
                "doc_id": F.col(original_id_col),
                "removed_spans": F.coalesce("removed_spans", F.array()),
            }
        )
        .drop(original_id_col)
        .withColumn("kept_bytes", _remove_spans(whole_characters=False).cast("binary"))
        .withColumn("kept_text", _remove_spans(whole_characters=True))
    )


def drop_repeated_passages(docs: DataFrame, threshold: int = 50) -> DataFrame:
    """Replace ``text`` with the deduplicated text from ``remove_repeats``, returning only the input columns.

    Rows whose text is removed entirely are dropped. Null and empty texts pass through unchanged.
    """
    rows = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )
    is_unchanged = F.size("removed_spans") == 0
    text = F.explode(
        F.array(F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")))
    )
    return (
        remove_repeats(rows, threshold)
        .select("document", is_unchanged.alias("untouched"), text.alias("remaining"))
        .filter("untouched OR remaining != ''")
        .select(
            F.col("document").withField("text", F.col("remaining")).alias("document")
        )
        .select("document.*")
    )


def _find_duplicate_spans(
    docs: DataFrame, sorter: SuffixRuns, waves: int, bucket_bytes: int, crowd_size: int
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(sc.defaultParallelism, -(-text_bytes // (waves * bucket_bytes)))
    hot_anchors = sc.broadcast(
        _find_hot_anchors(select_keyed_texts(docs), sorter, crowd_size)
    )

    def sort_wave(wave: int) -> DataFrame:
        partition_fn = partial(
            _partition_runs,
            sorter=sorter,
            crowded=hot_anchors,
            wave=wave,
            waves=waves,
            buckets=buckets,
        )
        spans = (
            repartition_texts(docs)
            .mapInArrow(partition_fn, "bucket INT, runs BINARY")
            .repartitionById(buckets, "bucket")
            .mapInArrow(
                partial(_sort_bucket, sorter=sorter),
                f"{ROW_KEY_SCHEMA}, start INT, stop INT",
            )
        )
        return materialize(spans, "repeated-windows")

    return materialize(
        _merge_spans(reduce(DataFrame.union, map(sort_wave, range(waves)))),
        "removed-spans",
    )


def _find_hot_anchors(
    texts: DataFrame, sorter: SuffixRuns, crowd_size: int
) -> np.ndarray:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            runs = sorter.cut(block)
            doc_anchors = pa.table(
                {name: runs[name].astype(np.int64) for name in [*ROW_KEY, "anchor"]}
            )
            distinct = doc_anchors.group_by(
                doc_anchors.column_names, use_threads=False
            ).aggregate([])
            yield from distinct.select(["anchor"]).to_batches()

    fraction = min(_SAMPLES_PER_HOT_ANCHOR / crowd_size, 1.0)
    counts = (
        texts.sample(fraction, seed=0)
        .mapInArrow(extract_anchors, "anchor BIGINT")
        .groupBy("anchor")
        .count()
    )
    hot_anchors = counts.filter(F.col("count") >= fraction * crowd_size)
    top_anchors = hot_anchors.orderBy(F.desc("count"), "anchor").limit(_MAX_HOT_ANCHORS)
    return top_anchors.toArrow()["anchor"].to_numpy().astype(np.uint32)


def _partition_runs(
    batches: Iterator[pa.RecordBatch],
    sorter: SuffixRuns,
    crowded: Broadcast,
    wave: int,
    waves: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Partition runs by anchor, emitting one compressed payload per text block and bucket."""
    compressor = zstandard.ZstdCompressor(level=1)
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        runs = sorter.combine(sorter.cut(block, wave, waves), crowded.value)
        bucket_ids = (runs["anchor"].astype(np.int64) * buckets) >> 32
        order = np.argsort(bucket_ids, kind="stable")
        runs, bucket_ids = runs.take(order), bucket_ids[order]
        bounds = run_offsets(bucket_ids)
        payloads = [
            compressor.compress(runs[start:stop].view(np.uint8))
            for start, stop in pairwise(bounds)
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bounds[:-1]].astype(np.int32),
                "runs": pa.array(payloads, pa.binary()),
            }
        )


def _sort_bucket(
    batches: Iterator[pa.RecordBatch], sorter: SuffixRuns
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    buffer = bytearray()
    for batch in batches:
        for payload in batch["runs"]:
            buffer += decompressor.decompress(payload.as_buffer())
    yield pa.record_batch(sorter.spans(np.frombuffer(buffer, sorter.dtype)))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each row key.

    Starts and stops are sorted independently. A new span begins wherever a start exceeds the previous stop.
    """
    return (
        spans.groupBy(ROW_KEY)
        .agg(F.expr("collect_set(shiftleft(bigint(start), 32) + stop) AS spans"))
        .selectExpr(
            *ROW_KEY,
            "sort_array(transform(spans, span -> int(shiftright(span, 32)))) AS starts",
            "sort_array(transform(spans, span -> int(span & 4294967295))) AS stops",
        )
        .selectExpr(
            *ROW_KEY,
            """zip_with(
                filter(starts, (start, i) -> i = 0 OR start > stops[i - 1]),
                filter(stops, (stop, i) -> i = size(stops) - 1 OR starts[i + 1] > stop),
                (start, stop) -> named_struct('start', start, 'stop', stop)
            ) AS removed_spans""",
        )
    )


def _remove_spans(whole_characters: bool) -> Column:
    spans = F.col("removed_spans")

    def get_remaining_segments(data: Column) -> Column:
        def align_boundary(position: Column, direction: int) -> Column:
            if not whole_characters:
                return position
            candidates = F.sequence(position, position + 3 * direction)
            return F.filter(
                candidates,
                lambda offset: ~F.substring(data, offset + 1, 1).between(
                    b"\x80", b"\xbf"
                ),
            )[0]

        def extract_segment(start: Column, stop: Column) -> Column:
            start = align_boundary(start, 1)
            stop = align_boundary(stop, -1)
            return F.substring(
                data, start + 1, F.greatest(stop - start, F.lit(0))
            ).cast("string")

        return F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], F.length(data)),
            extract_segment,
        )

    return F.array_join(
        let(F.coalesce("text", F.lit("")).cast("binary"), get_remaining_segments), ""
    )
