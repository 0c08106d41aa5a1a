"""Write pages to WARC archives and read them back, reassembling segmented records.

File I/O uses Spark's built-in sources and sinks, so any Hadoop-compatible file system works and task retries leave
no partial archives. On read, only segmented records are shuffled.
"""

import hashlib
import re
import time
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.functions import named, get_unique_column_name
from playmart.llm import warc_format
from playmart.llm.arrays import iter_text_blocks
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.operators.sizing import repartition_if_small
from playmart.session import materialize, releasing_shuffles
from playmart.sources.paths import file_system, hadoop_path

OK = "ok"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_SEGMENT_BYTES = 8 * 2**20
_RECORDS_PER_BATCH = 256

# Map each output column to the WARC header field it is read from.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(_TEXT_FIELDS, pa.string()),
        **dict.fromkeys(_NUMBER_FIELDS, pa.int64()),
        "block": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int | None = 4 * 2**10,
    file_bytes: int = 64 * 2**20,
) -> None:
    """Write a record for each row of ``pages (page_id, url, html)`` to ``*.warc.gz`` in the new directory ``path``.

    The payload is the UTF-8 HTML, in HTTP chunks of ``chunk_bytes`` unless that is ``None``. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a ``response`` and
    the rest as ``revisit`` records. A response larger than ``segment_bytes`` overflows into ``continuation`` records.
    Each record is a gzip member, and a file holds at most ``file_bytes`` of blocks, so segments may span files.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control characters in URLs
    are percent-encoded. Null ids sort last. Rows that tie for the smallest id are all stored as responses, and
    duplicate rows produce identical records. Other columns are ignored. Empty input produces no records.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be from 1 to {_MAX_SEGMENT_BYTES}")
    spark = pages.sparkSession
    hashed_pages = repartition_if_small(
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "coalesce(url, 'about:blank') AS url",
            "coalesce(html, '') AS text",
        )
    ).withColumn("digest", F.sha2("text", 256))
    originals = (
        hashed_pages.where(F.octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            *named(
                copies="count(*)",
                first="min(if(page_id IS NULL, NULL, struct(page_id, url)))",
            )
        )
        .where("copies > 1 AND first IS NOT NULL")
        .selectExpr(
            "digest", "first.page_id AS original_id", "first.url AS original_url"
        )
    )
    warc_date = time.strftime(
        "%Y-%m-%dT%H:%M:%SZ", (captured_at or datetime.now(UTC)).utctimetuple()
    )
    serialise = partial(
        _serialise,
        stamp=warc_date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    with releasing_shuffles(spark):
        originals = materialize(originals, "original-payloads")
        gzip_members = (
            lookup_join(
                hashed_pages,
                originals,
                ["digest"],
                "left",
                spread_by=["page_id", "url"],
            )
            .withColumn(
                "revisit",
                F.expr("original_id IS NOT NULL AND NOT page_id <=> original_id"),
            )
            .withColumn("text", F.expr("if(revisit, '', text)"))
            .mapInArrow(serialise, "member BINARY")
        )
        # The text sink writes the bytes unchanged, and its line separator supplies each gzip member's final byte.
        writer = gzip_members.select(F.col("member").cast("string")).write
        writer.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1)).text(
            path, "none", lineSep="\0"
        )
    _rename_to_warc(spark, path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per logical record under ``path``, with segments reassembled and payloads decoded."""
    return decode_payloads(reassemble_segments(read_records(spark, path)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the physical records of plain or gzipped archives under ``path``, with their ``file`` and ``block``.

    A corrupt section of a file produces a row with a null block. Each task loads one compressed file at a time, so
    files must be smaller than 2 GB and fit in executor memory.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Concatenate each first segment with its continuations, which may be in other files, and add a ``status``.

    The status is ``ok`` on success. Otherwise the block is null and the status is one of:

    - ``damaged``: the record could not be parsed.
    - ``conflicting_segments``: two different segments have the same number. Exact duplicates count once.
    - ``missing_segment``: the numbers are not consecutive from 1 to a segment that declares the total length.
    - ``wrong_length``: the reassembled block does not match the declared length.
    - ``missing_origin``: continuations have no first segment. They are returned as one row with the origin id.

    Duplicate records are preserved. Input columns that do not come from ``read_records`` are dropped.
    """
    records = records.select(_RECORD_SCHEMA.names)
    segment_columns = ("origin_id", "segment_number", "total_length", "block")
    metadata_columns = [
        name for name in _RECORD_SCHEMA.names if name not in segment_columns
    ]
    origin = F.coalesce("origin_id", "record_id")
    is_segment = origin.isNotNull() & F.expr(
        "segment_number IS NOT NULL AND block IS NOT NULL"
    )
    unsegmented = records.where(~is_segment).selectExpr(
        *metadata_columns, "block", f"if(block IS NULL, 'damaged', '{OK}') AS status"
    )

    status_sql = f"""CASE
        WHEN firsts = 0 THEN 'missing_origin'
        WHEN size(array_distinct(segments.segment_number)) < size(segments) THEN 'conflicting_segments'
        WHEN segments.segment_number != sequence(1L, size(segments))
            OR element_at(segments, -1).total_length IS NULL THEN 'missing_segment'
        WHEN aggregate(segments, 0L, (total, segment) -> total + octet_length(segment.block))
            != element_at(segments, -1).total_length THEN 'wrong_length'
        ELSE '{OK}' END"""
    reassembled = (
        records.where(is_segment)
        .groupBy(origin.alias("origin"))
        .agg(
            *named(
                head=f"min(struct(origin_id IS NOT NULL AS continues, {', '.join(metadata_columns)}))",
                firsts="count_if(origin_id IS NULL)",
                segments="sort_array(collect_set(struct(segment_number, total_length, string(block) AS block)))",
            )
        )
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            *(
                "origin AS record_id" if name == "record_id" else f"head.{name}"
                for name in metadata_columns
            ),
            f"if(status = '{OK}', binary(array_join(segments.block, '')), NULL) AS block",
            "status",
            "explode(sequence(1L, greatest(firsts, 1L))) AS copy",
        )
    )
    return unsegmented.union(reassembled.drop("copy"))


def decode_payloads(records: DataFrame) -> DataFrame:
    """Replace the ``block`` of reassembled records with their ``payload`` and its SHA-256 ``payload_digest``.

    Headers and chunk framing are stripped from HTTP blocks; other blocks are used as is. Revisits have a null
    payload. The status becomes ``bad_framing`` if the framing is malformed, and ``wrong_digest`` if the record
    declares a hexadecimal SHA-256 digest that does not match the payload.
    """
    payload_block = F.when(F.expr("NOT record_type <=> 'revisit'"), F.col("block"))
    is_http = F.expr(
        "coalesce(startswith(lower(content_type), 'application/http'), false)"
    )
    status_sql = f"""CASE
        WHEN status != '{OK}' OR record_type <=> 'revisit' THEN status
        WHEN payload IS NULL THEN 'bad_framing'
        WHEN declared_digest RLIKE '(?i)^sha256:[0-9a-f]{{64}}$'
            AND NOT endswith(lower(declared_digest), payload_digest) THEN 'wrong_digest'
        ELSE status END"""
    return (
        records.withColumn(
            "payload", F.arrow_udf(_extract_payloads, "BINARY")(payload_block, is_http)
        )
        .withColumn("payload_digest", F.sha2("payload", 256))
        .withColumn("status", F.expr(status_sql))
        .drop("block")
    )


def resolve_revisits(
    captures: DataFrame,
    inherited_columns: Sequence[str] = ("payload", "payload_digest"),
) -> DataFrame:
    """Copy ``inherited_columns`` to each revisit from its original, and add the original's page id as ``refers_to``.

    A revisit whose original is missing or not ``ok`` gets the status ``missing_original``. ``captures`` is
    scanned several times, so materialize it first if it is read directly from archives.
    """
    join_key = get_unique_column_name(captures, "original_id")
    struct_name = get_unique_column_name(captures, "original")
    is_revisit = F.expr("record_type <=> 'revisit'")
    revisits = captures.where(is_revisit).withColumn(join_key, F.col("refers_to_id"))
    originals = (
        captures.where(~is_revisit & (F.col("status") == OK))
        .select(
            F.col("record_id").alias(join_key),
            F.struct("page_id", *inherited_columns).alias(struct_name),
        )
        .join(revisits.select(join_key).distinct(), join_key, "left_semi")
        .dropDuplicates([join_key])
    )
    original = F.col(struct_name)
    resolved = lookup_join(
        revisits,
        originals,
        [join_key],
        "left",
        spread_by=["record_id"],
        salts=SMALL_SALT_COUNT,
    ).withColumns(
        {
            **{column: original[column] for column in inherited_columns},
            "refers_to": original["page_id"],
            "status": F.when(original.isNull(), "missing_original").otherwise(
                F.col("status")
            ),
        }
    )
    non_revisits = captures.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(resolved.drop(join_key, struct_name))


def _serialise(
    batches: Iterator[pa.RecordBatch],
    stamp: str,
    segment_bytes: int,
    chunk_bytes: int | None,
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_blocks(batches):
        batch = batch.set_column(
            batch.schema.get_field_index("text"),
            "payload",
            batch["text"].cast(pa.binary()),
        )
        records = (
            record
            for page in batch.to_pylist()
            for record in _build_page_records(page, stamp, segment_bytes, chunk_bytes)
        )
        yield pa.record_batch(
            {"member": pa.array(map(_compress_record, records), pa.binary())}
        )


def _compress_record(record: bytes) -> bytes:
    """Gzip a record, omitting the trailing zero byte that the sink writes as its line separator.

    A gzip member ends with the most significant byte of the uncompressed length. If that byte is nonzero, an empty
    member is appended so that the omitted byte is always zero.
    """
    member = zlib.compress(record, level=1, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _build_page_records(
    page: dict, stamp: str, segment_bytes: int, chunk_bytes: int | None
) -> Iterator[bytes]:
    record_id = _record_id(stamp, page["page_id"], page["url"], page["digest"])
    capture_fields = {"WARC-Date": stamp, "WARC-Target-URI": _escape_url(page["url"])}
    fields = {
        "WARC-Type": "revisit" if page["revisit"] else "response",
        "WARC-Record-ID": record_id,
        **capture_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if page["revisit"]:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            stamp, page["original_id"], page["original_url"], page["digest"]
        )
        fields["WARC-Refers-To-Target-URI"] = _escape_url(page["original_url"])
        fields["WARC-Refers-To-Date"] = stamp
        yield warc_format.serialise_record(fields, b"")
        return

    block = warc_format.build_http_response(page["payload"], chunk_bytes)
    fields["Content-Type"] = "application/http;msgtype=response"
    fields["WARC-Segment-Number"] = 1 if len(block) > segment_bytes else None
    yield warc_format.serialise_record(fields, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **capture_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield warc_format.serialise_record(
            continuation_fields, block[start : start + segment_bytes]
        )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(ascii(key_parts).encode()).digest()[:16], version=5).urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _rename_to_warc(spark: SparkSession, path: str) -> None:
    fs = file_system(spark, path)
    files = fs.listStatusIterator(hadoop_path(spark, path))
    while files.hasNext():
        file = files.next().getPath()
        if (name := file.getName()).endswith(".txt"):
            fs.rename(
                file, hadoop_path(spark, f"{path}/{name.removesuffix('.txt')}.warc.gz")
            )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            records = warc_format.parse_records(content.as_py())
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                headers, blocks = zip(*chunk, strict=True)
                texts = (
                    [header.get(field) for header in headers]
                    for field in _TEXT_FIELDS.values()
                )
                numbers = (
                    [warc_format.parse_int64(header.get(field)) for header in headers]
                    for field in _NUMBER_FIELDS.values()
                )
                yield pa.record_batch(
                    [[file] * len(chunk), *texts, *numbers, list(blocks)],
                    schema=_RECORD_SCHEMA,
                )


def _extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
    def extract_payload(block: bytes | None, is_http_block: bool) -> bytes | None:
        try:
            return (
                warc_format.extract_http_payload(block)
                if is_http_block and block is not None
                else block
            )
        except warc_format.FramingError:
            return None

    return pa.array(
        map(extract_payload, (block.as_py() for block in blocks), is_http.to_pylist()),
        pa.binary(),
    )
