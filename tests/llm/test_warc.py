import gzip
import hashlib

import pytest

from playmart.llm import warc
from playmart.llm.corpus import SCHEMAS
from playmart.llm.warc_format import (
    FramingError,
    extract_http_payload,
    parse_records,
    serialise_record,
)
from tests.llm.support import to_sorted_tuples, prose, table, with_conflicting_columns

CHUNKED_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: gzip,\r\n Chunked\r\n\r\n"
)


def first(name, block):
    return serialise_record(
        {"WARC-Type": "resource", "WARC-Record-ID": name, "WARC-Segment-Number": 1},
        block,
    )


def continuation(name, number, block, total_length=None):
    headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{name}-{number}",
        "WARC-Segment-Origin-ID": name,
    }
    return serialise_record(
        {
            **headers,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total_length,
        },
        block,
    )


def test_chunked_decoding_handles_extensions_trailers_and_embedded_delimiters():
    body = b"5;x=y\r\n0\r\n\r\n\r\nA\r\n0123456789\r\n0\r\nExpires: 0\r\n\r\n"
    assert (
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body) == b"0\r\n\r\n0123456789"
    )


# Deliberately malformed synthetic message bodies.
@pytest.mark.parametrize(
    "body",
    [
        b"",
        b"5\r\nabc",
        b"2\r\nabc\r\n0\r\n\r\n",
        b"3\r\nabc\r\n",
        b"-1\r\n",
        b"xyz\r\n",
    ],
)
def test_malformed_chunks_raise_framing_error(body):
    with pytest.raises(FramingError):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_parsing_resumes_after_corrupt_records():
    valid_record = serialise_record({"WARC-Type": "resource"}, b"WARC/1.1\r\n\r\n")
    blocks = [
        block
        for _, block in parse_records(
            valid_record + b"made-up\r\nrubbish\r\n" + valid_record + valid_record[:-9]
        )
    ]
    assert blocks == [b"WARC/1.1\r\n\r\n", None, b"WARC/1.1\r\n\r\n", None]
    assert [
        block
        for _, block in parse_records(
            gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
        )
    ] == blocks[:2]


def test_reassembles_segments_across_files_and_reports_error_statuses(spark, tmp_path):
    response_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    records = [
        *(
            continuation("whole", n, bytes([0xF0 + n]), 12 if n == 12 else None)
            for n in range(12, 1, -1)
        ),
        *[continuation("whole", 3, b"\xf3"), first("whole", b"\xf1")],
        *[first("gap", b"a"), continuation("gap", 3, b"c", 2)],
        *[first("unfinished", b"a"), continuation("unfinished", 2, b"b")],
        *[first("short", b"a"), continuation("short", 2, b"b", 3)],
        *[
            first("torn", b"a"),
            continuation("torn", 2, b"b", 2),
            continuation("torn", 2, b"c", 2),
        ],
        continuation("orphan", 2, b"b", 2),
        serialise_record(
            {**response_headers, "WARC-Record-ID": "cut"},
            CHUNKED_RESPONSE_HEADERS + b"5\r\nabc",
        ),
        serialise_record(
            {"WARC-Record-ID": "altered", "WARC-Payload-Digest": "sha256:" + "0" * 64},
            b"a",
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + b"made-up rubbish")
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    actual = (
        warc.read_archives(spark, str(tmp_path))
        .select("record_id", "status", "payload")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [
            ("whole", "ok", bytes(range(0xF1, 0xFD))),
            ("gap", "missing_segment", None),
            ("unfinished", "missing_segment", None),
            ("short", "wrong_length", None),
            ("torn", "conflicting_segments", None),
            ("orphan", "missing_origin", None),
            ("cut", "bad_framing", None),
            ("altered", "wrong_digest", b"a"),
            (None, "damaged", None),
        ]
    )


@pytest.mark.parametrize("chunk_bytes", [7, None])
def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path, chunk_bytes):
    page = "é" * 50
    small_page = "é" * 49 + "a"
    large_page = prose(1, 20_000) + "\r\n\r\nWARC/1.1\r\n\x00"
    rows = [
        (5, "http://a/", page),
        (2, "http://b/\r\nWARC-Type: x", page),
        (None, None, page),
        (5, "http://a/", page),
    ]
    rows += [
        (6, "u", small_page),
        (7, "u", small_page),
        (8, None, None),
        (9, "", ""),
        (-1, "u", large_page),
        (-1, "u", large_page),
    ]
    path = tmp_path / "archives"
    pages = with_conflicting_columns(table(spark, SCHEMAS["pages"], rows))
    warc.write_archives(
        pages, str(path), segment_bytes=201, chunk_bytes=chunk_bytes, file_bytes=50_000
    )

    files = list(path.glob("*.warc.gz"))
    assert len(files) > 4 and all(
        gzip.decompress(file.read_bytes())[:8] in (b"WARC/1.1", b"") for file in files
    )
    actual = warc.resolve_revisits(warc.read_archives(spark, str(path))).collect()
    assert all(
        r.status == "ok" and r.payload_digest == hashlib.sha256(r.payload).hexdigest()
        for r in actual
    )
    assert to_sorted_tuples(
        (r.page_id, r.payload.decode(), r.record_type, r.refers_to) for r in actual
    ) == to_sorted_tuples(
        (
            page_id,
            html or "",
            *(("revisit", 2) if page_id in (5, None) else ("response", None)),
        )
        for page_id, _, html in rows
    )
    assert {r.url for r in actual if r.page_id in (2, 8)} == {
        "http://b/%0D%0AWARC-Type:%20x",
        "about:blank",
    }


def test_unresolved_revisit_reports_missing_original(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        serialise_record({"WARC-Type": "revisit", "WARC-Refers-To": "gone"}, b"")
    )
    actual = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    assert actual.select("status", "payload").collect() == [("missing_original", None)]
