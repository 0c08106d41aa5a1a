import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.suffix_dedup import drop_repeated_passages, remove_repeats
from playmart.llm.suffix_sort import SuffixRuns, find_tied_suffixes
from tests.llm.support import (
    TEXTS_SCHEMA,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)

MAX_INT64 = 2**63 - 1


def removed_by_brute_force(docs, window_size):
    """Return a mask per ``(doc_id, bytes)`` marking windows that also occur in a document with a smaller ID."""
    min_doc_ids = defaultdict(lambda: MAX_INT64)
    for doc_id, data in docs:
        for i in range(len(data) - window_size + 1):
            min_doc_ids[data[i : i + window_size]] = min(
                doc_id, min_doc_ids[data[i : i + window_size]]
            )
    masks = [np.zeros(len(data), bool) for _, data in docs]
    for (doc_id, data), mask in zip(docs, masks):
        for i in range(len(data) - window_size + 1):
            if min_doc_ids[data[i : i + window_size]] < doc_id:
                mask[i : i + window_size] = True
    return masks


def expected_rows(rows, window_size):
    docs = [
        (MAX_INT64 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    for (doc_id, _), (_, data), mask in zip(
        rows, docs, removed_by_brute_force(docs, window_size)
    ):
        runs = [
            (removed, list(run))
            for removed, run in groupby(range(len(data)), mask.__getitem__)
        ]
        segments = [data[run[0] : run[-1] + 1] for removed, run in runs if not removed]
        spans = [(run[0], run[-1] + 1) for removed, run in runs if removed]
        yield doc_id, spans, b"".join(segments), "".join(
            segment.decode(errors="ignore") for segment in segments
        )


def make_record_batch(docs):
    ids, texts = zip(*docs)
    return pa.record_batch(
        {
            "doc_id": ids,
            "text_hash": range(len(docs)),
            "text": pa.array(texts, pa.binary()),
        }
    )


def test_tied_suffixes_are_sorted_and_grouped_by_window():
    data = bytes(random.Random(1).choices(b"a\x00\xff", k=3000))
    starts = np.arange(len(data) - 9)
    tied_starts, groups = find_tied_suffixes(
        np.frombuffer(data + bytes(7), np.uint8), starts, np.zeros_like(starts), 9
    )
    windows = [data[i : i + 9] for i in tied_starts]
    counts = Counter(data[i : i + 9] for i in starts)
    assert windows == sorted(
        window for window in counts.elements() if counts[window] > 1
    )
    assert len(set(zip(windows, groups))) == len(set(windows)) == len(set(groups))


@settings(deadline=None, database=None, max_examples=150)
@given(
    docs=st.lists(
        st.tuples(st.integers(-2, 4), st.text("ab\x00", max_size=60).map(str.encode)),
        min_size=1,
    ),
    depth=st.integers(1, 24),
    crowded=st.booleans(),
)
def test_combining_batches_then_sorting_matches_brute_force(docs, depth, crowded):
    sorter = SuffixRuns(depth)
    batch = make_record_batch(docs)
    hot_anchors = sorter.cut(batch)["anchor"][:: 2 if crowded else 10**6]
    halves = [
        half for half in (batch[: len(docs) // 2], batch[len(docs) // 2 :]) if len(half)
    ]
    spans = sorter.spans(
        np.concatenate(
            [sorter.combine(sorter.cut(half), hot_anchors) for half in halves]
        )
    )
    masks = [np.zeros(len(data), bool) for _, data in docs]
    for doc_index, start, stop in zip(
        spans["text_hash"], spans["start"], spans["stop"]
    ):
        masks[doc_index][start:stop] = True
    assert all(map(np.array_equal, masks, removed_by_brute_force(docs, depth)))


def test_passage_shared_by_all_documents_does_not_skew_anchors():
    sorter = SuffixRuns(50)
    docs = [
        (i, f"{prose(i, 12)} {prose(-1, 30)} {prose(i + 0.5, 12)}".encode())
        for i in range(500)
    ]
    runs = sorter.cut(make_record_batch(docs))
    anchors, counts = np.unique(runs["anchor"], return_counts=True)
    assert counts.max() >= 500
    combined_runs = sorter.combine(runs, anchors[counts > 50])
    assert np.unique(combined_runs["anchor"], return_counts=True)[1].max() <= 100


@pytest.mark.parametrize(
    "tuning", [{}, {"waves": 3, "crowd_size": 2, "bucket_bytes": 10_000}]
)
def test_edge_case_rows_match_brute_force(spark, as_if_large, tuning):
    shared, long_text = prose(1, 40), prose(2, 30_000)
    rows = [
        (5, f"{prose(3, 9)} {shared} {prose(4, 9)}"),
        (7, f"{shared}|{prose(5, 9)}|{shared}"),
        (7, f"{shared}|{prose(5, 9)}|{shared}"),
        (7, prose(6, 50)),
        (-3, shared[100:]),
        (None, prose(6, 20)),
        (None, prose(7, 20)),
        (None, prose(7, 20)),
        (8, None),
        (9, ""),
        (10, "x" * 49),
        (11, "x" * 50),
        (12, "x" * 5000),
        (13, "é" + "y" * 60 + "é"),
        (14, "©" + "y" * 60 + "è"),
        (15, prose(8, 20) * 3),
        (16, long_text),
        (17, f"{long_text[:90_000]}!{long_text[90_000:]}"),
    ]
    result = remove_repeats(
        with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows)).repartition(3),
        **tuning,
    ).collect()
    actual = [
        (r.doc_id, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes), r.kept_text)
        for r in result
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected_rows(rows, 50))
    assert {(r.text_hash, r.given_id, r.found) for r in result} == {("mine",) * 3}


def test_drop_repeated_passages_preserves_columns_and_drops_only_emptied_rows(spark):
    shared = prose(1, 30)
    rows = [(1, shared), (2, shared), (3, f"<{shared}>"), (4, None), (5, "")]
    docs = with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows))
    result = drop_repeated_passages(docs)
    assert result.columns == docs.columns
    assert sorted(result.select("doc_id", "text", "removed_spans").collect()) == [
        (1, shared, "mine"),
        (3, "<>", "mine"),
        (4, None, "mine"),
        (5, "", "mine"),
    ]
