import pytest

import corpus_pipeline
from playmart.llm import bpe
from playmart.llm.corpus import SCHEMAS
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)


def documents(id_text_pairs):
    return [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in id_text_pairs
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    base_text = prose(1, 200)
    passage = prose(2, 60)
    question = prose(3, 20)
    unique_text = prose(4, 80)
    texts = {
        1: f"{base_text}\n{passage}",
        2: "too short",
        3: f"{base_text} edited\n{passage}",
        4: f"{unique_text}.\n{passage}",
        5: f"{prose(5, 60)} {question}",
        6: prose(6, 70),
        7: None,
    }
    data_dir = write_corpus(
        tmp_path, documents=documents(texts.items()) * 2, benchmark=[(1, question)]
    )
    pieces = bpe.load_default_vocabulary().pieces
    actual = [
        (
            row.doc_id,
            b"".join(pieces[token] for token in row.token_ids).decode(),
            row.n_chars,
            row.round_trip,
        )
        for row in corpus_pipeline.run(spark, data_dir).collect()
    ]
    assert sorted(actual) == [
        (i, text, len(text), True)
        for i, text in [(1, texts[1]), (4, f"{unique_text}."), (6, texts[6])]
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, as_if_large, tmp_path, name, stage
):
    rows = [
        *documents(
            [(1, prose(1, 5000)), (1, prose(2, 60)), (None, prose(3, 60)), (2, "")]
        ),
        (None,) * 5,
    ]
    docs = with_conflicting_columns(table(spark, SCHEMAS["documents"], rows))
    result = stage(spark, docs, write_corpus(tmp_path))
    assert name == "bpe" or result.dtypes == docs.dtypes
    assert result.select(CONFLICTING_COLUMNS).collect() == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ] * (3 if name == "quality_rules" else 5)
