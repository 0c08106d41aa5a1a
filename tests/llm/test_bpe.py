import hashlib
import os
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm import bpe, queries
from playmart.llm.word_split import SPLIT_PATTERN, split_words
from tests import support
from tests.llm.support import (
    TEXTS_SCHEMA,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    "Hello, world! It's 2024; they'll've  gone\n\n\n  away \t ",
    "<|endoftext|> is ordinary text",
    "naïve café 東京タワー 🙂👩‍👩‍👧 \x00\x1c\x1f\x85\xa0\u2003\ufeff\U0001e4d0 ½ ٣",
    "aaaaaaa ======= ....... 0000000 hahahahaha",
    "a" * 100_001 + " " * 3000 + "-" * 999,
    "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=100_000)),
    "".join(chr(random.Random(seed).randrange(0x800)) for seed in range(3000)),
    prose(1, 300) * 100,
]


def build_reference_tokenizer(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize(
    ("file", "frequent_words", "short"),
    [
        ("byte_bpe_50k", 0, False),
        ("byte_bpe_50k", 100, True),
        ("byte_bpe_multi_50k", 10**5, False),
    ],
)
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, file, frequent_words, short
):
    vocabulary = bpe.read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{file}.tiktoken")
    rows = [*enumerate(EDGE_CASE_TEXTS), (2, EDGE_CASE_TEXTS[2]), (None, "no id")]
    docs = with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows)).withColumn(
        "token_ids", F.lit("mine")
    )
    encoded = bpe.encode(
        docs,
        vocabulary,
        frequent_words=frequent_words,
        sample_fraction=1,
        short_plans=short,
    )
    decoded = bpe.decode(encoded, vocabulary, short_plans=short)
    actual = decoded.select("doc_id", "token_ids", "decoded", "split").collect()
    # Spark truncates long column lists in plan strings by default, which would hide the columns under test.
    with support.settings(spark, {"spark.sql.debug.maxToStringFields": 99}):
        plan = support.get_physical_plan(decoded)
    assert (len(plan) < 100_000) == short and "AS constant" not in plan
    encode = build_reference_tokenizer(vocabulary).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_corpus_digests_match_tiktoken(spark, data_root):
    encode = build_reference_tokenizer(bpe.load_default_vocabulary()).encode_ordinary

    def compute_digests(doc):
        ids = encode(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        text_bytes = doc["text"].encode()
        return (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text_bytes).hexdigest(),
        )

    docs = pq.read_table(f"{data_root}/sf0.001/documents.parquet").to_pylist()
    actual = queries.bpe_round_trip(spark, f"{data_root}/sf0.001").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(map(compute_digests, docs))


def test_decode_preserves_partial_characters_and_rejects_unknown_ids(spark):
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    assert (
        bpe.decode(spark.sql("SELECT array(195, 65) AS token_ids"), vocabulary)
        .first()
        .decoded
        == b"\xc3A"
    )
    with pytest.raises(Exception, match="outside the vocabulary"):
        bpe.decode(spark.sql("SELECT array(256) AS token_ids"), vocabulary).first()


def test_vocabulary_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="no merge"):
        bpe.Vocabulary({**{bytes([byte]): byte for byte in range(256)}, b"abc": 256})
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.text() | st.text("'''   \n\u2003\xa0strevmld1é٣.🙂"), min_size=1
    ),
    pattern=st.sampled_from([SPLIT_PATTERN] * 9 + [r"(\w)+|\W"]),
)
def test_split_words_returns_exactly_the_regex_matches(texts, pattern):
    words, offsets = split_words(pa.array(texts, pa.string()), pattern)
    expected = [
        [match[0].encode() for match in regex.finditer(pattern, text or "")]
        for text in texts
    ]
    assert [
        words[start:stop].to_pylist() for start, stop in pairwise(offsets)
    ] == expected
