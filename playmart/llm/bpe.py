"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

All merges are applied by ``encode_word``, a fold over the bytes of one word that looks up pairs in a literal rank
map. It runs once for each frequent word in the corpus, and once per document for each distinct rare word.
Python only splits texts into words and looks up the precomputed ids of the frequent ones. No texts or tokens are
shuffled.

During the fold, a token is represented as a *symbol*: the four UTF-8 bytes of the code point ``0x10000 + rank``.
Symbols sort in rank order, and ``replace`` merges all occurrences of a pair from left to right in one pass.
"""

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions import let, get_unique_column_name
from playmart.llm.arrays import lengths_to_offsets, to_list_array, iter_text_blocks
from playmart.llm.word_split import SPLIT_PATTERN, split_long_words, split_words
from playmart.operators.sizing import repartition_if_small

_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4

# Spark map lookups are linear scans, so the rank map is hash-bucketed into many small maps.
_PAIRS_PER_MAP = 4

# Limits each broadcast word, including its token ids, to 168 bytes.
_MAX_FREQUENT_WORD_BYTES = 32

# A pre-tokenized text: runs of precomputed ids (known), separated by indices (between) into its distinct rare
# words (others).
_SPLIT_TEXT_SCHEMA = "known ARRAY<ARRAY<INT>>, between ARRAY<INT>, others ARRAY<BINARY>"


class Vocabulary:
    """A BPE vocabulary: byte strings with their ranks, which are also the token ids, and a pre-tokenization pattern.

    Ranks must be contiguous from 0 and cover all single bytes. Each longer token must be a merge of two
    lower-ranked tokens, as in any vocabulary produced by BPE training. Raises ``ValueError`` otherwise.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([b]) not in ranks for b in range(256)
        ):
            raise ValueError(
                "ranks must count from 0 without gaps and include all 256 bytes"
            )
        self.pattern = pattern
        self.ranks = dict(ranks)
        self.pieces = sorted(ranks, key=ranks.get)
        self.merges = {
            self._halves(piece): rank for piece, rank in ranks.items() if len(piece) > 1
        }

    def joinable_bytes(self) -> np.ndarray:
        """Return a mask where ``[a, b]`` is true if a merge joins a token ending in a to one starting with b."""
        joinable = np.zeros((256, 256), bool)
        for left, right in self.merges:
            joinable[self.pieces[left][-1], self.pieces[right][0]] = True
        return joinable

    def _halves(self, piece: bytes) -> tuple[int, int]:
        """Return the ids of the two tokens that remain after applying all lower-ranked merges to ``piece``."""
        piece_rank = self.ranks[piece]
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, piece_rank)
                for left, right in pairwise(parts)
            ]
            if min(ranks) >= piece_rank:
                raise ValueError(f"{piece!r} is no merge of two earlier tokens")
            i = ranks.index(min(ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]


@cache
def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a vocabulary from a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``byte_bpe_50k.tiktoken`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return read_vocabulary(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    frequent_words: int = 2**19,
    sample_fraction: float = 0.1,
    short_plans: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each row's full ``text``, without special tokens.

    A null or empty text has no tokens. Rows are encoded independently, so duplicate rows get the same ids and
    empty input gives empty output. Other columns pass through, and an existing ``token_ids`` is replaced.

    The keyword arguments only affect performance. Up to ``frequent_words`` short words, the most frequent in a
    ``sample_fraction`` of the rows, are pre-encoded and broadcast. ``short_plans`` keeps the multi-megabyte rank
    map out of the query plan strings, which Spark logs and retains for the lifetime of the session.
    """
    texts = docs.select("text").sample(float(sample_fraction), seed=0)
    with_ranks = _with_constant(_build_rank_maps(vocabulary), _parse_maps, short_plans)
    words = _find_frequent_words(texts, vocabulary.pattern, frequent_words)
    words = with_ranks(
        words, "ids", lambda rank_map: encode_word(F.col("word"), vocabulary, rank_map)
    )
    frequent = docs.sparkSession.sparkContext.broadcast(words.toArrow())
    name = get_unique_column_name(docs, "split")
    split = F.col(name)

    def interleave_ids(rare_ids: Column) -> Column:
        def build_segment(known_ids: Column, rare_index: Column) -> Column:
            return F.when(rare_index.isNull(), F.array(known_ids)).otherwise(
                F.array(known_ids, rare_ids[rare_index])
            )

        return F.flatten(
            F.flatten(F.zip_with(split["known"], split["between"], build_segment))
        )

    def token_ids(rank_map: Column) -> Column:
        return let(
            F.transform(
                split["others"], lambda word: encode_word(word, vocabulary, rank_map)
            ),
            interleave_ids,
        )

    schema = StructType(list(docs.schema)).add(
        name, StructType.fromDDL(_SPLIT_TEXT_SCHEMA)
    )
    joinable = vocabulary.joinable_bytes()
    split_texts = partial(
        _split_texts,
        pattern=vocabulary.pattern,
        joinable=joinable,
        frequent=frequent,
        name=name,
    )
    return with_ranks(
        repartition_if_small(docs).mapInArrow(split_texts, schema),
        "token_ids",
        token_ids,
    ).drop(name)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    Runs ``encode`` and ``decode`` with short plans, for use as the last step of a long session. Edge cases are
    handled as in those functions.
    """
    return (
        decode(encode(docs, vocabulary, short_plans=True), vocabulary, short_plans=True)
        .withColumn("n_tokens", F.size("token_ids").cast("long"))
        .withColumn("round_trip", F.expr("decoded = binary(coalesce(text, ''))"))
        .drop("text", "decoded")
    )


def encode_word(word: Column, vocabulary: Vocabulary, rank_map: Column) -> Column:
    """Return the token ids of a non-empty binary ``word``. Each step merges the pair with the lowest rank."""

    def make_state(symbols: Column, done: Column) -> Column:
        return F.struct(symbols.cast("binary").alias("symbols"), done.alias("done"))

    def merge_step(state: Column, _: Column) -> Column:
        symbols = state["symbols"]

        def pair_at(position: Column) -> Column:
            return F.substring(symbols, position, 2 * _SYMBOL_BYTES)

        def rank_at(position: Column) -> Column:
            return rank_map[F.crc32(pair_at(position)) % _map_count(vocabulary)][
                pair_at(position).cast("string")
            ]

        def merge_best_pair(ranks: Column) -> Column:
            def merge(min_rank: Column) -> Column:
                pair = pair_at(
                    (F.array_position(ranks, min_rank).cast("int") - 1) * _SYMBOL_BYTES
                    + 1
                )
                merged = F.replace(
                    symbols.cast("string"), pair.cast("string"), min_rank
                )
                return make_state(
                    F.coalesce(merged, symbols.cast("string")), min_rank.isNull()
                )

            return let(F.array_min(ranks), merge)

        max_position = F.greatest(F.length(symbols) - _SYMBOL_BYTES, F.lit(1))
        ranks = F.transform(
            F.sequence(F.lit(1), max_position, F.lit(_SYMBOL_BYTES)), rank_at
        )
        return F.when(state["done"], state).otherwise(let(ranks, merge_best_pair))

    def to_ids(state: Column) -> Column:
        positions = F.sequence(
            F.lit(1), F.length(state["symbols"]), F.lit(_SYMBOL_BYTES)
        )
        symbols = F.transform(
            positions,
            lambda position: F.substring(state["symbols"], position, _SYMBOL_BYTES),
        )
        return F.transform(
            symbols, lambda symbol: F.ascii(symbol.cast("string")) - _FIRST_SYMBOL
        )

    all_bytes = bytes(range(256))
    byte_symbols = _ranks_to_symbols(
        *(vocabulary.ranks[bytes([byte])] for byte in all_bytes)
    )
    unmerged = F.translate(
        F.decode(word, "ISO-8859-1"), all_bytes.decode("latin-1"), byte_symbols
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(word)),
        make_state(unmerged, F.lit(False)),
        merge_step,
        to_ids,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, *, short_plans: bool = False
) -> DataFrame:
    """Add or replace a ``decoded`` column with the concatenated token bytes of each row's ``token_ids``.

    An empty array decodes to empty bytes and null decodes to null. An out-of-vocabulary id raises an error.
    """
    with_pieces = _with_constant(
        _encode_base64(vocabulary.pieces), _parse_pieces, short_plans
    )
    return with_pieces(encoded, "decoded", partial(_concatenate, F.col("token_ids")))


def pack_ids(
    encoded: DataFrame, vocabulary: Vocabulary, *, short_plans: bool = False
) -> DataFrame:
    """Add a ``packed`` column with ``token_ids`` as little-endian unsigned 32-bit integers for training jobs."""
    packed = [rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))]
    with_pieces = _with_constant(_encode_base64(packed), _parse_pieces, short_plans)
    return with_pieces(encoded, "packed", partial(_concatenate, F.col("token_ids")))


def _concatenate(token_ids: Column, pieces: Column) -> Column:
    unknown_id_error = F.raise_error("token id outside the vocabulary")
    token_pieces = F.transform(
        token_ids,
        lambda token_id: F.coalesce(F.get(pieces, token_id), unknown_id_error),
    )
    return F.array_join(token_pieces, "").cast("binary")


def _encode_base64(pieces: list[bytes]) -> list[str]:
    return [base64.b64encode(piece).decode() for piece in pieces]


def _parse_pieces(text: Column) -> Column:
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    return F.from_json(text, "ARRAY<BINARY>").cast("ARRAY<STRING>")


def _parse_maps(text: Column) -> Column:
    return F.from_json(text, "ARRAY<MAP<STRING, STRING>>")


def _build_rank_maps(vocabulary: Vocabulary) -> list[dict[str, str]]:
    maps = [{} for _ in range(_map_count(vocabulary))]
    for pair, rank in vocabulary.merges.items():
        maps[zlib.crc32(_ranks_to_symbols(*pair).encode()) % len(maps)][
            _ranks_to_symbols(*pair)
        ] = _ranks_to_symbols(rank)
    return maps


def _map_count(vocabulary: Vocabulary) -> int:
    return len(vocabulary.merges) // _PAIRS_PER_MAP + 1


def _ranks_to_symbols(*ranks: int) -> str:
    return "".join([chr(_FIRST_SYMBOL + rank) for rank in ranks])


def _with_constant(
    value: list, parse: Callable[[Column], Column], short_plans: bool
) -> Callable[..., DataFrame]:
    """Return a ``withColumn``-style function that builds its column from a large constant.

    The optimizer constant-folds the parsed JSON into a single literal. With ``short_plans``, the constant is a
    scalar subquery instead, which Spark only replaces with its value at execution time.
    """
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    def with_column(
        df: DataFrame, name: str, build: Callable[[Column], Column]
    ) -> DataFrame:
        if not short_plans:
            return df.withColumn(name, build(parse(F.lit(text))))
        subquery = df.sparkSession.createDataFrame(pa.table({"json": [text]})).select(
            parse(F.col("json"))
        )
        # A lambda cannot reference a subquery directly, but the optimizer inlines one from a column used only once.
        # The explode stops that column from collapsing into the previous step, where it would be copied to every row.
        temp_col = get_unique_column_name(df, "constant")
        exploded = df.withColumn(temp_col, F.explode(F.array(F.lit(0))))
        return (
            exploded.withColumn(temp_col, subquery.scalar())
            .withColumn(name, build(F.col(temp_col)))
            .drop(temp_col)
        )

    return with_column


def _find_frequent_words(texts: DataFrame, pattern: str, limit: int) -> DataFrame:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 2**21):
            words, _ = split_words(block["text"], pattern)
            yield pa.record_batch(
                words.value_counts().flatten(), names=["word", "uses"]
            )

    return (
        texts.mapInArrow(count_words, "word BINARY, uses BIGINT")
        .filter(F.length("word") <= _MAX_FREQUENT_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(F.desc("uses"), "word")
        .limit(limit)
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
        .select("word")
    )


def _split_texts(
    batches: Iterator[pa.RecordBatch],
    pattern: str,
    joinable: np.ndarray,
    frequent: Broadcast,
    name: str,
) -> Iterator[pa.RecordBatch]:
    frequent_words, frequent_ids = (
        column.combine_chunks() for column in frequent.value.columns
    )
    for block in iter_text_blocks(batches, 2**21):
        words, offsets = split_long_words(
            *split_words(block["text"], pattern), joinable
        )
        lookup_indices = pc.index_in(words, frequent_words)
        ids = frequent_ids.take(lookup_indices)
        id_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )

        rare_positions = np.flatnonzero(
            lookup_indices.is_null().to_numpy(zero_copy_only=False)
        )
        rare_offsets = np.searchsorted(rare_positions, offsets)
        known_runs = to_list_array(
            ids.flatten(),
            id_offsets[np.sort(np.concatenate([offsets, rare_positions]))],
        )

        rare_words, rare_indices, distinct_rare_words = (
            words.take(rare_positions).to_pylist(),
            [],
            [],
        )
        for start, stop in pairwise(rare_offsets):
            word_to_index = {}
            rare_indices += [
                word_to_index.setdefault(word, len(word_to_index))
                for word in rare_words[start:stop]
            ]
            distinct_rare_words.append(list(word_to_index))

        fields = {
            "known": to_list_array(known_runs, rare_offsets + np.arange(len(offsets))),
            "between": to_list_array(pa.array(rare_indices, pa.int32()), rare_offsets),
            "others": pa.array(distinct_rare_words, pa.list_(pa.binary())),
        }
        yield block.append_column(
            name, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )
