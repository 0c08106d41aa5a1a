"""Detect benchmark contamination in documents, including items whose numbers, names or units were changed.

Both sides are canonicalised into templates (see ``templates``) and joined on their token n-gram hashes. The
n-grams of one item that match at the same offset form an *alignment*. An alignment is accepted if it is long
enough and its slots are consistent, meaning that item values map one-to-one to document values.

A size-capped Bloom filter drops nearly all corpus n-grams before the join. It has no false negatives, so a
benchmark that saturates it slows the job down but does not change the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import named, get_unique_column_name
from playmart.llm import arrays
from playmart.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_on_row_key,
    select_keyed_texts,
    repartition_texts,
)
from playmart.llm.templates import LITERAL, NAME, UNIT, Canonicaliser, Tokens
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.session import materialize, releasing_shuffles

# The Bloom filter has one 64-bit cell per benchmark n-gram, up to 16 MB. Each n-gram sets four bits in one cell.
_MAX_BLOOM_CELLS = 2**21
_BLOOM_SHIFTS = (34, 40, 46, 52)

_NGRAM_SCHEMA = f"{ROW_KEY_SCHEMA}, n_tokens BIGINT, level BIGINT, hash BIGINT, at BIGINT, slots ARRAY<BIGINT>"


@dataclass(frozen=True)
class MatchPolicy:
    """Thresholds for treating an alignment as contamination.

    N-grams have ``window`` tokens; a shorter item is a single n-gram. Items shorter than ``min_item_tokens`` and
    n-grams with fewer than ``min_literals`` non-slot tokens are skipped because they could match by chance.

    An alignment must cover ``min_tokens`` tokens, or all of a shorter item. Its consistency is the smaller of
    the two sides' distinct slot value counts, divided by the number of distinct value pairs. A one-to-one
    substitution scores 1.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_literals: int = 3
    min_tokens: int = 13
    min_consistency: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, policy: MatchPolicy = MatchPolicy()
) -> DataFrame:
    """Annotate each row of ``docs (doc_id, text, ...)`` with its matches in ``benchmark (item_id, text)``.

    Adds the following columns, replacing any that already exist:

    - ``contaminated``: whether any item matched.
    - ``item_ids``: sorted ids of the matched items. An item with a null id flags the row but is not listed.
    - ``matched_tokens``: token count of the longest alignment, or 0.
    - ``reparameterised``: whether an item matched with different numbers, names or units.

    Null and empty texts on either side never match, and an empty benchmark flags no rows. Duplicate rows and
    rows with null or duplicate ids are each evaluated on their own text. Empty input returns an empty result.
    """
    return join_on_row_key(
        docs, _find_contaminated_rows(docs, benchmark, policy)
    ).withColumns(
        {
            "contaminated": F.col("matched_tokens").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array()),
            "matched_tokens": F.coalesce("matched_tokens", F.lit(0)),
            "reparameterised": F.coalesce("reparameterised", F.lit(False)),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, policy: MatchPolicy = MatchPolicy()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, without adding columns."""
    flag_col = get_unique_column_name(docs, "leaked")
    contaminated = _find_contaminated_rows(docs, benchmark, policy).select(
        *ROW_KEY, F.lit(True).alias(flag_col)
    )
    return (
        join_on_row_key(docs, contaminated)
        .filter(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, policy: MatchPolicy
) -> DataFrame:
    """Return one row per contaminated ``ROW_KEY``."""
    spark = docs.sparkSession
    with releasing_shuffles(spark):
        items = select_keyed_texts(
            benchmark.selectExpr("item_id AS doc_id", "text")
        ).distinct()
        index = items.mapInArrow(
            partial(_extract_item_ngrams, policy=policy), _NGRAM_SCHEMA
        ).selectExpr(
            "struct(doc_id AS id, text_hash, n_tokens) AS item",
            "level",
            "hash",
            "at AS item_at",
            "slots AS item_slots",
        )
        index = materialize(index, "benchmark-windows")
        count, widths = index.agg(
            F.count("*"), F.collect_set(F.least("item.n_tokens", F.lit(policy.window)))
        ).first()
        cells = spark.sparkContext.broadcast(_build_bloom_filter(index, count))
        ngrams = repartition_texts(docs).mapInArrow(
            partial(_extract_document_ngrams, widths=widths, cells=cells), _NGRAM_SCHEMA
        )
        matches = lookup_join(
            ngrams, index, ["level", "hash"], spread_by=ROW_KEY, salts=SMALL_SALT_COUNT
        )
        contaminated = (
            _find_alignments(matches, policy)
            .groupBy(ROW_KEY)
            .agg(
                *named(
                    item_ids="sort_array(collect_set(item.id))",
                    matched_tokens="bigint(max(covered))",
                    reparameterised="bool_or(exists(pairs, pair -> pair.item_slots != pair.slots))",
                )
            )
        )
        return materialize(contaminated, "contamination")


def _find_alignments(matches: DataFrame, policy: MatchPolicy) -> DataFrame:
    """Return sufficiently long and consistent alignments. Per-group state is bounded by the item's length."""
    last_token = f"least(first + {policy.window}, item.n_tokens) - 1"
    min_distinct_values = "least(size(array_distinct(pairs.item_slots)), size(array_distinct(pairs.slots)))"
    return (
        matches.groupBy(*ROW_KEY, "item", "level", F.expr("at - item_at AS shift"))
        .agg(
            *named(
                firsts="collect_set(item_at)",
                pairs="collect_set(arrays_zip(item_slots, slots))",
            )
        )
        .withColumns(
            {
                "covered": F.expr(
                    f"size(array_distinct(flatten(transform(firsts, first -> sequence(first, {last_token})))))"
                ),
                "pairs": F.array_distinct(F.flatten("pairs")),
            }
        )
        .filter(f"covered >= least({policy.min_tokens}, item.n_tokens)")
        .filter(f"{min_distinct_values} >= {policy.min_consistency} * size(pairs)")
    )


def _build_bloom_filter(index: DataFrame, n_ngrams: int) -> np.ndarray:
    cells = np.zeros(min(1 << n_ngrams.bit_length(), _MAX_BLOOM_CELLS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _BLOOM_SHIFTS
    )
    bitmasks = (
        index.groupBy(F.expr(f"hash & {len(cells) - 1} AS cell"))
        .agg(*named(bits=f"bit_or({bits})"))
        .toArrow()
    )
    cells[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return cells


def _probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    probed_cells = cells[hashes & (len(cells) - 1)]
    for shift in _BLOOM_SHIFTS:
        hits = np.flatnonzero((probed_cells >> ((hashes >> shift) & 63)) & 1)
        indices = indices[hits]
        hashes = hashes[hits]
        probed_cells = probed_cells[hits]
    return indices


def _iter_canonical_views(batches: Iterator[pa.RecordBatch]) -> Iterator["_Reading"]:
    """Yield each text block at three levels: literal, quantities as slots, and quantities and names as slots.

    Only the last level is case-sensitive, and only the first can match an item that is almost entirely numeric.
    """
    canonicalise = Canonicaliser()
    for block in arrays.iter_text_blocks(batches, 2**18):
        tokens = canonicalise(block["text"].to_pylist())
        for level in (LITERAL, UNIT, NAME):
            yield _Reading(block, tokens.with_slots_up_to(level), level)


def _extract_item_ngrams(
    batches: Iterator[pa.RecordBatch], policy: MatchPolicy
) -> Iterator[pa.RecordBatch]:
    for view in _iter_canonical_views(batches):
        lengths = np.diff(view.tokens.bounds)
        widths = np.repeat(np.minimum(lengths, policy.window), lengths)
        literal_cumsum = arrays.lengths_to_offsets(view.tokens.kinds == LITERAL)
        for width in np.unique(widths[widths >= policy.min_item_tokens]).tolist():
            hashes = view.hashes(width)
            has_min_literals = (
                literal_cumsum[width:] - literal_cumsum[:-width] >= policy.min_literals
            )
            yield view.windows(
                hashes,
                np.flatnonzero(has_min_literals & (widths[: len(hashes)] == width)),
                width,
            )


def _extract_document_ngrams(
    batches: Iterator[pa.RecordBatch], widths: Sequence[int], cells: Broadcast
) -> Iterator[pa.RecordBatch]:
    for view in _iter_canonical_views(batches):
        for width in widths:
            hashes = view.hashes(width)
            yield view.windows(hashes, _probe_bloom_filter(cells.value, hashes), width)


@dataclass(frozen=True)
class _Reading:
    block: pa.RecordBatch
    tokens: Tokens
    level: int

    def hashes(self, width: int) -> np.ndarray:
        return arrays.mix(arrays.hash_ngrams(self.tokens.template(), width)).view(
            np.int64
        )

    def windows(
        self, hashes: np.ndarray, starts: np.ndarray, width: int
    ) -> pa.RecordBatch:
        """Return the n-grams at ``starts`` with their slot values, skipping any that cross a text boundary."""
        offsets = self.tokens.bounds
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + width <= offsets[text_indices + 1]
        starts, text_indices = starts[in_bounds], text_indices[in_bounds]
        positions = starts[:, None] + np.arange(width)
        is_slot = self.tokens.kinds[positions] != LITERAL
        slots = self.tokens.values[positions[is_slot]].view(np.int64)
        return pa.record_batch(
            {
                **{name: self.block[name].take(text_indices) for name in ROW_KEY},
                "n_tokens": np.diff(offsets)[text_indices],
                "level": np.full(len(starts), self.level),
                "hash": hashes[starts],
                "at": starts - offsets[text_indices],
                "slots": arrays.to_list_array(
                    slots, arrays.lengths_to_offsets(is_slot.sum(axis=1))
                ),
            }
        )
