"""NumPy and Arrow helpers for the work inside one task.

Many sequences of different lengths are held as one flat array and its *bounds*: sequence ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# What a row counts for in a block besides its text, so that a block of tiny texts has few enough rows.
_ROW_BYTES = 512


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of sequences of these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def lengths_to_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of sequences of these lengths, its sequence and its place in it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - lengths_to_offsets(counts)[owner]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def slice_by_weight(weights: np.ndarray, target: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than ``target`` plus their last element."""
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(weights)[:-1] // target)
    ):
        yield slice(int(start), int(stop))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """The batches cut into blocks of whole rows with about ``block_bytes`` in their column ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in slice_by_weight(sizes + _ROW_BYTES, block_bytes):
            yield batch[rows]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The sequences as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words between ASCII white space, and their bounds by text."""
    split = pc.ascii_split_whitespace(texts)
    pieces = split.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(pieces).to_numpy() > 0
    coded = pieces.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    piece_bounds = lengths_to_offsets(pc.list_value_length(split).to_numpy())
    return (
        hashes[coded.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[piece_bounds],
    )


def hash_ngrams(tokens: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` token hashes from each position on, as far as they fit."""
    count = max(len(tokens) - width + 1, 0)
    hashes = tokens[:count].copy()
    for offset in range(1, width):
        hashes *= GOLDEN_RATIO_64
        hashes += tokens[offset : offset + count]
    return hashes


def shingle_sets(words: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes. Fewer words make one shingle."""
    windows = hash_ngrams(words, width)
    sets = []
    for start, stop in pairwise(bounds.tolist()):
        if stop - start >= width:
            shingles = np.sort(windows[start : stop - width + 1])
            sets.append(shingles[run_start_mask(shingles)])
        else:
            sets.append(hash_ngrams(words[start:stop], max(stop - start, 1)))
    return sets
