"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently."""

from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from playmart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_indices,
    flatten_to_bytes,
    run_start_mask,
)

# The GPT-2 pre-tokenization pattern, and the contraction suffixes it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# SPLIT_PATTERN distinguishes four character classes. Each class id is its capture group number below.
_CHARACTER_CLASS_PATTERN = r"(\p{L})|(\p{N})|(\s)|(.)"
_WHITE_SPACE = 3

_LONG_WORD_BYTES = 128


def split_words(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``pattern`` as UTF-8 bytes, and each text's offsets into them. Nulls count as empty."""
    texts = texts.fill_null("")
    if pattern != SPLIT_PATTERN:
        words = [
            [match[0] for match in regex.finditer(pattern, text)]
            for text in texts.to_pylist()
        ]
        return pa.array(chain.from_iterable(words), pa.binary()), lengths_to_offsets(
            [len(row) for row in words]
        )

    data, text_offsets = flatten_to_bytes(texts)
    return _slice_words(data, _find_word_offsets(data, text_offsets), text_offsets)


def split_long_words(
    words: pa.Array, text_bounds: np.ndarray, joinable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split long words between bytes that are not ``joinable``. No BPE merge spans them, so tokens are unchanged."""
    data, offsets = flatten_to_bytes(words)
    long_indices = np.flatnonzero(np.diff(offsets) > _LONG_WORD_BYTES)
    if not len(long_indices):
        return words, text_bounds
    word_indices, positions = lengths_to_indices(
        offsets[long_indices + 1] - offsets[long_indices] - 1
    )
    splits = offsets[long_indices][word_indices] + positions + 1
    return _slice_words(
        data,
        np.union1d(offsets, splits[~joinable[data[splits - 1], data[splits]]]),
        offsets[text_bounds],
    )


def _slice_words(
    data: np.ndarray, offsets: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_offsets)


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Compute the byte offsets of ``SPLIT_PATTERN`` matches using vectorized operations.

    A word starts wherever the character class changes. The last whitespace character before a word also starts
    one, and if it is a plain space, it becomes that word's prefix. An apostrophe at the start of a word forms a
    single word with the contraction suffix that follows it.
    """
    char_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 3, bool)
    is_text_boundary[text_offsets] = True
    is_word_start = np.append(run_start_mask(char_classes), True)

    is_whitespace = char_classes == _WHITE_SPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1 : len(data)]
    )
    is_word_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_word_start[last_whitespace] = is_word_start[text_offsets] = True

    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(contraction, start=1):
            matches = matches[
                ~is_text_boundary[matches + step]
                & (data.take(matches + step, mode="clip") == letter)
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    counts = np.bincount(code_points, minlength=0x100)
    class_lookup = np.zeros(len(counts), np.uint8)
    match = regex.compile(_CHARACTER_CLASS_PATTERN).match
    for code_point in chain(range(0x80), np.flatnonzero(counts)):
        class_lookup[code_point] = match(chr(code_point)).lastindex
    char_classes = class_lookup[data]
    char_classes[non_ascii] = class_lookup[code_points][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return char_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
