"""Task-local passes of the depth-limited suffix radix sort.

A *window* is the first ``depth`` bytes of a suffix. Its leading radix digit is its *anchor* (a minimizer): the
smallest hash among its substrings of two fifths that length. Equal windows have equal anchors, and adjacent
suffixes usually do too, so they are shuffled as one *run* that stores their overlapping bytes once. The remaining
digits are the window's raw bytes, so hash collisions cannot affect the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_indices,
    flatten_to_bytes,
    mix,
    run_offsets,
    run_start_mask,
    slice_by_weight,
)

# Number of suffixes hashed or sorted per batch, small enough for the arrays to fit in the CPU cache.
_SUFFIX_BATCH_SIZE = 2**15


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes of ``data`` at ``starts`` that share their first ``depth`` bytes within a group.

    Each radix pass sorts every group by its next digit, splits it where that digit changes and drops singleton
    groups. Returns the starts that are still tied at the end, in sort order, and their group ids.
    ``group_ids`` must be less than ``len(starts)``, and ``data`` must end with seven bytes of padding.
    """
    uint64_view = _sliding_uint64_view(data)
    digit_bytes = (64 - max(len(starts), 1).bit_length()) // 8
    group_ids = group_ids.astype(np.uint64)
    for offset in range(0, depth, digit_bytes):
        bits = 8 * min(digit_bytes, depth - offset)
        keys = (group_ids << bits) | (
            uint64_view[starts + offset].byteswap() >> (64 - bits)
        )
        order = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[order[is_tied]]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
    return starts, group_ids


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


@dataclass(frozen=True)
class SuffixRuns:
    """Builds, splits and sorts runs of suffixes for a given ``depth``."""

    depth: int

    @property
    def anchor_bytes(self) -> int:
        return max(2 * self.depth // 5, 1)

    @property
    def capacity(self) -> int:
        """Maximum suffixes per run, equal to the number of windows that contain a given anchor substring."""
        return self.depth - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        return self.depth + self.capacity - 1

    @property
    def dtype(self) -> np.dtype:
        """Record layout for a run of ``count`` suffixes from ``offset``. ``settled`` means all are known duplicates."""
        key_fields = [
            ("doc_id", "<i8"),
            ("text_hash", "<i8"),
            ("offset", "<i4"),
            ("anchor", "<u4"),
        ]
        return np.dtype(
            [
                *key_fields,
                ("count", "<u2"),
                ("bytes", "u1", (self.width,)),
                ("settled", "?"),
            ]
        )

    def cut(self, block: pa.RecordBatch, wave: int = 0, waves: int = 1) -> np.ndarray:
        """Split a block of keyed texts into runs, keeping those whose anchors belong to ``wave``."""
        text, bounds = flatten_to_bytes(block["text"])
        data = np.concatenate([text, np.zeros(self.width + 8, np.uint8)])
        anchors = self._anchors(data, len(text))
        tail_starts = np.maximum(bounds[:-1], bounds[1:] - self.depth + 1)
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[bounds] = is_boundary[tail_starts] = True
        segment_bounds = np.flatnonzero(is_boundary)
        starts = segment_bounds[:-1]
        counts = np.diff(segment_bounds)
        doc_idx = np.searchsorted(bounds, starts, "right") - 1
        is_selected = (starts < tail_starts[doc_idx]) & (
            anchors[starts] % waves == wave
        )
        segment_idx, chunk_idx = lengths_to_indices(
            is_selected * -(-counts // self.capacity)
        )
        starts = starts[segment_idx] + chunk_idx * self.capacity
        doc_idx = doc_idx[segment_idx]

        runs = np.zeros(len(starts), self.dtype)
        runs["doc_id"] = block["doc_id"].to_numpy()[doc_idx]
        runs["text_hash"] = block["text_hash"].to_numpy()[doc_idx]
        runs["offset"], runs["anchor"] = starts - bounds[doc_idx], anchors[starts]
        runs["count"] = np.minimum(
            counts[segment_idx] - chunk_idx * self.capacity, self.capacity
        )
        byte_masks = np.tri(self.capacity + 1, self.width, self.depth - 2, np.uint8)
        runs["bytes"] = (
            sliding_window_view(data, self.width)[starts] * byte_masks[runs["count"]]
        )
        return runs

    def _anchors(self, data: np.ndarray, count: int) -> np.ndarray:
        uint64_view = _sliding_uint64_view(data)
        anchors = np.empty(count, np.uint32)
        for start in range(0, count, _SUFFIX_BATCH_SIZE):
            stop = min(start + _SUFFIX_BATCH_SIZE, count)
            batch = uint64_view[start : stop + self.depth].copy()
            hashes = np.ones(stop - start + self.capacity - 1, np.uint64)
            for offset in range(0, self.anchor_bytes, 8):
                hashes += batch[offset : offset + len(hashes)] << 8 * max(
                    offset + 8 - self.anchor_bytes, 0
                )
                hashes *= GOLDEN_RATIO_64
            n_covered = 1
            while n_covered < self.capacity:
                step = min(n_covered, self.capacity - n_covered)
                hashes = np.minimum(hashes[:-step], hashes[step:])
                n_covered += step
            hashes ^= hashes >> 32
            anchors[start:stop] = (hashes * GOLDEN_RATIO_64) >> 32
        return anchors

    def repeats(self, runs: np.ndarray) -> np.ndarray:
        """Return a ``(run, suffix)`` mask of the windows that also occur in a run with a smaller ``doc_id``."""
        is_duplicate = np.zeros((len(runs), self.capacity), bool)
        is_settled = runs["settled"]
        is_duplicate[is_settled] = (
            np.arange(self.capacity) < runs["count"][is_settled, None]
        )

        order = np.flatnonzero(~is_settled)
        order = order[np.argsort(runs["anchor"][order])]
        bounds = run_offsets(runs["anchor"][order])
        doc_ids = runs["doc_id"][order]
        group_sizes = np.diff(bounds)
        is_shared = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
            doc_ids, bounds[:-1]
        )
        group_starts = bounds[:-1][is_shared]
        group_sizes = group_sizes[is_shared]
        for batch in slice_by_weight(
            group_sizes * self.capacity, 2 * _SUFFIX_BATCH_SIZE
        ):
            group_ids, positions = lengths_to_indices(group_sizes[batch])
            candidate_idx = order[group_starts[batch][group_ids] + positions]
            run_idx, suffix_idx = self._sort(runs.take(candidate_idx), group_ids)
            is_duplicate[candidate_idx[run_idx], suffix_idx] = True
        return is_duplicate

    def _sort(
        self, runs: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data = np.append(runs["bytes"], np.zeros(8, np.uint8))
        run_idx, suffix_idx = lengths_to_indices(runs["count"])
        starts, group_ids = find_tied_suffixes(
            data, run_idx * self.width + suffix_idx, group_ids[run_idx], self.depth
        )
        doc_ids = runs["doc_id"][starts // self.width]
        bounds = run_offsets(group_ids)
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
        )
        return np.divmod(starts[doc_ids > min_doc_ids], self.width)

    def combine(self, runs: np.ndarray, crowded: np.ndarray) -> np.ndarray:
        """Apply a map-side combine to one block's runs to reduce shuffle skew.

        Runs that are fully duplicated within the block are marked ``settled``: their bytes are zeroed and they can
        go to any bucket. Runs with a hot anchor (listed in ``crowded``) are split into single suffixes, each
        partitioned by a hash of its full window.
        """
        is_duplicate = self.repeats(runs)
        is_settled = np.count_nonzero(is_duplicate, axis=1) == runs["count"]
        _anchor_by_row_key(runs, is_settled)
        is_hot = ~is_settled & np.isin(runs["anchor"], crowded)
        if not is_hot.any():
            return runs

        run_idx, suffix_idx = lengths_to_indices(runs["count"] * is_hot)
        windows = sliding_window_view(runs["bytes"], self.depth, axis=1)[
            run_idx, suffix_idx
        ]
        hashes = np.zeros(len(run_idx), np.uint64)
        for column in windows.T:
            hashes = hashes * GOLDEN_RATIO_64 + column
        split_runs = runs.take(run_idx)
        split_runs["offset"] += suffix_idx.astype(np.int32)
        split_runs["count"], split_runs["anchor"], split_runs["bytes"] = (
            1,
            mix(hashes),
            0,
        )
        split_runs["bytes"][:, : self.depth] = windows
        _anchor_by_row_key(split_runs, is_duplicate[run_idx, suffix_idx])
        return np.concatenate([runs[~is_hot], split_runs])

    def spans(self, runs: np.ndarray) -> dict[str, np.ndarray]:
        """Return the byte range covered by each run's duplicate windows. They overlap, so the range is contiguous."""
        is_duplicate = self.repeats(runs)
        matched_idx = np.flatnonzero(is_duplicate.any(axis=1))
        is_duplicate = is_duplicate[matched_idx]
        offsets = runs["offset"][matched_idx]
        return {
            "doc_id": runs["doc_id"][matched_idx],
            "text_hash": runs["text_hash"][matched_idx],
            "start": (offsets + is_duplicate.argmax(axis=1)).astype(np.int32),
            "stop": (
                offsets + self.width - is_duplicate[:, ::-1].argmax(axis=1)
            ).astype(np.int32),
        }


def _anchor_by_row_key(runs: np.ndarray, mask: np.ndarray) -> None:
    runs["settled"] = mask
    runs["bytes"][mask] = 0
    runs["anchor"][mask] = mix(runs["doc_id"][mask].view("u8")) ^ runs["text_hash"][
        mask
    ].view("u8")
