"""Pairwise shingle set comparison within a *tile*: a size-bounded chunk of a candidate group, or a pair of chunks.

Input rows must be sorted by ``tile`` and ``block``. Candidate pairs exist only as index arrays within a task. Each
task outputs either the rows that have a likely match or a spanning forest of the verified edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import arrays
from playmart.llm.set_sketch import REGISTER_DTYPE, SetSketch

_PAIR_BATCH_SIZE = 2**14
_SHINGLE_BATCH_SIZE = 2**18

# Prune pairs estimated at more than this many standard errors below the threshold (1 in 10^7 true matches is lost).
_ERROR_TOLERANCE = 6


@dataclass(frozen=True)
class TileMatcher:
    """Near-duplicate matcher configured with a Jaccard similarity threshold and LSH banding parameters."""

    similarity: Fraction
    shingle_words: int
    sketch: SetSketch
    band_width: int

    @property
    def bands(self) -> int:
        return self.sketch.registers // self.band_width

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        return arrays.shingle_sets(
            *arrays.hash_words(pc.ascii_lower(texts)), self.shingle_words
        )

    def screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows that have a likely match in their tile, based on sketch similarity."""
        for tiles in _rebatch_by_tile(batches):
            has_candidate = np.zeros(len(tiles), bool)
            for left, right in self._likely_pairs(tiles):
                has_candidate[left] = has_candidate[right] = True
            yield tiles.filter(has_candidate)

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates on their full shingle sets and yield a spanning forest of ``(src, dst)`` edges."""
        for batch in _rebatch_by_tile(batches):
            offsets = arrays.run_offsets(batch["tile"].to_numpy())
            shingle_counts = np.add.reduceat(
                batch["n_shingles"].to_numpy(), offsets[:-1]
            )
            for tile_slice in arrays.slice_by_weight(
                shingle_counts, _SHINGLE_BATCH_SIZE
            ):
                yield self._spanning_links(
                    batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
                )

    def _spanning_links(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        sets = self.shingle_sets(tiles["text"])
        nodes = tiles["node"].to_numpy()
        components = tiles["component"].to_numpy().copy()
        sources, targets = [], []
        for left, right in self._likely_pairs(tiles):
            for start, stop in pairwise(arrays.run_offsets(left)):
                row, candidates = left[start], right[start:stop]
                candidates = candidates[components[candidates] != components[row]]
                if len(candidates):
                    matches = candidates[
                        self._similar(
                            sets[row], [sets[candidate] for candidate in candidates]
                        )
                    ]
                    matched_components, first_indices = np.unique(
                        components[matches], return_index=True
                    )
                    components[np.isin(components, matched_components, kind="sort")] = (
                        components[row]
                    )
                    sources += [row] * len(first_indices)
                    targets += matches[first_indices].tolist()
        return pa.record_batch({"src": nodes[sources], "dst": nodes[targets]})

    def _similar(self, query: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidates])
        shingles = np.concatenate(candidates)
        in_query = query.take(np.searchsorted(query, shingles), mode="clip") == shingles
        overlap = np.add.reduceat(
            in_query, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return self.similarity.denominator * overlap >= self.similarity.numerator * (
            len(query) + sizes - overlap
        )

    def _likely_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs from different components that share an LSH band and have a high estimated similarity."""
        registers = (
            arrays.flatten_to_bytes(tiles["registers"])[0]
            .view(REGISTER_DTYPE)
            .reshape(len(tiles), -1)
        )
        band_keys = np.zeros((len(tiles), self.bands), np.uint64)
        for offset in range(self.band_width):
            band_keys *= arrays.GOLDEN_RATIO_64
            band_keys += registers[
                :, offset : self.bands * self.band_width : self.band_width
            ]
        components = tiles["component"].to_numpy()
        sizes = tiles["n_shingles"].to_numpy()
        threshold = self.similarity - _ERROR_TOLERANCE * self.sketch.standard_error(
            float(self.similarity)
        )

        for left, right in _iter_candidate_pairs(tiles):
            mask = components[left] != components[right]
            left, right = left[mask], right[mask]
            mask = (band_keys[left] == band_keys[right]).any(axis=1)
            left, right = left[mask], right[mask]
            mask = (
                self.sketch.similarity(
                    registers[left], registers[right], sizes[left], sizes[right]
                )
                >= threshold
            )
            yield left[mask], right[mask]


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index arrays that pair each row with every row in later blocks of the same tile."""
    tile_starts = arrays.run_start_mask(tiles["tile"].to_numpy())
    block_starts = tile_starts | arrays.run_start_mask(tiles["block"].to_numpy())
    block_ends, tile_ends = (
        np.append(np.flatnonzero(starts), len(starts))[np.cumsum(starts)]
        for starts in (block_starts, tile_starts)
    )
    for row_slice in arrays.slice_by_weight(tile_ends - block_ends, _PAIR_BATCH_SIZE):
        row_indices, positions = arrays.lengths_to_indices(
            tile_ends[row_slice] - block_ends[row_slice]
        )
        yield row_slice.start + row_indices, block_ends[row_slice][
            row_indices
        ] + positions


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = arrays.run_offsets(batch["tile"].to_numpy())[-2]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending
