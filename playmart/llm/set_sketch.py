"""SetSketch: a mergeable, locality-sensitive summary of a set.

Each element draws an exponential value per register. A register stores the minimum, quantized on a log scale
with the given ``base`` (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from playmart.llm.arrays import GOLDEN_RATIO_64, mix

REGISTER_DTYPE = np.dtype("<u2")
_BISECTION_STEPS = 10


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters. The defaults fit 16-bit registers for sets of up to 10^18 elements."""

    registers: int = 192
    base: float = 1.001
    rate: float = 20.0

    def sketch(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

        Each element's values are generated in ascending order using exponential spacings and assigned to random
        registers. Sampling stops early once a value reaches the set's largest register minimum, so a set of ``n``
        elements takes about ``n + m log m`` draws instead of ``n m``.
        """
        m = self.registers
        minima = np.full((len(sets), m), np.inf)
        elements = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
        last_values, n_drawn = np.zeros(len(elements)), 0
        while len(elements):
            draw_indices = np.arange(
                n_drawn, n_drawn + max(n_drawn // 3, 1), dtype=np.uint64
            )
            random_bits = mix(elements + GOLDEN_RATIO_64 * draw_indices[:, None])
            values = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
            values[0] += last_values
            if len(draw_indices) > 1:
                np.cumsum(values, axis=0, out=values)
            registers = ((random_bits & 0xFFFFFF).view(np.int64) * m) >> 24
            np.minimum.at(
                minima.reshape(-1),
                (set_ids * m + registers).reshape(-1),
                values.reshape(-1),
            )
            active = np.flatnonzero(values[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_values = values[-1, active]
            n_drawn += len(draw_indices)
        levels = np.floor(1 - np.log(minima / (m * self.rate)) / math.log(self.base))
        return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two sketches into the sketch of their union."""
        return np.maximum(left, right)

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity of each pair of rows, given their nonzero set sizes.

        The counts of larger, smaller and equal registers are multinomial. Using all three along with the set
        sizes is more precise than using only the fraction of equal registers. The log-likelihood is concave, so
        bisection on its derivative finds the maximum.
        """
        n_larger = np.count_nonzero(left > right, axis=1)
        n_smaller = np.count_nonzero(left < right, axis=1)
        n_equal = self.registers - n_larger - n_smaller
        u = left_sizes / (left_sizes + right_sizes)
        v = 1 - u
        scale = 1 - 1 / self.base
        low = np.zeros(len(u))
        high = np.minimum(u / v, v / u)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            log_arg_left = 1 - scale * (u - v * mid)
            log_arg_right = 1 - scale * (v - u * mid)
            p_larger, p_smaller = -np.log([log_arg_left, log_arg_right]) / math.log(
                self.base
            )
            equal_term = n_equal / (1 - p_larger - p_smaller)
            slope = (equal_term - n_larger / p_larger) * v / log_arg_left
            slope += (equal_term - n_smaller / p_smaller) * u / log_arg_right
            low = np.where(slope > 0, mid, low)
            high = np.where(slope > 0, high, mid)
        return (low + high) / 2

    def standard_error(self, similarity: float) -> float:
        """Return an upper bound on the estimate's standard error at the given true similarity."""
        return (
            math.sqrt(similarity * (1 - similarity) / self.registers)
            + 2.0**-_BISECTION_STEPS
        )

    def band_width(self, similarity: float, miss_rate: float) -> int:
        """Return the widest LSH band, in registers, with a false negative rate <= ``miss_rate`` at ``similarity``."""
        for width in range(self.registers, 0, -1):
            if (1 - similarity**width) ** (self.registers // width) <= miss_rate:
                return width
        raise ValueError(
            f"{self.registers} registers are too few for a similarity of {similarity}"
        )
