"""A Jaccard similarity join that avoids an all-pairs comparison.

Based on the prefix, length and positional filters of Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection" (2008): with items ordered by ascending frequency, two similar sets must share
an item in their prefixes. Frequent items sort last, so they generate no candidate pairs.

Prefix filtering is ineffective for sets that contain only frequent items, because even their rarest items
are hot keys. Those sets are paired by MinHash LSH bands instead, which match on several items at once. Every
candidate is verified against the full sets, and a pair that shares a non-hot prefix item is never missed.

Identical sets are deduplicated to one canonical set before comparison, so duplicates only add output rows.
"""

import random
from fractions import Fraction
from math import ceil, log, log2

from pyspark.sql import DataFrame

from playmart.functions import named
from playmart.operators.joins import SMALL_SALT_COUNT, lookup_join
from playmart.session import materialize

# Items are ordered by frequency band rather than individually: a few bands per doubling of frequency, each
# split by hash. This bounds the per-set sort by the number of bands, regardless of set size.
_FREQUENCY_BAND_SQL = (
    "int(4 * log2(count)) * 64 + int(pmod(xxhash64(item), 64)) AS band"
)

# An item is a hot key if it appears in the prefixes of more than this many sets.
LARGE_BLOCK_THRESHOLD = 100

# Each signature is a random sample of a set's MinHash values. Its length is the largest at which a pair exactly
# at the threshold still shares six signatures on average, so about 1% of such pairs share none and are missed.
_NUM_MINHASHES = 96
_NUM_SIGNATURES = 256
_SIGNATURES_IN_COMMON = 6


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs ``set_a < set_b`` with ``similarity`` of at least ``threshold``, and their ``shared`` item count.

    ``members`` must hold distinct ``(set_id, item)`` rows. Sets smaller than ``min_size`` are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    min_sim = Fraction(threshold).limit_denominator(10**6)
    members = materialize(members, "set-members")
    sets = materialize(_assign_canonical_sets(members, min_size), "sets")
    candidates = generate_candidate_pairs(
        members, sets.filter("set_id = original"), min_sim
    )
    return _expand_to_duplicates(
        _verify_candidates(materialize(candidates, "set-candidates"), members, min_sim),
        sets,
    )


def generate_candidate_pairs(
    members: DataFrame, sets: DataFrame, min_sim: Fraction
) -> DataFrame:
    """Generate candidate pairs from ``sets (set_id, size)``, as ``small`` and ``large`` set IDs with their sizes."""
    prefixes = materialize(_build_prefixes(members, sets, min_sim), "set-prefixes")
    hot_items = materialize(
        prefixes.groupBy("item").count().filter(f"count > {LARGE_BLOCK_THRESHOLD}"),
        "crowded-items",
    )
    if hot_items.isEmpty():
        return _find_prefix_candidates(prefixes.selectExpr("*", "0 AS hidden"), min_sim)

    hot_prefixes, cold_prefixes = (
        lookup_join(prefixes, hot_items, ["item"], how, spread_by=["set_id"])
        for how in ("left_semi", "left_anti")
    )
    hot_sets = materialize(
        hot_prefixes.groupBy("set_id").agg(*named(hidden="count(*)")), "crowded-sets"
    )
    pairs = _find_prefix_candidates(
        cold_prefixes.join(hot_sets, "set_id", "left").fillna(0, "hidden"), min_sim
    )
    return pairs.union(
        _find_signature_candidates(
            members.join(hot_sets, "set_id", "left_semi"), min_sim
        )
    ).distinct()


def _assign_canonical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's ``size`` and canonical ID ``original``: the smallest ID with the same 128-bit content hash."""
    fingerprint = {
        "size": "count(*)",
        "high": "bit_xor(xxhash64(1, item))",
        "low": "bit_xor(xxhash64(2, item))",
    }
    sets = (
        members.groupBy("set_id")
        .agg(*named(**fingerprint))
        .filter(f"size >= {min_size}")
    )
    canonical_ids = sets.groupBy(*fingerprint).agg(*named(original="min(set_id)"))
    with_canonical = lookup_join(
        sets,
        canonical_ids,
        list(fingerprint),
        spread_by=["set_id"],
        salts=SMALL_SALT_COUNT,
    )
    return with_canonical.select("set_id", "size", "original")


def _build_prefixes(
    members: DataFrame, sets: DataFrame, min_sim: Fraction
) -> DataFrame:
    """Return each set's prefix (rarest items) with its ``size`` and ``rest``, the item count from that band onward."""
    bands = members.groupBy("item").count().selectExpr("item", _FREQUENCY_BAND_SQL)
    banded = lookup_join(
        members, bands, ["item"], spread_by=["set_id"], salts=SMALL_SALT_COUNT
    )
    prefix_bands = (
        banded.groupBy("set_id", "band")
        .agg(*named(rest="sum(count(*)) OVER (PARTITION BY set_id ORDER BY band DESC)"))
        .join(sets.select("set_id", "size"), "set_id")
        .filter(f"rest >= {_ceil_product_sql(min_sim, 'size')}")
    )
    return banded.join(prefix_bands, ["set_id", "band"]).drop("band")


def _find_prefix_candidates(prefixes: DataFrame, min_sim: Fraction) -> DataFrame:
    """Return the pairs that pass the filters. ``hidden`` counts the hot items removed from a set's prefix."""
    # A set shares at least `min_sim` of its items with any match, and a higher fraction with a larger match.
    small_ratio = 2 * min_sim / (1 + min_sim)

    # Similar sets are close in size, so adding the log2 size class to the join key splits each item's block.
    size_class = "length(bin(size))"
    small = prefixes.filter(
        f"rest >= {_ceil_product_sql(small_ratio, 'size')}"
    ).selectExpr(
        "item",
        f"{size_class} AS class",
        "set_id AS small",
        "size AS small_size",
        "rest AS small_rest",
    )
    large = prefixes.selectExpr(
        "item",
        f"explode(sequence({size_class} - {ceil(log2(1 / min_sim))}, {size_class})) AS class",
        "set_id AS large",
        "size AS large_size",
        "rest AS large_rest",
        "hidden",
    )

    suffix = f"greatest({_ceil_product_sql(small_ratio, 'small_size')}, {_ceil_product_sql(min_sim, 'large_size')}) - 1"
    return (
        small.join(large, ["item", "class"])
        .filter(_size_filter_sql(min_sim))
        .groupBy("small", "large", "small_size", "large_size")
        .agg(
            *named(
                best_case=f"least(max(small_rest), max(large_rest), count(*) + {suffix}) + max(hidden)"
            )
        )
        .filter(f"best_case >= {_min_overlap_sql(min_sim)}")
        .drop("best_case")
    )


def _find_signature_candidates(members: DataFrame, min_sim: Fraction) -> DataFrame:
    """Return candidate pairs, one row per shared signature. Adaptive query execution splits skewed signatures."""
    signature_length = (
        int(log(_SIGNATURES_IN_COMMON / _NUM_SIGNATURES) / log(min(min_sim, 0.8))) or 1
    )
    rng = random.Random(0)
    index_samples = (
        rng.sample(range(_NUM_MINHASHES), signature_length)
        for _ in range(_NUM_SIGNATURES)
    )
    index_samples = ", ".join(
        f"array({', '.join(map(str, indices))})" for indices in index_samples
    )
    minhash = ", ".join(
        f"min(xxhash64(hashed, {seed}))" for seed in range(_NUM_MINHASHES)
    )

    hashed = members.selectExpr("set_id", "xxhash64(item) AS hashed")
    sketches = materialize(
        hashed.groupBy("set_id").agg(
            *named(size="count(*)", minima=f"array({minhash})")
        ),
        "minima",
    )
    signatures = sketches.selectExpr(
        "*", f"explode(array({index_samples})) AS choice"
    ).selectExpr(
        "set_id",
        "size",
        f"xxhash64({', '.join(f'minima[choice[{i}]]' for i in range(signature_length))})",
    )
    small, large = (
        signatures.toDF(side, f"{side}_size", "signature")
        for side in ("small", "large")
    )
    pairs = small.join(large, "signature").filter(_size_filter_sql(min_sim))
    return pairs.select("small", "large", "small_size", "large_size")


def _size_filter_sql(min_sim: Fraction) -> str:
    is_ordered = (
        "small_size < large_size OR (small_size = large_size AND small < large)"
    )
    return (
        f"({is_ordered}) AND small_size >= {_ceil_product_sql(min_sim, 'large_size')}"
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, min_sim: Fraction
) -> DataFrame:
    """Return the candidates that meet ``min_sim``, with their exact ``shared`` item count and ``similarity``."""
    return (
        lookup_join(
            members.withColumnRenamed("set_id", "small"),
            candidates,
            ["small"],
            spread_by=["item"],
        )
        .join(
            members.withColumnRenamed("set_id", "large"), ["large", "item"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(*named(shared="count(*)"))
        .filter(f"shared >= {_min_overlap_sql(min_sim)}")
        .selectExpr(
            "small",
            "large",
            "shared",
            "shared / (small_size + large_size - shared) AS similarity",
        )
    )


def _expand_to_duplicates(similar_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to their duplicates, and pair identical sets with each other."""
    self_pairs = sets.filter("set_id != original").selectExpr(
        "original", "original AS same", "size", "1D"
    )
    pairs = materialize(similar_pairs.union(self_pairs.distinct()), "set-pairs")
    left_sets = sets.selectExpr("original AS small", "set_id AS one")
    right_sets = sets.selectExpr("original AS large", "set_id AS other")
    left_expanded = lookup_join(left_sets, pairs, ["small"], spread_by=["one"])
    return (
        lookup_join(left_expanded, right_sets, ["large"], spread_by=["one"])
        .filter("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS set_a",
            "greatest(one, other) AS set_b",
            "shared",
            "similarity",
        )
    )


def _min_overlap_sql(min_sim: Fraction) -> str:
    return _ceil_product_sql(min_sim / (1 + min_sim), "small_size + large_size")


def _ceil_product_sql(ratio: Fraction, size: str) -> str:
    """Build SQL for ``ceil(ratio * size)`` in integer arithmetic, so rounding errors cannot drop a pair."""
    return f"(({size}) * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
