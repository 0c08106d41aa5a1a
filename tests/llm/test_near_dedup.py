import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from playmart.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from playmart.llm.set_sketch import SetSketch
from tests.llm.support import (
    TEXTS_SCHEMA,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)

SKETCH = SetSketch()


def elements(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def groups_by_brute_force(rows, threshold):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }

    shingles, groups = [get_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            shingles[a]
            and groups[a] != groups[b]
            and len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), doc_shingles, group in zip(rows, shingles, groups):
        ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


def test_merged_sketches_equal_sketch_of_union():
    for left, right in [
        (elements(1, 1), elements(2, 3000)),
        (elements(3, 40), elements(4, 0)),
    ]:
        sketches = SKETCH.sketch([left, right])
        assert np.array_equal(
            SKETCH.merge(*sketches), SKETCH.sketch([np.concatenate([right, left])])[0]
        )


def test_registers_are_truncated_exponential_minima():
    minima = SKETCH.base ** -SKETCH.sketch(
        [elements(seed, 100) for seed in range(50)]
    ).astype(float)
    assert minima.mean() * 100 * SKETCH.rate == pytest.approx(1, abs=0.05)


@pytest.mark.parametrize(
    ("common", "only_left", "only_right"),
    [(170, 15, 15), (100, 100, 0), (17, 2, 1), (0, 50, 50)],
)
def test_joint_estimator_is_unbiased_and_no_noisier_than_register_match_rate(
    common, only_left, only_right
):
    unions = [elements(seed, only_left + common + only_right) for seed in range(200)]
    left = SKETCH.sketch([union[: only_left + common] for union in unions])
    right = SKETCH.sketch([union[only_left:] for union in unions])
    true_jaccard = common / len(unions[0])
    estimates = SKETCH.similarity(
        left, right, np.full(200, only_left + common), np.full(200, only_right + common)
    )
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.std() <= (left == right).mean(axis=1).std() + 0.001


def test_band_width_is_maximal_for_false_negative_rate():
    assert [SKETCH.band_width(similarity, 1e-6) for similarity in (0.8, 0.85, 1.0)] == [
        5,
        6,
        192,
    ]


@pytest.mark.parametrize(
    ("similarity", "block_size"), [(Fraction(85, 100), 2), (Fraction(80, 100), 32)]
)
def test_groups_match_brute_force(spark, as_if_large, similarity, block_size):
    base = prose(1, 120)
    passage = prose(2, 80)
    chain_words = prose(3, 400).split()
    long_text = prose(4, 30_000)
    boundary_words = prose(5, 24).split()
    texts = [
        *(edited(base, seed, 1 + seed % 3) for seed in range(120)),
        *(f"{passage} {prose(100 + seed, 5 + seed % 12)}" for seed in range(90)),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 12)),
        *(" ".join(boundary_words[:length]) for length in (24, 21)),
        *[
            long_text,
            edited(long_text, 0, 20),
            "Two  WORDS",
            "two\twords\n",
            "É a",
            "é a",
            "two",
            None,
            "",
            " \n",
            "",
        ],
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, prose(6, 30)),
        (None, base),
        (None, prose(7, 9)),
        (None, None),
    ]
    docs = with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows))
    groups = find_near_duplicate_groups(docs, float(similarity), block_size=block_size)
    actual = groups.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        groups_by_brute_force(rows, similarity)
    )


def test_keeps_exactly_one_row_per_group(spark):
    text_a = prose(1, 200)
    text_b = prose(2, 200)
    text_c = prose(3, 200)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, edited(text_a, 0, 1)),
        (3, text_b),
        (3, edited(text_b, 0, 1)),
    ]
    rows += [
        (None, text_b),
        (None, text_c),
        (None, text_c),
        (4, None),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(table(spark, TEXTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "kept", "copies").collect()
    ) == to_sorted_tuples((doc_id, "mine", "mine") for doc_id in (1, 3, None, 4, 4, 5))
