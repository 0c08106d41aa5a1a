import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from playmart.llm import quality_rules
from playmart.llm.quality_rules import (
    STATISTICS,
    binomial_cdf,
    calibrate_thresholds,
    apply_quality_rules,
    compute_text_statistics,
)
from tests.llm.support import (
    TEXTS_SCHEMA,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LABELS_SCHEMA = "doc_id BIGINT, quality BIGINT"


def statistics_by_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, n_uppercase = sum(map(text.count, "#*$%&|<>")), sum(
        map(str.isupper, text)
    )
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_uppercase,
        len(lines),
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_brute_force_without_python_udfs(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a\x0bb\x0cc\xa0d\x1ce\x85 🙂É <#>",
    ]
    texts += ["x\n\nx\r\nx\n \n x"]
    texts += [
        prose(1, 49),
        prose(1, 50),
        prose(2, 40_000) + " " + prose(2, 9),
        "",
        None,
    ]
    texts += [
        f"{prose(3, 15)} {prose(4, n_filler_words)} {prose(3, 15)}"
        for n_filler_words in (29, 30)
    ]
    texts += [
        "".join(random.Random(seed).choices("abC  \n|", k=300)) for seed in range(20)
    ]
    stats_df = compute_text_statistics(
        with_conflicting_columns(
            table(spark, TEXTS_SCHEMA, [(None, text) for text in texts])
        )
    )
    actual = stats_df.select(*STATISTICS, "base_failed").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        statistics_by_brute_force(text or "") for text in texts
    )
    assert "Python" not in get_physical_plan(stats_df)


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 1), (3, 200), (10, 10), (990, 20_000)]
)
def test_binomial_cdf_matches_exact_value(spark, successes, trials):
    expected = Fraction(
        sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)),
        20**trials,
    )
    actual = (
        spark.range(1)
        .select(binomial_cdf(F.lit(successes), F.lit(trials), 0.05))
        .first()[0]
    )
    assert actual == pytest.approx(float(expected), rel=1e-9)


def test_thresholds_apply_only_to_strata_validated_on_holdout(spark, as_if_large):
    # Each tuple is (stratum, document count, symbol percentage, label).
    doc_specs = [
        ("prose", 3000, 1, 1),
        ("prose", 9000, 40, 0),
        (None, 300, 2, 1),
        (None, 50, 40, 0),
    ]
    doc_specs += [
        ("rare", 20, 1, 1),
        ("rare", 20, 40, 0),
        ("code", 200, 1, 1),
        ("code", 60, 40, 1),
    ]
    docs = [
        (lang, symbol_pct, label)
        for lang, count, symbol_pct, label in doc_specs
        for _ in range(count)
    ]
    schema = "doc_id BIGINT, lang STRING, share BIGINT, quality BIGINT"
    labelled_df = table(
        spark, schema, [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    )
    defaults = {
        **dict.fromkeys(STATISTICS, 0),
        "n_words": 200,
        "word_chars": 1000,
        "base_failed": False,
    }
    stats_df = labelled_df.withColumns(
        {**{k: F.lit(v) for k, v in defaults.items()}, "n_symbols": F.col("share") * 10}
    )
    labels = labelled_df.select("doc_id", "quality")

    dirty_labels = labels.union(labels).union(
        table(spark, LABELS_SCHEMA, [(None, 1), (1, None)])
    )
    thresholds = calibrate_thresholds(stats_df.union(stats_df), dirty_labels)
    by_stratum = {row.stratum: row for row in thresholds.collect()}
    assert by_stratum.keys() == {"prose", None}
    assert by_stratum[None].n_good < 300 and by_stratum[None].p_value == pytest.approx(
        0.95 ** by_stratum[None].n_good
    )
    result = apply_quality_rules(
        with_conflicting_columns(stats_df).withColumn("n_words", F.lit(200)), thresholds
    )
    rejected = (
        result.filter("NOT kept")
        .groupBy("lang", "quality", "broken_rules")
        .count()
        .collect()
    )
    assert to_sorted_tuples(rejected) == to_sorted_tuples(
        [("prose", 0, ["symbols"], 9000), (None, 0, ["symbols"], 50)]
    )


def test_without_labels_only_the_base_rules_apply(spark):
    # Deliberately corrupted synthetic text.
    noisy_text = prose(1, 60).replace(" ", "### ")
    rows = [
        (1, noisy_text, "en"),
        (1, noisy_text, "en"),
        (None, noisy_text, None),
        (2, "too short", "en"),
        (3, None, None),
    ]
    docs = with_conflicting_columns(table(spark, f"{TEXTS_SCHEMA}, lang STRING", rows))
    filtered_df = quality_rules.drop_low_quality(docs, table(spark, LABELS_SCHEMA, []))
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df.select("doc_id", "kept").collect()) == [
        (1, "mine"),
        (1, "mine"),
        (None, "mine"),
    ]
