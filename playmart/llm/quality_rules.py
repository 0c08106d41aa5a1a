"""Heuristic quality filters with thresholds calibrated to bound the false rejection rate.

Labelled documents are split into training and holdout sets by a hash of their id. The training set yields a few
candidate threshold sets, from strict to lenient. Each candidate is then tested on the holdout set, per stratum,
against the null hypothesis that its false rejection rate exceeds the target. P-values come from the exact binomial
tail, and a Bonferroni correction over all tests controls the family-wise error rate (Angelopoulos et al., "Learn
then Test", 2021). Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import let, named, get_unique_column_name
from playmart.llm.corpus import clean_quality_labels
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import keep_first
from playmart.operators.sizing import repartition_if_small
from playmart.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

# The metric for each rule, from 0 to 1. A document fails a rule if its metric exceeds the threshold.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
    "long_words": "1 - try_divide(n_words, word_chars)",
}

# Cost of rejecting a good document relative to keeping a bad one, for each candidate threshold set.
_REJECTION_COSTS = (2, 8, 32)

_BITMAP_CELLS = 2**17


@dataclass(frozen=True)
class CalibrationTarget:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    The bound applies to documents that pass the base rules and assumes the labelled ones are a random sample.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns and ``base_failed``, computed over the full ``text`` without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` those in
    ``#*$%&|<>`` and ``n_capitals`` the uppercase letters. ``n_lines`` counts non-blank lines and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a repeated trigram.
    ``base_failed`` is true if there are fewer than 50 words, or if over half of them are in repeated trigrams.

    Null text is treated as empty, so it gets all zeros and fails. Existing columns with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    words_col, trigrams_col, stats_col = (
        get_unique_column_name(docs, name)
        for name in ("words", "windows", "statistics")
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return (
        repartition_if_small(docs)
        .withColumn(words_col, F.array_remove(F.split(text, r"\s"), ""))
        .withColumn(trigrams_col, _hash_trigrams(F.col(words_col)))
        # explode() forces a single evaluation. A filter on a plain column would inline and recompute the expression.
        .withColumn(
            stats_col,
            F.explode(
                F.array(
                    _build_statistics_column(
                        text, F.col(words_col), F.col(trigrams_col)
                    )
                )
            ),
        )
        .withColumns(
            {
                statistic: F.col(stats_col)[statistic].cast("long")
                for statistic in STATISTICS
            }
        )
        .withColumn("base_failed", F.expr(base_failed))
        .drop(words_col, trigrams_col, stats_col)
    )


def calibrate_thresholds(
    stats: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    target: CalibrationTarget = CalibrationTarget(),
) -> DataFrame:
    """Select the strictest thresholds that meet ``target`` in each stratum.

    ``stats`` is the output of ``compute_text_statistics``, and ``labels`` has columns ``(doc_id, quality)``.

    Returns ``stratum`` (as a string), ``cutoffs`` (integer percentages, in ``RULES`` order) and the test results:
    ``n_good`` holdout documents, ``n_rejected`` of them and the ``p_value``. Strata with too few labels to reach
    significance are omitted. Null is treated as its own stratum. Rows are deduplicated by id, and null or
    conflicting labels are ignored.
    """
    passing = stats.filter("NOT base_failed").select(
        "doc_id",
        F.col(stratum_col).cast("string").alias("stratum"),
        _compute_rule_percentages().alias("percents"),
    )
    labelled = keep_first(
        passing.join(clean_quality_labels(labels), "doc_id"),
        ["doc_id"],
        "stratum, percents",
    )
    labelled = materialize(
        labelled.withColumn("holdout", F.expr("pmod(xxhash64(doc_id), 3) > 0")),
        "labelled",
    )

    candidates = F.lit(_propose_thresholds(labelled.filter("NOT holdout")))
    test_results = (
        labelled.filter("holdout AND good")
        .select(
            "stratum", "percents", F.posexplode(candidates).alias("leniency", "cutoffs")
        )
        .groupBy("stratum", "leniency", "cutoffs")
        .agg(
            F.count("*").alias("n_good"),
            F.count_if(
                F.size(_get_failed_rules(F.col("percents"), F.col("cutoffs"))) > 0
            ).alias("n_rejected"),
        )
        .withColumn(
            "p_value",
            binomial_cdf(
                F.col("n_rejected"), F.col("n_good"), target.max_false_rejection
            ),
        )
    )
    test_results = materialize(test_results, "trials")
    significant = test_results.filter(
        F.col("p_value") * test_results.count() <= 1 - target.confidence
    )
    return materialize(
        keep_first(significant, ["stratum"], "leniency").drop("leniency"), "cutoffs"
    )


def apply_quality_rules(
    stats: DataFrame, thresholds: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Add ``broken_rules`` and ``kept`` to the output of ``compute_text_statistics``.

    ``kept`` is true if a row passes the base rules and every calibrated rule. Strata without calibrated thresholds
    use only the base rules. A metric equal to its threshold passes. Duplicate rows get the same result, empty
    input gives empty output, and existing columns with these two names are replaced.
    """
    join_key = get_unique_column_name(stats, "stratum_key")
    thresholds_col = get_unique_column_name(stats, "own_cutoffs")
    # Wrap the join key in a struct for a null-safe join, so the null stratum also gets its thresholds.
    lookup = thresholds.select(
        F.struct("stratum").alias(join_key), F.col("cutoffs").alias(thresholds_col)
    )
    keyed = stats.withColumn(
        join_key, F.struct(F.col(stratum_col).cast("string").alias("stratum"))
    )
    return (
        lookup_join(
            keyed, lookup, [join_key], "left", spread_by=["doc_id", "word_chars"]
        )
        .withColumn(
            "broken_rules",
            _get_failed_rules(_compute_rule_percentages(), F.col(thresholds_col)),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop(join_key, thresholds_col)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    target: CalibrationTarget = CalibrationTarget(),
) -> DataFrame:
    """Calibrate thresholds on ``docs`` and return the rows that pass the quality rules, with the input columns."""
    rows = docs.select(
        "doc_id",
        "text",
        F.col(stratum_col).alias("stratum"),
        F.struct("*").alias("document"),
    )
    thresholds = calibrate_thresholds(
        compute_text_statistics(_prefilter_labelled(rows.drop("document"), labels)),
        labels,
        "stratum",
        target,
    )
    return (
        apply_quality_rules(compute_text_statistics(rows), thresholds, "stratum")
        .filter("kept")
        .select("document.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability ``P(X <= successes)``, computing each term in log space."""
    log_odds = F.log(F.lit(probability / (1 - probability)))

    def add_term(acc: Column, k: Column) -> Column:
        next_log_term = acc["log_term"] + F.log((trials - k) / (k + 1)) + log_odds
        return F.struct(
            next_log_term.alias("log_term"),
            (acc["total"] + F.exp(acc["log_term"])).alias("total"),
        )

    initial = F.struct(
        (trials * F.log1p(F.lit(-probability))).alias("log_term"),
        F.lit(0.0).alias("total"),
    )
    return F.aggregate(F.sequence(F.lit(0), successes), initial, add_term)["total"]


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter to labelled rows with a bounded broadcast bitmap to avoid shuffling text. May keep false positives."""
    cell = f"pmod(xxhash64(bigint(doc_id)), {_BITMAP_CELLS})"
    bit = "pmod(hash(bigint(doc_id)), 64)"
    bitmap = labels.groupBy(*named(cell=cell)).agg(
        *named(bits=f"bit_or(shiftleft(1L, {bit}))")
    )
    return docs.join(
        F.broadcast(bitmap),
        F.expr(f"cell = {cell} AND getbit(bits, {bit}) = 1"),
        "left_semi",
    )


def _propose_thresholds(labelled: DataFrame) -> list[list[int]]:
    """Build one candidate threshold set per rejection cost, greedily tightening one rule at a time from 100.

    A step's gain counts only documents that still pass the candidate, so a redundant rule stays disabled and
    causes no false rejections.
    """
    candidates = [[100] * len(RULES) for _ in _REJECTION_COSTS]
    while steps := _find_best_steps(labelled, candidates).collect():
        for leniency, rule, threshold in steps:
            candidates[leniency][rule] = threshold
    return candidates


def _find_best_steps(labelled: DataFrame, candidates: list[list[int]]) -> DataFrame:
    """For each candidate that can improve, return the highest-gain rule and the median of its best thresholds."""
    cost = f"array{_REJECTION_COSTS}[leniency]"
    gains = (
        labelled.select(
            "*", F.posexplode(F.lit(candidates)).alias("leniency", "cutoffs")
        )
        .filter(F.size(_get_failed_rules(F.col("percents"), F.col("cutoffs"))) == 0)
        .selectExpr("leniency", "good", "posexplode(percents) AS (rule, percent)")
        .filter("percent > 0")
        .groupBy("leniency", "rule", "percent")
        .agg(*named(n_good="count_if(good)", n_bad="count_if(NOT good)"))
        .repartition("leniency")
        .withColumn("cutoff", F.expr("explode(sequence(0, percent - 1))"))
        .groupBy("leniency", "rule", "cutoff")
        # Add-one smoothing on the good count keeps a few bad outliers from enabling a rule.
        .agg(*named(gain=f"sum(n_bad) - {cost} * (sum(n_good) + 1)"))
    )
    return (
        gains.filter("gain > 0")
        .groupBy("leniency", "rule", "gain")
        .agg(*named(cutoff="int(percentile_disc(0.5) WITHIN GROUP (ORDER BY cutoff))"))
        .groupBy("leniency")
        .agg(*named(best="min(struct(-gain, rule, cutoff))"))
        .select("leniency", "best.rule", "best.cutoff")
    )


def _compute_rule_percentages() -> Column:
    """Return the rule metrics as integer percentages, rounded up. The inner round removes floating-point error."""
    return F.array(
        *(
            F.expr(f"int(ceil(round(100 * coalesce({ratio}, 0), 9)))")
            for ratio in RULES.values()
        )
    )


def _get_failed_rules(percentages: Column, thresholds: Column) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(percentages[i] > thresholds[i], name)
                for i, name in enumerate(RULES)
            )
        )
    )


def _build_statistics_column(
    text: Column, words: Column, trigram_hashes: Column
) -> Column:
    def build_struct(lines: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
            _count_repeated_words(words, trigram_hashes).alias("n_repeat_words"),
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")), build_struct
    )


def _hash_trigrams(words: Column) -> Column:
    """Return the word trigrams as sorted longs, with the hash in the high 32 bits and the position in the low 32."""

    def pack_trigrams(word_hashes: Column) -> Column:
        def pack_trigram(third_hash: Column, pos: Column) -> Column:
            mixed = third_hash.bitwiseXOR(
                F.shiftright(word_hashes[pos + 1], 16)
            ).bitwiseXOR(F.shiftright(word_hashes[pos], 32))
            # Spark only sorts primitives without boxing when the elements are non-nullable.
            return F.coalesce(F.shiftleft(mixed, 32).bitwiseOR(pos), F.lit(0))

        return F.transform(F.slice(word_hashes, 3, F.size(words)), pack_trigram)

    return F.sort_array(
        let(F.transform(words, lambda word: F.xxhash64(word)), pack_trigrams)
    )


def _count_repeated_words(words: Column, trigram_hashes: Column) -> Column:
    """Count words covered by repeated trigrams. Only trigrams that share a hash are re-sorted and compared as text."""

    def has_duplicate_hash(packed: Column, i: Column) -> Column:
        prev_diff, next_diff = (
            F.shiftright(packed.bitwiseXOR(F.get(trigram_hashes, i + step)), 32)
            for step in (-1, 1)
        )
        return (prev_diff == 0) | (next_diff == 0)

    def get_trigram(pos: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, pos + 1, 3), " ").alias("words"),
            pos.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_words, next_words = (
                F.get(trigrams, i + step)["words"] for step in (-1, 1)
            )
            return (prev_words == trigram["words"]) | (next_words == trigram["words"])

        starts = F.filter(trigrams, is_duplicate)["at"]
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(starts, lambda pos: F.sequence(pos, pos + 2)))
            )
        )

    candidate_starts = F.transform(
        F.filter(trigram_hashes, has_duplicate_hash),
        lambda packed: packed.bitwiseAND(2**31 - 1).cast("int"),
    )
    return let(
        F.sort_array(F.transform(candidate_starts, get_trigram)), count_covered_words
    )
