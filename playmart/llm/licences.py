"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

Two sets can only reach a coefficient of ``t`` if their overlap is at least ``t / (2 - t)`` of each set. This
gives a length filter on the templates that a passage can match. It also gives a prefix filter: a matching
passage must contain one of the template's first few bigrams, so only those are indexed. Neither filter drops
a true match. Bigrams are compared by their 64-bit hashes.
"""

import json
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import let, named
from playmart.llm.corpus import ROW_KEY, join_on_row_key, repartition_texts
from playmart.llm.licence_templates import TEMPLATES, LicenceTemplate
from playmart.session import materialize

# Templates are broadcast, so their total size is capped. The full SPDX licence list uses a third of this limit.
MAX_TEMPLATE_CHARACTERS = 16 * 2**20

# Matches "Copyright (c) 2020 Name" up to "All rights", the end of the sentence or the end of the line.
_COPYRIGHT_NOTICE = (
    r"(?:copyright|©)[ (c)©]{0,8}\d{4}[^\n]{0,120}?(?=all rights|\. |\n|$)"
)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Annotate each row of ``docs (doc_id, text, ...)`` with the licences detected in its text.

    Each passage (the full text, a paragraph or a line) is compared with the templates. Both sides are
    normalised by lower-casing, removing copyright notices and non-alphanumeric characters, and respelling
    "licence" as "license". Adds the following columns, replacing any that already exist:

    - ``licences``: sorted licences that are the best match for some passage and score at least ``min_dice``.
    - ``licence`` and ``dice``: the best overall match, or nulls. Ties are broken by longest template, then name.

    Null, empty and single-word texts match no licence. Duplicate rows and rows with null or duplicate ids are
    each evaluated on their own text. Empty input returns an empty result.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    threshold = Fraction(min_dice).limit_denominator(10**4)
    overlap_num, overlap_denom = (threshold / (2 - threshold)).as_integer_ratio()
    template_sets = _build_template_bigram_sets(docs.sparkSession, templates)
    prefix_length = (
        f"size - ({overlap_num}L * size + {overlap_denom - 1}) DIV {overlap_denom} + 1"
    )
    index = template_sets.selectExpr(
        "template",
        "size",
        f"explode(slice(wording, 1, int({prefix_length}))) AS bigram",
    )

    passages = repartition_texts(docs).select(
        *ROW_KEY,
        F.posexplode(_build_passage_bigram_sets(_normalise(F.col("text")))).alias(
            "passage", "bigrams"
        ),
    )
    candidates = (
        passages.withColumn("bigram", F.explode("bigrams"))
        .join(F.broadcast(index), "bigram")
        .filter(
            f"{overlap_num}L * greatest(size, size(bigrams)) <= {overlap_denom}L * least(size, size(bigrams))"
        )
    )
    matches = (
        candidates.join(F.broadcast(template_sets.drop("size")), "template")
        .selectExpr(
            "*",
            "size + size(bigrams) AS total",
            "2L * size(array_intersect(bigrams, wording)) AS shared",
        )
        .filter(f"{threshold.denominator} * shared >= {threshold.numerator}L * total")
        .groupBy(*ROW_KEY, "passage")
        .agg(*named(best="min(struct(-shared / total AS minus_dice, -size, licence))"))
        .groupBy(ROW_KEY)
        .agg(
            *named(
                licence="min(best).licence",
                dice="-min(best).minus_dice",
                licences="sort_array(collect_set(best.licence))",
            )
        )
    )
    annotated_docs = join_on_row_key(docs, materialize(matches, "licences"))
    return annotated_docs.withColumn("licences", F.coalesce("licences", F.array()))


def _build_template_bigram_sets(
    spark: SparkSession, templates: Sequence[LicenceTemplate]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    templates_json = json.dumps(
        [{"template": i, **template._asdict()} for i, template in enumerate(templates)]
    )
    template_array = F.from_json(
        F.lit(templates_json),
        "ARRAY<STRUCT<template: INT, licence: STRING, text: STRING>>",
    )
    words = F.col("words")
    # Longer bigrams are rarer, so sorting them into the indexed prefix keeps the number of candidates low.
    bigrams_with_length = F.transform(
        let(_hash_words(words), _hash_bigrams),
        lambda bigram, i: F.struct(
            F.length(F.concat(words[i], words[i + 1])), bigram.alias("bigram")
        ),
    )
    template_sets = (
        spark.range(1, numPartitions=1)
        .select(F.inline(template_array))
        .withColumn("words", _words(_normalise(F.col("text"))))
        .select(
            "template",
            "licence",
            F.array_distinct(
                F.sort_array(bigrams_with_length, asc=False)["bigram"]
            ).alias("wording"),
        )
    )
    return materialize(
        template_sets.withColumn("size", F.size("wording")), "licence-templates"
    )


def _normalise(text: Column) -> Column:
    without_notices = F.regexp_replace(F.lower(text), _COPYRIGHT_NOTICE, "")
    return F.replace(without_notices, F.lit("licenc"), F.lit("licens"))


def _build_passage_bigram_sets(text: Column) -> Column:
    """Build bigram sets for each line, multi-line paragraph and the full text, splitting and hashing only once."""

    def hash_lines(paragraph: Column) -> Column:
        return F.transform(
            F.split(paragraph, "\n"), lambda line: _hash_words(_words(line))
        )

    def to_bigram_sets(paragraphs: Column) -> Column:
        lines = F.flatten(paragraphs)
        groups = F.when(
            F.size(paragraphs) > 1, F.array_append(paragraphs, lines)
        ).otherwise(paragraphs)
        multiline = F.transform(
            F.filter(groups, lambda group: F.size(group) > 1),
            lambda group: F.flatten(group),
        )
        return F.transform(
            F.concat(lines, multiline),
            lambda hashes: F.array_distinct(_hash_bigrams(hashes)),
        )

    return let(
        F.transform(F.split(text, r"\n[^\p{L}\p{N}\n]*\n"), hash_lines), to_bigram_sets
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^a-z\p{L}\p{N}]"), "")


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_bigrams(hashes: Column) -> Column:
    next_hashes = F.slice(hashes, 2, F.size(hashes))
    return F.transform(
        next_hashes,
        lambda next_hash, i: F.shiftleft(hashes[i], 1).bitwiseXOR(next_hash),
    )
