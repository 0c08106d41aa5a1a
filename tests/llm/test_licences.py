import random

import pytest

from playmart.llm.licence_templates import LICENCE_TEXTS, LicenceTemplate
from playmart.llm.licences import scan_licences
from tests.llm.support import (
    TEXTS_SCHEMA,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)


def test_detects_notices_headers_and_full_licence_texts(spark):
    comment_header = "".join(
        f" * {line}\r\n" for line in LICENCE_TEXTS["Apache-2.0"].splitlines()
    )
    notices = "released under the MIT Licence\nLicensed under CC BY-NC 4.0."
    cases = [
        *((1, text, [licence]) for licence, text in LICENCE_TEXTS.items()),
        (
            2,
            f"MIT License\n\nCopyright (c) 2020 A Made-Up Name\n{LICENCE_TEXTS['MIT'].upper()}",
            ["MIT"],
        ),
        (3, f"/*\r\n{comment_header} */\r\n{prose(1, 500)}", ["Apache-2.0"]),
        (4, f"{prose(2, 40_000)}\n{notices}", ["CC-BY-NC-4.0", "MIT"]),
        (
            5,
            "© 2019-2024 Made-Up Ltd. All Rights Reserved",
            ["LicenseRef-All-Rights-Reserved"],
        ),
        (6, "The pub is licensed under the old rules.", []),
        *[(None, "SPDX-License-Identifier: GPL-2.0", ["GPL-2.0"])] * 2,
        *((7, text, []) for text in (None, "", "MIT")),
    ]
    actual = scan_licences(
        with_conflicting_columns(
            table(spark, TEXTS_SCHEMA, [case[:2] for case in cases])
        )
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.licences) for row in actual
    ) == to_sorted_tuples(cases)
    assert all(
        row.licence in row.licences if row.licences else row.licence is row.dice is None
        for row in actual
    )


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_template_search_matches_brute_force(spark, min_dice):
    rng = random.Random(1)

    def make_text():
        return " ".join(rng.choices(["a", "bb", "ccc", "dddd"], k=rng.randint(2, 16)))

    def get_bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    templates = [LicenceTemplate(f"L{i:02}", make_text()) for i in range(25)]
    rows = [(i, make_text()) for i in range(300)]
    for row in scan_licences(
        table(spark, TEXTS_SCHEMA, rows), templates, min_dice
    ).collect():
        doc_bigrams, candidates = get_bigrams(row.text), [
            (get_bigrams(text), licence) for licence, text in templates
        ]
        neg_dice, _, licence = min(
            (
                -2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams)),
                -len(bigrams),
                name,
            )
            for bigrams, name in candidates
        )
        assert (row.licence, row.dice) == (
            (licence, -neg_dice) if -neg_dice >= min_dice else (None, None)
        )
