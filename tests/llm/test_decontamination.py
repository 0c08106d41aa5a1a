from playmart.llm.corpus import SCHEMAS, read_corpus
from playmart.llm.decontamination import drop_contaminated, find_contamination
from playmart.llm.templates import LITERAL, NAME, NUMBER, UNIT, Canonicaliser
from tests.llm.support import (
    TEXTS_SCHEMA,
    to_sorted_tuples,
    prose,
    table,
    with_conflicting_columns,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{a} walks {x} {u} to school, and {b} walks {y} {u} further than {c}. How far does {d} walk to get there?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Tom", b="Ann", c="Tom", d="Ann", x=3, y="two", u="miles"
)
SHORT_QUESTION = "Which planet has the most moons?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "1 + 2 = 3"),
    (None, prose(9, 20)),
]
BENCHMARK_ITEMS += [
    (6, "小明有三个苹果他吃了一个请问还剩下几个苹果"),
    (7, f"{prose(10, 3)} 1 2 3 4 5 6 7 8 9"),
]


def test_classifies_tokens_regardless_of_punctuation():
    tokens = Canonicaliser()(["If Zoë pays $1,200.50 for 5kg—twelve…", "", "İf"])
    assert tokens.kinds[:9].tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        UNIT,
        NUMBER,
        LITERAL,
        NUMBER,
        UNIT,
        NUMBER,
    ]
    assert tokens.bounds.tolist() == [0, 9, 9, 10]


def test_flags_only_copies_and_consistent_substitutions(spark, as_if_large):
    cases = [
        (1, f"{prose(1, 30)} {ORIGINAL_QUESTION} {prose(2, 30)}", True, [1], False),
        (2, ORIGINAL_QUESTION.upper().replace(" ", "\n "), True, [1], False),
        (
            3,
            QUESTION_TEMPLATE.format(
                a="Zoë", b="Li", c="Zoë", d="Li", x="1,200.5", y=7, u="km"
            ),
            True,
            [1],
            True,
        ),
        (
            4,
            QUESTION_TEMPLATE.format(
                a="Zoë", b="Li", c="Max", d="Eva", x=4, y=7, u="km"
            ),
            False,
            [],
            False,
        ),
        (5, " ".join(ORIGINAL_QUESTION.split()[:12]), False, [], False),
        (6, " ".join(ORIGINAL_QUESTION.split()[:13]), True, [1], False),
        (
            7,
            f"{prose(3, 40_000)} {SHORT_QUESTION.lower()} {ORIGINAL_QUESTION}",
            True,
            [1, 2],
            False,
        ),
        (7, prose(4, 50), False, [], False),
        (8, "which planet has the", False, [], False),
        (9, "most moons 1 + 2 = 3", False, [], False),
        (10, f"题目：{BENCHMARK_ITEMS[-2][1]}？", True, [6], False),
        (11, BENCHMARK_ITEMS[-1][1], True, [7], False),
        *[(None, prose(9, 20), True, [], False)] * 2,
        (12, None, False, [], False),
        (13, "", False, [], False),
    ]
    docs = with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, [case[:2] for case in cases])
    ).coalesce(1)
    actual = find_contamination(
        docs, table(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    )
    actual = actual.select(
        "doc_id", "contaminated", "item_ids", "reparameterised"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (case[0], *case[2:]) for case in cases
    )


def test_empty_benchmark_preserves_all_rows_and_columns(spark):
    docs = with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, [(1, ORIGINAL_QUESTION), (None, None)])
    )
    clean_df = drop_contaminated(docs, table(spark, SCHEMAS["benchmark"], []))
    assert to_sorted_tuples(clean_df.collect()) == to_sorted_tuples(docs.collect())


def test_corpus_contamination_matches_substring_search(spark, data_root):
    docs, benchmark = (
        read_corpus(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "benchmark")
    )
    items = sorted(benchmark.collect())
    actual = find_contamination(docs, benchmark).collect()
    assert any(row.contaminated for row in actual)
    for row in actual:
        text = row.text.casefold()
        assert row.item_ids == [
            item.item_id for item in items if item.text.casefold() in text
        ]
