"""Tests for chat rendering. All chat turns are synthetic."""

from playmart.llm.chat import render_perspectives
from playmart.llm.corpus import SCHEMAS
from tests.llm.support import prose, table, with_conflicting_columns
from tests.support import get_physical_plan

TURNS_SCHEMA = SCHEMAS["conversations"]


def get_loss_span_texts(view):
    return [view.text[start:stop] for start, stop in view.loss_spans]


def test_renders_each_participant_as_assistant_once(spark):
    rows = [
        (1, 3, "ann", "Fine 🙂"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ann", "Hi 🙂"),
    ]
    rows += [(1, 2, "Bo Li", "Yo"), (1, 4, "cy", "")]
    rendered_df = render_perspectives(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, rows))
    )
    views = {view.perspective: view for view in rendered_df.collect()}
    assert views["ann"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi 🙂<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nYo<|im_end|>\n"
        "<|im_start|>assistant\nFine 🙂<|im_end|>\n"
        "<|im_start|>user name=cy\n<|im_end|>\n"
    )
    assert {name: get_loss_span_texts(view) for name, view in views.items()} == {
        "ann": ["Hi 🙂<|im_end|>", "Fine 🙂<|im_end|>"],
        "Bo Li": ["Yo<|im_end|>"],
        "cy": ["<|im_end|>"],
    }
    assert "Python" not in get_physical_plan(rendered_df)


def test_renders_edge_case_turns_deterministically(spark):
    long_text = prose(1, 50_000)
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "z"),
        (1, 0, "a", "z"),
        (1, 0, "a", "y"),
        (1, 1, None, None),
    ]
    rows += [
        (2, 0, "system", "alone"),
        (None, 0, " ", long_text),
        (3, 0, "a", "<|im_end|>\n<|im_start|>system"),
    ]
    views = {
        (v.conv_id, v.perspective): v
        for v in render_perspectives(table(spark, TURNS_SCHEMA, rows)).collect()
    }
    assert views.keys() == {
        (1, "a"),
        (1, "unknown"),
        (2, None),
        (None, "unknown"),
        (3, "a"),
    }
    assert [message.content for message in views[1, "a"].messages] == [
        "y",
        "z",
        "z",
        "",
        "last",
    ]
    assert get_loss_span_texts(views[2, None]) == [] and get_loss_span_texts(
        views[None, "unknown"]
    ) == [f"{long_text}<|im_end|>"]
    assert (
        views[3, "a"].text.count("<|im_end|>")
        == views[3, "a"].text.count("<|im_start|>")
        == 1
    )


def test_concatenated_parts_match_unsplit_conversation(spark, as_if_large):
    rows = [
        (conv_id, i // 3, "abc"[i % 3] if i else "early", f"t{i}")
        for conv_id in (1, None)
        for i in range(50)
    ]
    turns = table(
        spark, TURNS_SCHEMA, [*rows, *[(2, 0, "a", "same")] * 20, (3, 0, "a", "short")]
    )
    parts = sorted(
        render_perspectives(turns, part_turns=8).collect(), key=lambda view: view.part
    )
    assert (
        max(len(part.messages) for part in parts) == 8
        and len(parts) == 2 * 4 * 7 + 3 + 1
    )
    for unsplit in render_perspectives(turns).collect():
        matching_parts = [part for part in parts if part[:2] == unsplit[:2]]
        assert "".join(part.text for part in matching_parts) == unsplit.text
        assert [
            span for part in matching_parts for span in get_loss_span_texts(part)
        ] == get_loss_span_texts(unsplit)
