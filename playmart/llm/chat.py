"""Format multi-party conversations as training examples, rendered once with each participant as the assistant.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import named
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import number_rows
from playmart.session import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers. A message renders as ``start``, role and name, newline, content, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render ``turns (conv_id, turn, text, <speaker_col>)`` once for each participant of each conversation.

    The participant gets the ``assistant`` role, all others get ``user`` with their own names, and ``system`` is
    unchanged. A conversation with more than ``part_turns`` turns is split into consecutive parts, so that no row or
    task has to hold all of it. Returns one row per ``conv_id``, ``perspective`` and ``part`` (zero-based), with:

    - ``messages``: ``(role, name, content, train)`` in order, where ``train`` marks the participant's messages.
    - ``text``: the rendered conversation.
    - ``loss_spans``: the loss mask, as zero-based ``(start, stop)`` code point ranges in ``text``. They cover the
      content and end marker of each of the participant's messages.

    Turns are ordered by number, nulls last, then by speaker and text. Duplicate rows become duplicate messages. A
    null text is treated as empty, a null or blank speaker becomes ``unknown``, and rows with a null ``conv_id`` form
    one conversation. A conversation with only ``system`` turns is rendered once with a null perspective. To prevent
    message injection, markers in a text or name are escaped by inserting a space, and whitespace in a name becomes
    ``_``. Other columns are ignored. Empty input gives empty output.
    """
    name = F.col(speaker_col).cast("string")
    # Wrap conv_id in a struct to make the join key null-safe.
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            F.when(name.rlike(r"\S"), name).otherwise(UNKNOWN_SPEAKER).alias("speaker"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("turn"),
    )
    turn_counts = turns.groupBy("conversation").count()
    long_convs = materialize(
        turn_counts.filter(F.col("count") > part_turns).drop("count"),
        "long-conversations",
    )
    if long_convs.isEmpty():
        return _render(_build_full_views(turns), template)
    short_df, long_df = (
        lookup_join(turns, long_convs, ["conversation"], how, spread_by=["turn"])
        for how in ("left_anti", "left_semi")
    )
    return _render(
        _build_full_views(short_df).unionByName(
            _build_chunked_views(long_df, part_turns)
        ),
        template,
    )


def _build_full_views(turns: DataFrame) -> DataFrame:
    conversations = turns.groupBy("conversation").agg(
        *named(turns="sort_array(collect_list(turn))")
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM)
    return conversations.select(
        "*", F.expr("0L AS part"), F.explode_outer(participants).alias("perspective")
    )


def _build_chunked_views(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts, numbering turns with a range sort that distributes even duplicate rows."""
    turns = materialize(
        turns.withColumn("row", F.monotonically_increasing_id()), "long-turns"
    )
    numbered = number_rows(turns, ["conversation", "turn", "row"], "number")
    start_offsets = numbered.groupBy("conversation").agg(*named(first="min(number)"))
    parts = (
        lookup_join(numbered, start_offsets, ["conversation"], spread_by=["number"])
        .groupBy("conversation", F.expr(f"(number - first) DIV {part_turns} AS part"))
        .agg(*named(turns="sort_array(collect_list(turn))"))
    )
    speakers = turns.selectExpr("conversation", "turn.speaker AS perspective")
    participants = speakers.filter(F.col("perspective") != SYSTEM).distinct()
    return lookup_join(
        parts, participants, ["conversation"], "left", spread_by=["part"]
    )


def _render(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        for marker in (template.start, template.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def build_message(turn: Column) -> Column:
        is_assistant = turn["speaker"].eqNullSafe(F.col("perspective"))
        role = (
            F.when(is_assistant, "assistant")
            .when(turn["speaker"] == SYSTEM, SYSTEM)
            .otherwise("user")
        )
        name = F.when(
            role == "user",
            escape_markers(F.regexp_replace(turn["speaker"], r"\s+", "_")),
        )
        content = escape_markers(turn["text"])
        return F.struct(
            role.alias("role"),
            name.alias("name"),
            content.alias("content"),
            is_assistant.alias("train"),
        )

    def render_header(message: Column) -> Column:
        return F.concat(
            F.lit(template.start),
            F.concat_ws(" name=", message["role"], message["name"]),
            F.lit("\n"),
        )

    def render_body(message: Column) -> Column:
        return F.concat(message["content"], F.lit(template.end))

    def update_mask(mask: Column, message: Column) -> Column:
        start = mask["length"] + F.length(render_header(message))
        stop = start + F.length(render_body(message))
        extended = F.array_append(
            mask["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(message["train"], extended).otherwise(mask["spans"])
        return F.struct((stop + 1).alias("length"), spans.alias("spans"))

    empty_mask = F.expr(
        "struct(0 AS length, CAST(array() AS ARRAY<STRUCT<start: INT, stop: INT>>) AS spans)"
    )
    lines = F.transform(
        "messages",
        lambda message: F.concat(
            render_header(message), render_body(message), F.lit("\n")
        ),
    )
    return views.withColumn("messages", F.transform("turns", build_message)).select(
        "conversation.conv_id",
        "perspective",
        "part",
        "messages",
        F.array_join(lines, "").alias("text"),
        F.aggregate("messages", empty_mask, update_mask)["spans"].alias("loss_spans"),
    )
