"""Format conversations as training texts with a loss mask, using only Spark expressions.

Turns are collected and sorted, consecutive turns with the same role are merged into a message, and
the messages are concatenated::

    <s><|role|>user<|text|>Hello<|more|>Anyone?<|end|><|role|>assistant<|text|>Yes<|end|></s>

Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
character of each control string. This prevents turn injection and keeps parsing lossless.
"""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.llm.columns import let, text_or_empty, with_struct_fields
from marginpost.scale.joins import LookupTable
from marginpost.scale.ranking import nulls_last, number_rows

MAX_TURNS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format. ``reserved`` lists other special tokens to escape."""

    begin: str = "<s>"
    before_role: str = "<|role|>"
    before_text: str = "<|text|>"
    between_turns: str = "<|more|>"
    after_text: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self.controls
        prefixes = {"\\", *(control[:1] for control in controls)}
        overlap = any(
            prefixes & set(control[1:]) or control[:1] == "\\" for control in controls
        )
        prefix_conflict = any(a.startswith(b) for a, b in permutations(controls, 2))
        if overlap or prefix_conflict or min(map(len, controls)) < 2:
            raise ValueError(
                "Control strings need two or more characters and no backslash, none may begin with "
                "another, and their first characters may occur nowhere else in them"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings, which must not appear unescaped in a role or text."""
        return astuple(self)[:-1] + self.reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in the text."""
        lookahead = "|".join(map(re.escape, ("\\", *self.controls)))
        prefixes = re.escape(
            "".join(sorted({"\\", *(control[0] for control in self.controls)}))
        )
        return F.regexp_replace(
            text, f"(?=[{prefixes}])(?={lookahead})[{prefixes}]", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Each row is one turn, and duplicates are retained. Turns are ordered by ``turn`` (nulls last),
    then by role and text. A null role is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Conversations longer than ``max_turns`` are split into parts that separate
    tasks format. Concatenating the parts gives exactly the text of the unsplit conversation.

    Returns:
        ``conv_id``, ``part`` (zero-based), ``is_cut`` (whether the conversation was split),
        ``open_role`` (the role of a message continued from the previous part, or null),
        ``n_messages`` (the number of messages starting in the part), ``formatted``, and
        ``loss_spans``: the ``start`` within the part and the ``length``, in code points, of each
        text from the trained role.
    """
    turn = F.when(F.col("side") == 0, F.struct("place", "role", "text"))
    grouped = (
        _split_conversations(turns, max_turns)
        .groupBy("key", "part", "is_cut")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.collect_list(F.when(F.col("side") < 0, F.col("role"))).alias("before"),
            F.collect_list(F.when(F.col("side") > 0, F.col("role"))).alias("after"),
        )
    )
    first_role, last_role = (
        F.try_element_at("turns", F.lit(idx))["role"] for idx in (1, -1)
    )
    boundary_cols = {
        "is_first": F.size("before") == 0,
        "is_last": F.size("after") == 0,
        "open_role": F.when(F.array_contains("before", first_role), first_role),
        "stays_open": F.array_contains("after", last_role),
    }
    # A full final part emits a boundary row for a nonexistent next part, so drop empty parts.
    parts = (
        grouped.filter(F.size("turns") > 0)
        .withColumns(boundary_cols)
        .drop("before", "after")
    )

    def escape_turn(turn: Column) -> Column:
        role, text = (
            template.escape(turn[name]).alias(name) for name in ("role", "text")
        )
        return F.struct(role, text, (turn["role"] == trained_role).alias("is_trained"))

    def render(messages: Column) -> Column:
        return F.struct(
            (F.size(messages) - F.isnotnull("open_role").cast("int")).alias(
                "n_messages"
            ),
            _concat_messages(messages, template).alias("formatted"),
            _loss_spans(messages, template).alias("loss_spans"),
        )

    formatted = with_struct_fields(
        parts, let(_merged(F.transform("turns", escape_turn)), render)
    )
    temp_cols = ("key", "turns", "is_first", "is_last", "stays_open")
    return formatted.select("key.conv_id", "*").drop(*temp_cols)


def parse_turns(
    formatted: Column | str,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | str | None = None,
) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn.

    A part may start mid-message. Parsing such a part without its ``open_role`` raises an error.
    """
    delimiters = map(
        re.escape, (template.before_role, template.before_text, template.after_text)
    )
    message_pattern = F.lit("(?s)" + "(.*?)".join(delimiters))

    def split_message(role: Column, texts: Column) -> Column:
        return F.transform(
            F.split(texts, re.escape(template.between_turns)),
            lambda text: F.struct(
                template.unescape(role).alias("role"),
                template.unescape(text).alias("text"),
            ),
        )

    def parse(conversation: Column) -> Column:
        roles, texts = (
            F.regexp_extract_all(conversation, message_pattern, idx) for idx in (1, 2)
        )
        return F.flatten(F.zip_with(roles, texts, split_message))

    role_error = F.raise_error(
        "A part that begins inside a message needs its open_role"
    )
    role = (
        role_error
        if open_role is None
        else F.coalesce(template.escape(open_role), role_error)
    )
    remainder = F.substr(formatted, F.lit(len(template.between_turns) + 1))
    is_continuation = F.startswith(formatted, F.lit(template.between_turns))
    with_header = F.when(is_continuation, F.concat(_header(role, template), remainder))
    return let(
        F.concat(F.coalesce(with_header, formatted), F.lit(template.after_text)), parse
    )


def extract_loss_text(
    formatted: Column | str,
    loss_spans: Column | str,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span["start"] + 1, span["length"]),
    )
    return template.unescape(F.array_join(span_texts, ""))


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part``, ``is_cut`` and ``side``, computing row numbers only for long conversations.

    A turn has side 0 in its own part. A turn at a split boundary is also copied to the adjacent
    part, as the turn preceding that part (side -1) or following it (side 1).
    """
    df = turns.select(
        F.struct("conv_id").alias("key"),
        nulls_last("turn").alias("place"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    counts = df.groupBy("key").count()
    long_keys = LookupTable(
        counts.filter(F.col("count") > max_turns).select("key"), ["key"], narrow=True
    )
    unsplit_cols = {
        "part": F.lit(0).cast("long"),
        "is_cut": F.lit(False),
        "side": F.lit(0),
    }
    if long_keys.rows.isEmpty():
        return df.withColumns(unsplit_cols)
    numbered = number_rows(
        long_keys.join(df, "place"), ["key"], ["place", "role", "text"]
    )
    idx = F.col("row_no") - 1
    ends_part = (idx + 1) % max_turns == 0
    follows_split = (idx > 0) & (idx % max_turns == 0)
    sides = F.array_compact(
        F.array(F.lit(0), F.when(ends_part, -1), F.when(follows_split, 1))
    )
    exploded = numbered.withColumn("side", F.explode(sides))
    split_cols = {
        "part": F.floor(idx / max_turns) - F.col("side"),
        "is_cut": F.lit(True),
    }
    unsplit = long_keys.join(df, "place", "left_anti").withColumns(unsplit_cols)
    return unsplit.unionByName(exploded.withColumns(split_cols).drop("row_no"))


def _merged(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages with a ``role`` and ``texts``."""
    empty_messages = F.array().cast(
        "array<struct<role: string, texts: array<string>, is_trained: boolean>>"
    )

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        updated_last = last.withField(
            "texts", F.array_append(last["texts"], turn["text"])
        )
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), updated_last
        )
        new_message = F.struct(
            turn["role"].alias("role"),
            F.array(turn["text"]).alias("texts"),
            turn["is_trained"].alias("is_trained"),
        )
        is_same_role = last["role"] == turn["role"]
        return F.when(is_same_role, merged).otherwise(
            F.array_append(messages, new_message)
        )

    return F.aggregate(turns, empty_messages, add_turn)


def _header(role: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.before_role), role, F.lit(template.before_text))


def _concat_messages(messages: Column, template: ChatTemplate) -> Column:
    """Render a part's text, omitting the delimiters that other parts emit."""

    def render_message(message: Column, idx: Column) -> Column:
        continues = (idx == 0) & F.isnotnull("open_role")
        prefix = F.when(continues, template.between_turns).otherwise(
            _header(message["role"], template)
        )
        return F.concat(prefix, F.array_join(message["texts"], template.between_turns))

    return F.concat_ws(
        "",
        F.when(F.col("is_first"), template.begin),
        F.array_join(F.transform(messages, render_message), template.after_text),
        F.when(~F.col("stays_open"), template.after_text),
        F.when(F.col("is_last"), template.end),
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    """Compute the spans of the trained role's texts by accumulating markup and text lengths."""
    delimiter_len = len(
        template.after_text + template.before_role + template.before_text
    )

    def build_segments(message: Column, message_idx: Column) -> Column:
        has_header = (message_idx > 0) | F.isnull("open_role")

        def build_segment(text: Column, idx: Column) -> Column:
            header_len = F.when(
                (idx == 0) & has_header, delimiter_len + F.length(message["role"])
            )
            return F.struct(
                header_len.otherwise(len(template.between_turns)).alias("markup"),
                F.length(text).alias("length"),
                message["is_trained"].alias("is_trained"),
            )

        return F.transform(message["texts"], build_segment)

    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["at"] + segment["markup"]
        span = F.struct(start.alias("start"), segment["length"].alias("length"))
        spans = F.when(segment["is_trained"], F.array_append(acc["spans"], span))
        return _span_accumulator(
            start + segment["length"], spans.otherwise(acc["spans"])
        )

    # A part's first header follows the begin token or a split, so no after_text precedes it.
    begin_len = F.when(F.col("is_first"), len(template.begin)).otherwise(0)
    base_offset = F.when(
        F.isnull("open_role"), begin_len - len(template.after_text)
    ).otherwise(0)
    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    segments = F.flatten(F.transform(messages, build_segments))
    return F.aggregate(
        segments, _span_accumulator(base_offset, empty_spans), add_segment
    )["spans"]


def _span_accumulator(offset: Column, spans: Column) -> Column:
    return F.struct(offset.alias("at"), spans.alias("spans"))
