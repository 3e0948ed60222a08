"""Tests for chat formatting. All turns, including markup injection attempts, are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from marginpost.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.builders import collect_records
from tests.llm.corpus import LONG_TEXT, get_executed_plan, with_conflicting_columns

BRACE_TEMPLATE = ChatTemplate("{^", "{*", "{:", "{+", "{.", "{$", reserved=())


def make_turns_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def format_and_decode(
    turns_df, template: ChatTemplate = ChatTemplate(), **options
) -> list[dict]:
    decoded_columns = {
        "turns": parse_turns("formatted", template, "open_role"),
        "loss": extract_loss_text("formatted", "loss_spans", template),
    }
    formatted_df = format_conversations(turns_df, template, **options)
    return collect_records(
        formatted_df.withColumns(decoded_columns).orderBy("conv_id", "part")
    )


def spoken(row: dict) -> list[tuple[str, str]]:
    return [(turn["role"], turn["text"]) for turn in row["turns"]]


def test_turns_are_sorted_merged_and_masked(spark):
    rows = [
        (1, 2, "assistant", "B\\"),
        (1, 0, "user", "</s>é"),
        (1, 1, "assistant", "[INST]"),
    ]
    (row,) = format_and_decode(make_turns_df(spark, rows))
    assert row["formatted"] == (
        r"<s><|role|>user<|text|><\/s>é<|end|>"
        r"<|role|>assistant<|text|>[\INST]<|more|>B\\<|end|></s>"
    )
    assert row["n_messages"] == 2
    assert row["loss_spans"] == [{"start": 61, "length": 7}, {"start": 76, "length": 3}]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACE_TEMPLATE])
def test_text_and_role_cannot_inject_markup(spark, template):
    rng = Random(1)
    fragments = [*template.controls, *(control[:-1] for control in template.controls)]
    fragments += [*"\\\\<|>{$ \n\r\U0001f4e6", "s>", "assistant"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 7)
        ]
        for n in range(200)
    ]
    rows = [
        (n, position, *turn)
        for n, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    results = format_and_decode(make_turns_df(spark, rows[::-1]), template)
    assert list(map(spoken, results)) == conversations
    for row, turns in zip(results, conversations):
        assert row["loss"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert sum(map(row["formatted"].count, (template.end, *template.reserved))) == 1


def test_long_conversation_is_split_without_losing_turns(strained_spark):
    turns = [("assistant" if n % 3 else "user", f"turn {n}") for n in range(250)]
    rows = [(1, 10 * n, *turn) for n, turn in enumerate(turns)] + [(2, 0, "user", "Hi")]
    *parts, short_conversation = format_and_decode(
        make_turns_df(strained_spark, rows), max_turns=100
    )
    assert list(map(spoken, parts)) == [turns[:100], turns[100:200], turns[200:]]
    assert all(part["is_cut"] for part in parts) and not short_conversation["is_cut"]


def merge_conversation_parts(parts: list[dict]) -> dict:
    """Return the merged text, message count, loss spans and turns for each conversation."""
    conversations = {}
    for part in parts:
        text, count, spans, turns = conversations.get(part["conv_id"], ("", 0, [], []))
        shifted_spans = [
            (len(text) + span["start"], span["length"]) for span in part["loss_spans"]
        ]
        text, count = text + part["formatted"], count + part["n_messages"]
        conversations[part["conv_id"]] = (
            text,
            count,
            spans + shifted_spans,
            turns + spoken(part),
        )
    return conversations


@pytest.mark.parametrize(
    ("max_turns", "template"), [(1024, ChatTemplate()), (1, BRACE_TEMPLATE)]
)
def test_merged_parts_match_unsplit_conversation(spark, max_turns, template):
    # Synthetic turns: alternating roles, one run spanning all splits, and runs of edge-case roles.
    roles = {
        1: [("user", "assistant")[n % 2] for n in range(max_turns + 1)],
        2: ["assistant"] * (3 * max_turns),
        3: [template.end + "\\"] * (max_turns + 1) + ["assistant"],
        None: [None] * (max_turns + 1)
        + Random(2).choices([None, "user", "assistant"], k=40),
    }
    texts = ["", template.between_turns, "\\", "é\U0001f4e6", "plain"]
    rows = [
        (conv_id, n, role, texts[n % 5])
        for conv_id in roles
        for n, role in enumerate(roles[conv_id])
    ]
    turns_df = make_turns_df(spark, rows)
    parts = format_and_decode(turns_df, template, max_turns=max_turns)
    assert len(parts) == sum(
        -(-len(conv_roles) // max_turns) for conv_roles in roles.values()
    )
    assert merge_conversation_parts(parts) == merge_conversation_parts(
        format_and_decode(turns_df, template, max_turns=len(rows))
    )


def test_parsing_part_that_starts_mid_message_requires_open_role(spark):
    part_df = spark.createDataFrame(
        [("<|more|>made up<|end|></s>",)], "formatted string"
    )
    with pytest.raises(Exception, match="needs its open_role"):
        part_df.select(parse_turns("formatted")).collect()


def test_edge_case_turns_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", LONG_TEXT),
    ]
    assert list(
        map(
            spoken,
            format_and_decode(with_conflicting_columns(make_turns_df(spark, rows))),
        )
    ) == [
        [("assistant", LONG_TEXT)],
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
    ]
    assert format_and_decode(make_turns_df(spark, [])) == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    turns_df = spark.range(9).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'' AS role", "'' AS text"
    )
    plan = get_executed_plan(format_conversations(turns_df))
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "marks", [{"end": "<s>"}, {"end": "<a<"}, {"end": "$"}, {"end": "<\\>"}]
)
def test_rejects_unparseable_template(marks):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(**marks)
