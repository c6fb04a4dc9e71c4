"""Tests for chat event replay and rendering. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from feedloom.llm.chat import (
    EVENT_KINDS,
    audit_rendered,
    replay_events,
    extract_loss_texts,
    render_conversations,
)
from feedloom.llm.chat_templates import CHATML, INSTRUCT, ChatTemplate
from tests.llm.corpus import assert_no_python_udfs, table, with_extra_columns

EVENTS_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def replay(events) -> set[tuple]:
    """Reference implementation: apply events sequentially and return the visible messages."""
    messages, hidden_keys = {}, set()
    for conv_id, _, turn, kind, _, text in sorted(events):
        if kind == "delta":
            messages[conv_id, turn] = messages.get((conv_id, turn), "") + text
            continue
        messages[conv_id, turn] = text
        hidden_keys.discard((conv_id, turn))
        if kind == "delete":
            hidden_keys.add((conv_id, turn))
        elif kind != "message":
            hidden_keys |= {
                key for key in messages if key[0] == conv_id and key[1] > turn
            }
    return {
        (*key, "user", text) for key, text in messages.items() if key not in hidden_keys
    }


def test_replay_matches_reference_for_early_and_late_turns(spark):
    rng = random.Random(2)
    turns = [0, 1, 2, 300, 301, 900]
    events = [
        (
            conv_id,
            seq,
            rng.choice(turns),
            rng.choices(EVENT_KINDS, [3, 9, 1, 1, 1])[0],
            "user",
            f"<{seq}>",
        )
        for conv_id in range(150)
        for seq in range(rng.randint(1, 25))
    ]
    delivered = rng.sample(events + events[::7], len(events + events[::7]))
    assert sorted(
        map(tuple, replay_events(table(spark, delivered, EVENTS_SCHEMA)).collect())
    ) == sorted(replay(events))


def test_replay_handles_nulls_ties_and_unknown_kinds(spark):
    events = [
        *(
            (None, 1, 0, "message", None, None),
            (None, 2, None, "delta", "user", "last"),
        ),
        *(
            (1, None, 0, "message", "user", "a"),
            (1, 5, 0, "delta", None, "c"),
            (1, 5, 0, "delta", None, "b"),
        ),
        *((2, 1, 0, "delta", "user", "y"), (2, 1, 0, "message", "tool", "x")),
        *((2, 2, 0, "typing", "user", "no"), (2, 3, 0, None, "user", "no")),
    ]
    messages_df = replay_events(
        with_extra_columns(table(spark, events, EVENTS_SCHEMA), "rewound_at", "step")
    )
    expected = {
        (None, 0, "", ""),
        (None, None, "user", "last"),
        (1, 0, "user", "abc"),
        (2, 0, "user", "xy"),
    }
    assert set(map(tuple, messages_df.collect())) == expected


def test_renders_expected_text_and_loss_spans(spark):
    messages = [
        (1, 2, "assistant", "é</s>"),
        (1, 1, "user", "a < b [INST]"),
        (1, None, "critic", None),
    ]
    row = render_conversations(
        with_extra_columns(table(spark, messages, MESSAGES_SCHEMA), "part", "body")
    ).first()
    assert (
        row.text
        == "<s>[INST]a < b &#91;INST][/INST]é&#60;/s></s>[ROLE]critic[TEXT][/TEXT]"
    )
    assert list(map(tuple, row.loss_spans)) == [(32, 41, 32, 42)]


@pytest.mark.parametrize("template", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
def test_rendering_round_trips_without_turn_injection(spark, template):
    rng = random.Random(3)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[TEXT]",
        "<|im_end|>",
        "<|im_start|>",
        "&#60;",
        "&#38;",
    ]
    fragments += ["&", "#", "<", "[", "/s>", "INST]", "\n", " ", "\\", "$1", "😀"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "system"]
    conversations = {
        n: [(rng.choice([*roles, random_text()]), random_text()) for _ in range(5)]
        for n in range(200)
    }
    conversations[200] = [("assistant", "long\n" * 200_000)]
    messages = [
        (n, index, *turn)
        for n, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rendered_df = render_conversations(
        table(spark, messages, MESSAGES_SCHEMA), template
    )
    parsed_rows = rendered_df.select(
        "*",
        template.parse(F.col("text")).alias("turns"),
        extract_loss_texts(F.col("text"), F.col("loss_spans"), template),
    ).collect()

    assert len(parsed_rows) == len(conversations)
    for row in parsed_rows:
        assert list(map(tuple, row.turns)) == conversations[row.conv_id]
        assert row[-1] == [
            text for role, text in conversations[row.conv_id] if role == "assistant"
        ]
        for span in row.loss_spans:
            assert (
                row.text[span.start : span.end].encode()
                == row.text.encode()[span.byte_start : span.byte_end]
            )


def test_duplicate_and_tied_turns_are_all_rendered(spark):
    messages = [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")]
    assert (
        render_conversations(table(spark, messages, MESSAGES_SCHEMA)).first().text
        == "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]"
    )


def test_long_conversation_can_be_rendered_in_parts(spark):
    parts_df = render_conversations(
        table(spark, [(1, turn, "user", "x") for turn in range(25)], MESSAGES_SCHEMA),
        turns_per_part=10,
    )
    assert sorted((row.part, row.n_turns) for row in parts_df.collect()) == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    audited_df = audit_rendered(
        render_conversations(replay_events(table(spark, [], EVENTS_SCHEMA)))
    )
    assert_no_python_udfs(audited_df)
    assert audited_df.collect() == []


def test_rejects_unparseable_template():
    with pytest.raises(ValueError, match="of its own"):
        ChatTemplate(
            "", "<a>", ":", "</a>", {"user": ("<u>", "</u>"), "tool": ("<u>", "</t>")}
        )
    with pytest.raises(ValueError, match="escapes"):
        ChatTemplate("", "### ", ":", "</a>")
