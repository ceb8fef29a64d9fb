"""Tests for chat training examples. All conversations are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tests.building import make_df, collect_row_counts
from tests.llm.building import get_executed_plan, with_conflicting_columns
from tickermart.llm.chat import SEGMENT_TURNS, build_chat_examples
from tickermart.llm.chat_template import DEFAULT_TEMPLATE, ChatTemplate

ANGLE_BRACKET_TEMPLATE = ChatTemplate(
    "<|start|>",
    {"user": ("<|user|>", "<|end|>"), "assistant": ("<|bot|>", "<|end|>")},
    ("<|as|>", "<|:|>", "<|end|>"),
)


def turns(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def test_builds_one_example_per_reply_with_full_context(spark):
    messages = [("system", "Be brief."), ("user", "Hi"), ("assistant", "\U0001f600!")]
    messages += [("user", "End?"), ("assistant", "</s>"), ("user", "Bye")]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (2, 0, "user", "Anyone?")
    ]
    examples = build_chat_examples(turns(spark, rows)).rows.orderBy("n_turns").collect()
    context = "<s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]Hi[/INST][REPLY]\U0001f600!</s>"
    assert [
        (row.conv_id, row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples
    ] == [
        (1, 3, context, "\U0001f600!"),
        (1, 5, context + r"[INST]End?[/INST][REPLY]<\/s></s>", r"<\/s>"),
    ]


@pytest.mark.parametrize(
    ("template", "segment_turns"),
    [(DEFAULT_TEMPLATE, SEGMENT_TURNS), (ANGLE_BRACKET_TEMPLATE, 3)],
    ids=["default", "other marks"],
)
def test_text_containing_template_markers_round_trips(spark, template, segment_turns):
    rng = random.Random(0)
    fragments = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "<|end|>",
        "<|bot|>",
        "<",
        "[",
        "\\",
        "/s>",
    ]
    fragments += ["INST]", "|end|>", "$1", "\n", "é"]
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]", "<|:|>", ""]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(1 + n % 7)
        ]
        for n in range(300)
    ]
    rows = [
        (n, turn, *message)
        for n, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    parsed_df = build_chat_examples(
        turns(spark, rows), template, keep_unanswered=True, segment_turns=segment_turns
    ).read_back()
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(parsed_df))
    for messages, row in zip(
        conversations, parsed_df.orderBy("conv_id").collect(), strict=True
    ):
        assert list(map(tuple, row.turns)) == messages
        assert row.trained_text == "".join(
            text for role, text in messages if role == "assistant"
        )


@pytest.mark.parametrize("segment_turns", [SEGMENT_TURNS, 1])
def test_edge_case_turns_are_ordered_deterministically(spark, segment_turns):
    long_text = "[INST] " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "assistant", None),
    ]
    rows += [
        (1, 1, None, "first"),
        (None, 0, "assistant", long_text),
        (None, 0, "assistant", long_text),
    ]
    examples = build_chat_examples(
        turns(spark, rows), keep_unanswered=True, segment_turns=segment_turns
    )
    rows_by_conv_id = {row.conv_id: row for row in examples.read_back().collect()}
    expected = [
        ("", "first"),
        ("assistant", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert list(map(tuple, rows_by_conv_id[1].turns)) == expected
    assert (rows_by_conv_id[None].n_examples, rows_by_conv_id[None].trained_text) == (
        2,
        long_text * 2,
    )


def test_segmentation_preserves_example_text(spark, either_size):
    rng = random.Random(1)
    lengths = {1: 4, 2: 5, 3: 8, 4: 30, None: 9}
    roles = ["user", "assistant"]
    rows = [
        (n, turn, rng.choice(roles), f"<s>{turn}")
        for n, length in lengths.items()
        for turn in range(length)
    ]

    def collect_examples(segment_turns: int) -> dict:
        examples = defaultdict(lambda: ("", ""))
        segments_df = (
            build_chat_examples(turns(spark, rows), segment_turns=segment_turns)
            .written_out()
            .orderBy("segment")
        )
        for row in segments_df.collect():
            text, loss_text = examples[row.conv_id, row.n_turns]
            examples[row.conv_id, row.n_turns] = (
                text + row.text,
                loss_text + row.text[row.loss_start : row.loss_end],
            )
        return examples

    unsegmented = collect_examples(30)
    assert len(unsegmented) == sum(role == "assistant" for _, _, role, _ in rows)
    assert collect_examples(4) == unsegmented


@pytest.mark.parametrize("segment_turns", [7, SEGMENT_TURNS, 1000])
def test_long_and_short_conversations_produce_complete_examples_and_char_counts(
    spark, segment_turns
):
    n_exchanges = {1: 2, None: SEGMENT_TURNS // 2 + 3}
    exchange = "[INST]é[/INST][REPLY]é</s>"
    rows = [
        (n, turn, ("user", "assistant")[turn % 2], "é")
        for n in n_exchanges
        for turn in range(2 * n_exchanges[n])
    ]
    texts = {
        (n, 2 * k): "<s>" + exchange * k
        for n in n_exchanges
        for k in range(1, n_exchanges[n] + 1)
    }
    examples = build_chat_examples(turns(spark, rows), segment_turns=segment_turns)
    assert collect_row_counts(examples.read_back(), "conv_id", "formatted_chars") == {
        (n, sum(len(text) for (conv_id, _), text in texts.items() if conv_id == n)): 1
        for n in n_exchanges
    }
    assert collect_row_counts(examples.written_out()) == {
        (
            *example_key,
            text,
            len(text) - len("é</s>"),
            len(text) - len("</s>"),
            False,
            0,
        ): 1
        for example_key, text in texts.items()
    }


def test_very_long_conversation_has_bounded_row_size_and_keeps_all_replies(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    df = spark.range(60_000).selectExpr(
        "if(id < 20000, 0, id div 4) AS conv_id",
        "id AS turn",
        role_expr,
        "'Hm.' AS text",
    )
    examples = build_chat_examples(df, segment_turns=10)
    stats_df = examples.rows.selectExpr(
        "count(DISTINCT conv_id, n_turns)", "max(n_turns)", "max(length(text))"
    )
    assert collect_row_counts(stats_df) == {
        (30_000, 20_000, len("<s>" + "[INST]Hm.[/INST][REPLY]Hm.</s>" * 5)): 1
    }
    assert examples.segments.count() == 2000


def test_empty_input_produces_no_examples(spark):
    assert build_chat_examples(turns(spark, [])).read_back().collect() == []


def test_rejects_ambiguous_template_markers():
    with pytest.raises(ValueError, match="starts a mark"):
        ChatTemplate(start="<<s>>")
