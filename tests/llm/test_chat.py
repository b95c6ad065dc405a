"""Example-based and round-trip tests for chat formatting. All turns are synthetic."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from loadledger.llm.chat import format_conversations, parse_turns, text_under_mask
from tests.llm.corpora import as_on_a_cluster, table

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    loss_text = text_under_mask(F.col("formatted"), F.col("loss_spans"))
    return formatted_df.withColumns(
        {"turns": parse_turns(F.col("formatted")), "trained": loss_text}
    )


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    turns = [
        (1, 3, "assistant", "<|im_end|>"),
        (1, 0, "user", "📦?"),
        (1, 2, "assistant", "né"),
        (1, 1, "user", None),
    ]
    (row,) = format_conversations(table(spark, turns, CONVERSATION_SCHEMA)).collect()
    assert row.formatted == (
        "<|im_start|>user\n📦?<|im_sep|><|im_end|>\n<|im_start|>assistant\nné<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "né",
        "<\\|im_end|>",
    ]


def test_round_trip_preserves_adversarial_roles_and_texts(spark):
    rng = random.Random(3)
    parts = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|nl|>",
        "|im_end|>",
        "é",
        "$1",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randint(0, 6)))

    def generate_role():
        return rng.choice(
            ["user", "assistant", "assistant", generate_adversarial_text()]
        )

    turns = [
        (conv_id, turn, generate_role(), generate_adversarial_text())
        for conv_id in range(300)
        for turn in range(rng.randint(1, 6))
    ]
    turns.append((300, 0, "assistant", "long é " * 200_000))
    actual = {
        row.conv_id: row
        for row in parse_formatted_chats(
            format_conversations(table(spark, turns[::-1], CONVERSATION_SCHEMA))
        ).collect()
    }
    for conv_id, rows in groupby(turns, lambda row: row[0]):
        expected_turns = [row[2:] for row in rows]
        assert actual[conv_id].turns == expected_turns
        assert actual[conv_id].trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


def test_handles_nulls_ties_and_duplicates(spark):
    turns = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    (row,) = parse_formatted_chats(
        format_conversations(
            table(spark, [*turns, (None, -5, "system", "s")], CONVERSATION_SCHEMA)
        )
    ).collect()
    assert (row.conv_id, row.trained) == (None, "")
    assert row.turns == [
        ("", ""),
        ("system", "s"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]


def test_splits_large_conversation_into_segments(spark):
    turns = [
        (7, turn, "assistant" if turn % 3 else "user", str(turn))
        for turn in range(2_000)
    ]
    rows = (
        parse_formatted_chats(
            format_conversations(table(spark, turns, CONVERSATION_SCHEMA))
        )
        .orderBy("segment")
        .collect()
    )
    assert [len(row.turns) for row in rows] == [512, 512, 512, 464]
    assert [turn for row in rows for turn in row.turns] == [turn[2:] for turn in turns]


def test_merges_turns_across_turn_number_gaps(spark):
    turns = [(1, 1_000, "user", "a"), (1, 1_700_000_000, "user", "b")]
    (row,) = format_conversations(table(spark, turns, CONVERSATION_SCHEMA)).collect()
    assert (row.segment, row.formatted) == (
        0,
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n",
    )


def test_segments_skewed_null_id_with_duplicate_turn_numbers(spark):
    skewed_turns = [(None, None, "user", "again")] * 25 + [
        (None, 0, "assistant", f"{n:02}") for n in range(20)
    ]
    other_turns = [
        (conv_id, turn, "user", "x") for conv_id in (10, 11) for turn in range(conv_id)
    ]
    with as_on_a_cluster(spark):
        formatted_df = format_conversations(
            table(spark, other_turns + skewed_turns[::-1], CONVERSATION_SCHEMA),
            turns_per_segment=10,
        )
        rows = (
            parse_formatted_chats(formatted_df).orderBy("conv_id", "segment").collect()
        )
    segment_sizes = [(row.conv_id, row.segment, len(row.turns)) for row in rows]
    assert segment_sizes == [
        *((None, n, 10) for n in range(4)),
        (None, 4, 5),
        (10, 0, 10),
        (11, 0, 10),
        (11, 1, 1),
    ]
    assert [turn for row in rows[:5] for turn in row.turns] == [
        turn[2:] for turn in skewed_turns
    ]


def test_handles_empty_input_and_plans_one_shuffle_without_python_udfs(spark, capsys):
    assert (
        parse_formatted_chats(
            format_conversations(table(spark, [], CONVERSATION_SCHEMA))
        ).collect()
        == []
    )
    parse_formatted_chats(
        format_conversations(table(spark, [(1, 0, "user", "a")], CONVERSATION_SCHEMA))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
