"""Test chat snapshot deduplication against a brute-force reference. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from lexikin.llm import chats, queries
from lexikin.llm.chats import ChatTemplate, format_chats, maximal_conversations
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan, temporary_conf, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def rendered(messages) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


@pytest.fixture
def short_stretches(spark):
    """Force 40 range partitions regardless of the number of messages."""
    with (
        temporary_conf(spark, "spark.sql.shuffle.partitions", "40"),
        temporary_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def test_renders_only_maximal_conversations_across_parts(spark, short_stretches):
    rng = random.Random(4)
    logs = {0: [("user", "hi")]}
    for conv_id in range(1, 250):
        parent_log = logs[rng.randrange(conv_id)]
        new_turns = [
            (rng.choice(["user", "assistant"]), rng.choice("ab😀")) for _ in range(4)
        ]
        logs[conv_id] = (
            parent_log[: rng.randint(1, 12)] + new_turns[: rng.randint(0, 4)]
        )
    logs[250] = logs[249][::-1]
    rows = [
        (conv_id, conv_id % 5 + 2 * n, *message)
        for conv_id, log in logs.items()
        for n, message in enumerate(log)
    ]
    rng.shuffle(rows)
    formatted_df = format_chats(
        with_conflicting_columns(table(spark, SCHEMA, rows + rows[:99])), max_turns=6
    )

    texts = defaultdict(str)
    trained_texts = defaultdict(list)
    stats = {}
    for row in sorted(formatted_df.collect()):
        assert row.text.count("<|im_start|>") == min(row.n_turns - 6 * row.part, 6)
        texts[row.conv_id] += row.text
        trained_texts[row.conv_id] += [
            row.text[start:end] for start, end in row.trained_spans
        ]
        stats[row.conv_id] = (row.n_turns, row.n_copies)
    expected = {
        conv_id: log
        for conv_id, log in logs.items()
        if not any(
            other[: len(log)] == log and (len(other) > len(log) or other_id < conv_id)
            for other_id, other in logs.items()
        )
    }
    assert 30 < len(expected) < 200
    assert texts == {conv_id: rendered(log) for conv_id, log in expected.items()}
    for conv_id, log in expected.items():
        assert stats[conv_id] == (len(log), list(logs.values()).count(log))
        assistant_texts = [
            f"{text}<|im_end|>\n" for role, text in log if role == "assistant"
        ]
        assert trained_texts[conv_id] == assistant_texts
    assert not any(
        operator in physical_plan(formatted_df)
        for operator in ("Python", "Arrow", "Cartesian")
    )


def test_returns_one_row_per_conversation_regardless_of_turn_numbers(spark):
    turn_numbers = {
        1: [1023, 1024],
        2: [1_700_000_000_000, 1_700_000_004_000],
        3: range(-5, 2995),
    }
    logs = {
        conv_id: [
            (["user", "assistant"][n % 2], f"{conv_id} {n}") for n in range(len(turns))
        ]
        for conv_id, turns in turn_numbers.items()
    }
    rows = [
        (n, turn, *message)
        for n in logs
        for turn, message in zip(turn_numbers[n], logs[n])
    ]
    formatted_df = format_chats(table(spark, SCHEMA, rows)).select(
        "conv_id", "part", "text"
    )
    assert_rows_equal(
        formatted_df, [(conv_id, 0, rendered(log)) for conv_id, log in logs.items()]
    )


def test_splits_large_conversations_across_partitions_regardless_of_turn_numbers(
    spark, short_stretches
):
    texts = sorted(
        map(str, range(2000)), key=lambda text: sha256(text.encode()).digest()
    )
    null_turn_rows = [(1, None, "user", text) for text in texts]
    timestamped_rows = [
        (2, 1_700_000_000_000 + 5000 * n, "user", text)
        for n, text in enumerate(texts[:-1])
    ]
    turns_df = table(spark, SCHEMA, null_turn_rows + timestamped_rows)

    sizes_df = (
        chats._compute_prefix_hashes(chats._normalize_messages(turns_df))
        .groupBy("conv_id", "stretch")
        .count()
    )
    assert sizes_df.count() <= 41 and sizes_df.filter("count > 200").isEmpty()
    parts = [
        rendered(("user", text) for text in texts[n : n + 500])
        for n in range(0, 2000, 500)
    ]
    formatted_df = format_chats(turns_df, max_turns=500).select(
        "conv_id", "part", "text"
    )
    assert_rows_equal(
        formatted_df, [(1, part, text) for part, text in enumerate(parts)]
    )


def test_handles_nulls_tied_turns_and_long_texts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, None, None),
        (1, None, "system", "100%s"),
        (2, 0, "user", "ab"),
        (2, 0, "assistant", "c"),
        (3, 0, "usera", "b"),
        (4, 2**62, "user", long_text),
        (None, 0, "user", "of no conversation"),
    ]
    formatted_df = format_chats(
        table(spark, SCHEMA, rows), ChatTemplate("[%s]", ";", ("user",))
    )
    expected = [
        (1, "[system]100%s;[unknown];", []),
        (2, "[assistant]c;[user]ab;", [(19, 22)]),
        (3, "[usera]b;", []),
        (4, f"[user]{long_text};", [(6, 2_000_007)]),
    ]
    assert_rows_equal(formatted_df.select("conv_id", "text", "trained_spans"), expected)


def test_empty_input_returns_no_conversations(spark):
    assert maximal_conversations(table(spark, SCHEMA, [])).isEmpty()


def test_query_renders_sample_conversations(spark, small_dir):
    logs = defaultdict(list)
    turns = read_table_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        logs[conv_id].append((role, text))
    texts = set(map(rendered, logs.values()))
    expected = [
        (a,) for a in texts if not any(b != a and b.startswith(a) for b in texts)
    ]
    assert_rows_equal(
        queries.formatted_chats(spark, small_dir).select("text"), expected
    )
