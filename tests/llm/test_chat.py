"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from grandstand.llm import queries
from grandstand.llm.chat import MARKER_TOKENS, format_chats
from grandstand.llm.chat_template import (
    escape,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from grandstand.operators.frames import create_literal_df
from tests.support import assert_same_rows, physical_plan

CONTROL_STRINGS = ["</s>", "<s>", "<|", "|>", "[INST]", "[/INST]", "<<SYS>>"]
FRAGMENTS = [
    *CONTROL_STRINGS,
    *"<|>&\n😀",
    "&lt;",
    "&amp;",
    "amp;",
    "#124;",
    "&#91;",
    "/s>",
]


def turns(spark, rows):
    df = create_literal_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(["slice", "tokens", "start", "window"], F.lit("extra"))
    )


def generate_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_removes_control_strings_and_round_trips(spark):
    rng = random.Random(1)
    texts = create_literal_df(
        spark, [(generate_edge_case_text(rng),) for _ in range(4000)], "text string"
    )
    escaped = escape(F.col("text"))
    for text, escaped_text, restored in texts.select(
        "text", escaped, unescape(escaped)
    ).collect():
        assert restored == text
        assert not any(control in escaped_text for control in CONTROL_STRINGS)


def test_short_conversation_fits_in_one_window(spark):
    rows = [(1, 2, "assistant", "a 😀</s>"), (1, 0, "system", "s"), (1, 1, "user", "u")]
    windows = format_chats(turns(spark, rows))
    (window,) = windows.collect()
    assert (
        window.text
        == "<|system|>\ns</s>\n<|user|>\nu</s>\n<|assistant|>\na 😀&lt;/s></s>\n"
    )
    assert [window.text[start : start + size] for start, size in window.loss_spans] == [
        "a 😀&lt;/s>"
    ]
    assert "Python" not in physical_plan(windows)


def test_windows_respect_token_budget_and_train_on_each_response_once(spark):
    rng = random.Random(2)
    conversations = {}
    max_tokens = 100
    max_history_tokens = 30
    for conv_id in range(30):
        roles = ["system"] * (conv_id % 2) + ["user", "assistant"] * rng.randrange(
            1, 25
        )
        sizes = [
            rng.choice([0, 1, 5, 10, 20, 45, 150 if i else 9])
            for i in range(len(roles))
        ]
        conversations[conv_id] = [
            (role, rng.choice("abc") * n) for role, n in zip(roles, sizes)
        ]
    rows = [
        (conv_id, 1000 * i, *turn)
        for conv_id, conversation in conversations.items()
        for i, turn in enumerate(conversation)
    ]
    targets = extract_loss_texts(F.col("text"), F.col("loss_spans"))
    windows = format_chats(
        turns(spark, rows), max_tokens, max_history_tokens, F.length("text")
    ).withColumns({"turns": parse_turns(F.col("text")), "targets": targets})

    def count_tokens(chat_turns) -> int:
        return sum(len(text) + MARKER_TOKENS for _, text in chat_turns)

    covered_turns = defaultdict(list)
    n_history_turns = 0
    for window in sorted(windows.collect()):
        all_turns, window_turns = conversations[window.conv_id], [
            tuple(turn) for turn in window.turns
        ]
        n_system = int(all_turns[0][0] == "system" and window.first_turn > 0)
        history, new_turns = (
            window_turns[n_system : window.n_repeated],
            window_turns[window.n_repeated :],
        )
        assert window_turns[:n_system] == all_turns[:n_system]
        assert (
            history == all_turns[window.first_turn - len(history) : window.first_turn]
        )
        assert count_tokens(history) <= max_history_tokens
        assert window.n_tokens == count_tokens(window_turns)
        assert (
            window.n_tokens <= max_tokens
            or sum(role != "system" for role, _ in window_turns) == 1
        )
        assert window.targets == [
            text for role, text in new_turns if role == "assistant"
        ]
        assert window.first_turn == len(covered_turns[window.conv_id])
        covered_turns[window.conv_id] += new_turns
        n_history_turns += len(history)
    assert covered_turns == conversations and n_history_turns > 50


def test_long_conversation_spans_partitions_and_retains_system_turn(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    rows = [(1, 0, "system", "rules")] + [
        (1, i, "assistant", "a" * 20) for i in range(1, 9000)
    ]
    windows = format_chats(turns(session, rows), 100, 30, F.length("text"))
    actual = windows.withColumn("task", F.spark_partition_id()).collect()
    assert all(window.text.startswith("<|system|>\nrules</s>") for window in actual)
    assert sum(len(window.loss_spans) for window in actual) == len(rows) - 1
    assert max(Counter(window.task for window in actual).values()) < len(actual) / 3


def test_edge_case_conversations_round_trip_through_windows(spark):
    rng = random.Random(3)
    roles = ["system", "user", "assistant", "assistant", None, "tool|>\n<", ">"]
    conv_ids = [None, *range(20)]
    turn_numbers = [None, *range(-2, 9)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            role,
            generate_edge_case_text(rng),
        )
        for role in rng.choices(roles, k=200)
    ]
    rows += rows[:9] + [
        (50, 0, "system", "s " * 9000),
        (50, 1, "assistant", "long " * 50_000),
    ]
    rows += [(50, 2, "assistant", None), (51, 0, "system", "alone")]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, unordered in conversations.items():
        ordered = [turn[2:] for turn in sorted(unordered)]
        responses = "".join(text for role, text in ordered if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in ordered)
        expected.append(
            (
                conv_id,
                len(ordered),
                sha256(transcript),
                len(responses),
                sha256(responses),
            )
        )
    digests = queries.compute_chat_digests(turns(spark, rows))
    assert_same_rows(digests.drop("formatted_chars", "n_windows"), expected)


def test_empty_input_returns_no_windows(spark):
    assert format_chats(turns(spark, [])).collect() == []
