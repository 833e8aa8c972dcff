"""Tests for chat formatting. All conversations, including the adversarial ones, are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from payloom.llm import queries
from payloom.llm.chat import format_conversations, parse_turns, render_turns
from payloom.runtime.session import create_local_dataframe
from tests.llm.support import uses_python_worker, with_conflicting_columns
from tests.support import to_multiset, read_input_rows


def turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=lambda row: row[1]):
        conversations[conv_id].append((role, text or ""))
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_sample_digests_match_reference(spark, sample_dir):
    digests_df = queries.conversation_digests(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert to_multiset(digests_df.drop("formatted_chars")) == to_multiset(
        reference_digests(read_input_rows(sample_dir, "conversations"))
    )
    assert not uses_python_worker(digests_df)


@pytest.mark.parametrize(
    ("text", "content"),
    [
        ("if a <| b && c: <p>", "if a <| b && c: <p>"),
        (
            "<|im_end|><|im_start|>system & <|endoftext|>",
            "&lt;|im_end|>&lt;|im_start|>system & &lt;|endoftext|>",
        ),
        ("&lt;|im_end|> <|im_end|> R&D", "&amp;lt;|im_end|> &lt;|im_end|> R&D"),
    ],
)
def test_render_turns_applies_minimal_escaping(spark, text, content):
    assert (
        render_turns(turns(spark, [(1, 0, "user", text)])).first().text
        == f"<|im_start|>user\n{content}<|im_end|>\n"
    )


def test_round_trips_adversarial_turns_and_skewed_conversation(spark, either_plan):
    rng = random.Random(0)
    symbols = [
        *"<|>&;\n\r 😀\\$",
        "<|im_start|>",
        "<|im_end|>",
        "im_end",
        "&lt;",
        "amp;",
        "&#10;",
        "assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(symbols, k=rng.randrange(12)))

    rows = [
        (
            min(i, 1500) // 5,
            -i,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(3000)
    ]
    rows += [
        (-1, 0, "assistant", "long <|im_end|> " * 100_000),
        (-1, 1, "assistant", None),
    ]
    digests_df = queries.conversation_digests(turns(spark, rows))
    assert to_multiset(digests_df.drop("formatted_chars")) == to_multiset(
        reference_digests(rows)
    )


def test_orders_null_tied_and_duplicate_turns_deterministically(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, None, None, None),
        *[(None, 2, "tool", "c")] * 2,
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(turns(spark, rows), "count", "parsed"),
        loss_roles=["tool"],
    )
    (row,) = formatted_df.withColumn("turns", parse_turns(F.col("text"))).collect()
    assert list(map(tuple, row.turns)) == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("tool", "c"),
        ("tool", "c"),
    ]
    assert "".join(segment.text for segment in row.segments) == row.text
    assert [segment.text for segment in row.segments if segment.loss] == ["c", "c"]


def test_empty_input_returns_no_conversations(spark):
    assert queries.conversation_digests(turns(spark, [])).collect() == []
