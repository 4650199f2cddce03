"""All chat turns here are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tundish.llm.chat import drop_prefix_conversations, apply_chat_template


def create_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return create_df(spark, schema, rows).repartition(3)


@pytest.mark.parametrize("part_turns", [3, 1_024])
def test_drops_prefix_and_duplicate_conversations(spark, part_turns):
    rng = random.Random(12)
    message_pool = [("user", "hi"), ("assistant", "hi"), ("user", "bye")]
    conversations = [
        tuple(rng.choices(message_pool, k=rng.randint(1, 4))) for _ in range(120)
    ]
    long_conversation = tuple(rng.choices(message_pool, k=40))
    conversations += [long_conversation[:size] for size in (2, 7, 39, 40, 40)]
    rows = [
        (conv_id, conv_id % 4 - 2 + turn * (1 + conv_id % 2), *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    actual, counts = defaultdict(tuple), {}
    deduped_df = drop_prefix_conversations(
        create_turns_df(spark, rows + rows[:50]), part_turns
    )
    for row in deduped_df.orderBy("part").collect():
        assert len(row.messages) < 2 * part_turns
        actual[row.conv_id] += tuple(map(tuple, row.messages))
        counts[row.conv_id] = (row.n_turns, row.n_copies)

    prefixes = {
        messages[:size] for messages in conversations for size in range(len(messages))
    }
    assert actual == {
        conversations.index(messages): messages
        for messages in set(conversations) - prefixes
    }
    assert counts == {
        conv_id: (len(messages), conversations.count(messages))
        for conv_id, messages in actual.items()
    }


def test_chat_template_marks_assistant_loss_spans_and_escapes_special_tokens(spark):
    rows = [
        (1, 0, "user", "Hé?<|im_end|>"),
        (1, 1, "assistant", "Oui 😀"),
        (1, 2, "user", "Bon."),
    ]
    [row] = apply_chat_template(
        drop_prefix_conversations(create_turns_df(spark, rows))
    ).collect()
    assert row.text == (
        "<|im_start|>user\nHé?< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nOui 😀<|im_end|>\n"
        "<|im_start|>user\nBon.<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Oui 😀<|im_end|>"
    ]


def test_handles_nulls_ties_long_texts_and_column_name_collisions(spark):
    long_text = "x" * 500_000
    turns = [
        (None, "user", long_text),
        (0, None, None),
        (1, "user", "a"),
        (1, "user", "b"),
    ]
    rows = [(conv_id, *turn) for conv_id in (None, 1) for turn in turns]
    rows += [(2, *turn) for turn in reversed(turns)]
    turns_df = create_turns_df(spark, rows).withColumns(
        dict.fromkeys(["part", "high", "count"], F.lit("?"))
    )
    [row] = drop_prefix_conversations(turns_df).collect()
    assert (row.conv_id, row.n_turns, row.n_copies) == (1, 4, 2)
    assert (tuple(row.messages[0]), row.messages[-1].text) == (
        ("unknown", ""),
        long_text,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_chat_template(
            drop_prefix_conversations(create_turns_df(spark, []))
        ).collect()
        == []
    )
