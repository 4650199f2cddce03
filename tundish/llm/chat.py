"""Convert chat logs to training text using only DataFrame operations.

A service that logs the full history with every request stores each conversation many times, one turn
longer each time. Training on every copy would duplicate the early turns, so only maximal
conversations are rendered: those whose rolling hash matches no proper prefix of another conversation.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.llm.corpus import materialise_filter_keys
from tundish.llm.passages import SPANS_TYPE
from tundish.sources.scratch import materialized

PART_TURNS = 1_024

_PART_KEYS = ["conv_id", "part"]
_DIGEST_COLUMNS = ["high", "low"]
_ORDER_COLUMNS = ["unnumbered", "turn", *_DIGEST_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """The special tokens that delimit a turn (ChatML by default) and the role to train on."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


def drop_prefix_conversations(
    turns_df: DataFrame, turns_per_part: int = PART_TURNS
) -> DataFrame:
    """Drop conversations (``conv_id``, ``turn``, ``role``, ``text``) that are a prefix of another.

    Conversations are compared by 128-bit hashes of their ordered roles and texts; turn numbers only
    determine the order. Duplicates keep the smallest ID and are counted in ``n_copies``. Each
    conversation yields one row with its ``messages`` and ``part`` 0. If it has more than
    ``turns_per_part`` input rows, it is split into one row per range of that many turn numbers.

    Duplicate rows and rows with a null ``conv_id`` are dropped. Null text becomes an empty string
    and a null role becomes ``unknown``. Null turn numbers sort last, and ties are broken by content
    hash. Other columns are ignored, and empty input produces an empty result.
    """
    messages_df = _prepare_messages(turns_df, turns_per_part)
    distinct_df = (
        messages_df.select(*_PART_KEYS, *_ORDER_COLUMNS)
        .distinct()
        .withColumn("turns", F.lit(1))
    )
    numbered_df = _add_running_totals(distinct_df, F.sum, operator.add, "turns")
    turn_hashes = {name: F.xxhash64("turns_before", name) for name in _DIGEST_COLUMNS}
    turn_hashes = materialized(
        numbered_df.withColumns({**turn_hashes, "turn": F.col("turns_before")})
    )

    rolling_hashes_df = _add_running_totals(
        turn_hashes,
        F.bit_xor,
        lambda left, right: left.bitwiseXOR(right),
        *_DIGEST_COLUMNS,
    )
    prefixes_df = rolling_hashes_df.select(
        "turns_before", "high_before", "low_before"
    ).filter("turns_before > 0")
    fingerprint_cols = ["n_turns", *_DIGEST_COLUMNS]
    maximal_df = (
        turn_hashes.groupBy("conv_id")
        .agg(
            F.count("*").alias("n_turns"),
            *(F.bit_xor(name).alias(name) for name in _DIGEST_COLUMNS),
        )
        .groupBy(*fingerprint_cols)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(
            prefixes_df.toDF(*fingerprint_cols).distinct(),
            fingerprint_cols,
            "left_anti",
        )
    )
    maximal_parts_df = (
        turn_hashes.select(*_PART_KEYS)
        .distinct()
        .join(maximal_df.drop(*_DIGEST_COLUMNS), "conv_id")
    )

    sorted_messages = F.sort_array(
        F.collect_set(F.struct(*_ORDER_COLUMNS, "role", "text"))
    )
    contents = F.transform(
        sorted_messages, lambda message: message.dropFields(*_ORDER_COLUMNS)
    )
    return (
        messages_df.groupBy(*_PART_KEYS)
        .agg(contents.alias("messages"))
        .join(maximal_parts_df, _PART_KEYS)
    )


def apply_chat_template(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``messages`` with the rendered ``text`` and the ``loss_spans`` to train on.

    Each span covers a trained turn's text and end token, as zero-based character offsets. Special
    tokens inside a role or text are escaped with a space so that a message cannot inject turns.
    """

    def escape_special_tokens(text: Column) -> Column:
        tokens = (template.start, template.end)
        pattern = "|".join(
            f"(?<={re.escape(token[0])})(?={re.escape(token[1:])})" for token in tokens
        )
        has_special_token = text.contains(template.start) | text.contains(template.end)
        return F.when(
            has_special_token, F.regexp_replace(text, pattern, " ")
        ).otherwise(text)

    def format_message(message: Column) -> Column:
        return F.struct(
            F.concat(
                F.lit(template.start),
                escape_special_tokens(message["role"]),
                F.lit("\n"),
            ).alias("head"),
            F.concat(
                escape_special_tokens(message["text"]), F.lit(f"{template.end}\n")
            ).alias("body"),
            (message["role"] == template.trained_role).alias("is_trained"),
        )

    def build_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        spans = acc["spans"]
        next_offset = start + F.length(turn["body"])
        span = F.struct(start.alias("start"), (next_offset - 1).alias("end"))
        spans = F.when(turn["is_trained"], F.array_append(spans, span)).otherwise(spans)
        return build_state(next_offset, spans)

    texts = F.transform("messages", lambda turn: F.concat(turn["head"], turn["body"]))
    spans = F.aggregate(
        "messages", build_state(F.lit(0), F.array().cast(SPANS_TYPE)), accumulate_spans
    )["spans"]
    formatted_df = conversations_df.withColumn(
        "messages", F.transform("messages", format_message)
    )
    rendered_df = formatted_df.withColumns(
        {"text": F.concat_ws("", texts), "loss_spans": spans}
    )
    return rendered_df.drop("messages")


def _prepare_messages(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Drop turns with a null ``conv_id``, fill other nulls, and add ``part`` and the digest columns."""
    turns_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_conv_ids_df = materialise_filter_keys(
        turn_counts_df.filter(F.col("count") > turns_per_part).select("long_id")
    )
    part_index = F.call_function("div", "turn", F.lit(turns_per_part))
    return turns_df.join(
        long_conv_ids_df, F.col("conv_id") == F.col("long_id"), "left"
    ).withColumns(
        {
            "part": F.when(F.col("long_id").isNotNull(), part_index).otherwise(0),
            **{
                name: F.xxhash64(F.lit(name), "role", "text")
                for name in _DIGEST_COLUMNS
            },
        }
    )


def _add_running_totals(
    df: DataFrame, agg_func: Callable, combine_func: Callable, *names: str
) -> DataFrame:
    """Add ``<name>_before``, each column's running total over the conversation's preceding turns.

    Each window holds one part's turns or one total per part, never all turns of a long conversation.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    part_window = (
        Window.partitionBy("conv_id").orderBy("part").rowsBetween(*preceding_frame)
    )
    turn_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy(*_ORDER_COLUMNS)
        .rowsBetween(*preceding_frame)
    )

    def aggregate_over(name: str, window) -> Column:
        return F.coalesce(agg_func(name).over(window), F.lit(0))

    part_totals_df = df.groupBy(*_PART_KEYS).agg(
        *(agg_func(name).alias(name) for name in names)
    )
    preceding_totals = F.struct(
        *(aggregate_over(name, part_window).alias(name) for name in names)
    )
    joined_df = df.join(
        part_totals_df.select(*_PART_KEYS, preceding_totals.alias("carried")),
        _PART_KEYS,
    )
    running_totals = {
        f"{name}_before": combine_func(
            F.col("carried")[name], aggregate_over(name, turn_window)
        )
        for name in names
    }
    return joined_df.withColumns(running_totals).drop("carried")
