"""Attribution of paid conversions to the channels that drove each payer's visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.clickstream.hits import HIT_ORDER, get_channel_visits, get_first_hit_times
from tundish.clickstream.paths import (
    START,
    WON,
    state_to_channel,
    count_path_transitions,
)
from tundish.functions.clock import interval, seconds_between
from tundish.functions.rates import sum_columns
from tundish.operators.chains import compute_removal_probabilities
from tundish.operators.grouping import window_by_id, aggregate_by_id, deduplicate_by_key
from tundish.operators.skew import lookup_materialized

MIN_REMOVAL_EFFECT = 1e-9


def compute_rule_based_attribution(
    hits: DataFrame,
    lookback: timedelta = timedelta(days=90),
    half_life: timedelta = timedelta(days=7),
) -> DataFrame:
    """Compute first-touch, last-touch, linear and time-decay attribution for each channel.

    A payer's touches are their visits in the ``lookback`` window ending at their first payment.
    Under time decay, a touch's weight halves for every ``half_life`` between it and the payment.
    """
    paid_at = F.col("paid_at")
    lookback_visits = lookup_materialized(
        get_channel_visits(hits), get_first_hit_times(hits, "paid"), "visitor_id"
    ).filter(F.col("hit_at").between(paid_at - interval(lookback), paid_at))
    touches = deduplicate_by_key(
        lookback_visits, "hit_id", "visitor_id", "hit_at", "channel", "paid_at"
    )
    weight = F.pow(0.5, seconds_between("hit_at", paid_at) / half_life.total_seconds())
    touch_stats = aggregate_by_id(
        touches,
        ["visitor_id", "channel"],
        F.count("*").alias("n_touches"),
        F.sum(weight).alias("weight"),
        F.min(F.struct(*HIT_ORDER)).alias("first"),
        F.max(F.struct(*HIT_ORDER)).alias("last"),
    )
    visitor_window = window_by_id("visitor_id")
    credits = {
        "first_touch": (F.col("first") == F.min("first").over(visitor_window)).cast(
            "int"
        ),
        "last_touch": (F.col("last") == F.max("last").over(visitor_window)).cast("int"),
        "linear_credit": F.col("n_touches") / F.sum("n_touches").over(visitor_window),
        "decay_credit": F.col("weight") / F.sum("weight").over(visitor_window),
    }
    return (
        touch_stats.withColumns(credits)
        .groupBy("channel")
        .agg(*sum_columns("n_touches", *credits))
    )


def compute_removal_effects(hits: DataFrame) -> DataFrame:
    """Compute the share of conversions lost by removing each channel from a Markov model of paths.

    Spark aggregates the log into a sparse table of channel transition counts and solves the chain
    exactly on that table, for any number of channels.
    """
    effect = 1 - F.try_divide("without", "chance")
    effects = compute_removal_probabilities(
        count_path_transitions(hits), START, WON
    ).select(
        state_to_channel("state").alias("channel"),
        F.col("chance").alias("p_won"),
        F.col("without").alias("p_won_without"),
        F.when(effect >= MIN_REMOVAL_EFFECT, effect)
        .otherwise(0.0)
        .alias("removal_effect"),
    )
    total_effect = effects.agg(F.sum("removal_effect")).first()[0] or 0.0
    return effects.withColumn(
        "credit_share", F.try_divide("removal_effect", F.lit(total_effect))
    )
