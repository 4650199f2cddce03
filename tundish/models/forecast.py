"""Daily signup forecast: each channel's recent level multiplied by day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.rates import sum_where
from tundish.funnel import EXPORT_DATE
from tundish.operators.grouping import deduplicate_by_key

HORIZON_DAYS = 28


def forecast_signups(
    journeys: DataFrame,
    history_end: date = EXPORT_DATE - timedelta(days=HORIZON_DAYS),
    horizon_days: int = HORIZON_DAYS,
    half_life_weeks: float = 2.0,
    pattern_prior: int = 200,
) -> DataFrame:
    """Return forecast and actual daily signups per channel for the days after ``history_end``.

    The level is an exponentially weighted mean of the weeks up to ``history_end``, with a half-life
    of ``half_life_weeks``. It is distributed by the channel's historical day-of-week shares. To
    stabilise small channels, the shares are shrunk toward those of all channels combined, with a
    prior weight of ``pattern_prior`` signups.
    """
    signups = deduplicate_by_key(
        journeys.filter("signed_up"), "event_id", "channel", "signup_date"
    )
    daily_counts = (
        signups.groupBy(
            "channel", F.datediff("signup_date", F.lit(history_end)).alias("ahead")
        )
        .count()
        .filter(F.col("ahead") <= horizon_days)
    )

    # Weeks are indexed from the first forecast day, so historical weeks are -1, -2 and so on.
    week = F.floor((F.col("ahead") - 1) / 7)
    weekday = F.pmod(F.col("ahead") - 1, F.lit(7))
    is_history = F.col("ahead") <= 0
    decay = 0.5 ** (1 / half_life_weeks)
    weighted_sum = sum_where(is_history, F.col("count") * F.pow(decay, -week - 1))
    total_weight = (1 - F.pow(decay, -F.min(week))) / (1 - decay)
    weekday_totals = (sum_where(is_history & (weekday == i), "count") for i in range(7))
    horizon_entry = F.when(~is_history, F.struct("ahead", "count"))
    channel_stats = daily_counts.groupBy("channel").agg(
        sum_where(is_history, "count").alias("signups"),
        F.try_divide(weighted_sum, total_weight).alias("weekly_level"),
        F.array(*weekday_totals).alias("by_weekday"),
        F.map_from_entries(F.collect_list(horizon_entry)).alias("actual"),
    )

    weekday_signups = F.get("by_weekday", weekday)
    day_window = Window.partitionBy("ahead")
    pooled_share = F.sum(weekday_signups).over(day_window) / F.sum("signups").over(
        day_window
    )
    share = (weekday_signups + pooled_share * pattern_prior) / (
        F.col("signups") + pattern_prior
    )
    return (
        channel_stats.filter(F.col("signups") > 0)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .select(
            "channel",
            F.date_add(F.lit(history_end), "ahead").alias("day"),
            F.coalesce(F.try_element_at("actual", "ahead"), F.lit(0)).alias(
                "actual_signups"
            ),
            (F.col("weekly_level") * share).alias("forecast_signups"),
        )
    )
