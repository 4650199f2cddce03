"""Funnel trends: scorecards, cohorts, rolling rates, anomalies and open trials.

Each report first aggregates journeys to one row per group and day or month, so window partition
size is bounded by the date range. Journeys missing the relevant date are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tundish.functions.clock import month_start
from tundish.functions.rates import is_true, percent, sum_where, sum_columns
from tundish.funnel import EXPORT_DATE, FUNNEL

HORIZONS = (1, 7, 14, 30, 60, 90)


def _aggregate_non_null_groups(
    groups: GroupedData, key_col: str, *measures: Column
) -> DataFrame:
    """Aggregate ``visitors`` and the given measures for groups whose ``key_col`` is not null.

    Null groups are filtered by count after aggregation. A filter on the key would be pushed down
    below the date parsing, causing every date to be parsed twice.
    """
    aggregated = groups.agg(F.count(key_col).alias("visitors"), *measures)
    return aggregated.filter(F.col("visitors") > 0)


def _trailing_days_window(by: Sequence[str], max_lag: int, min_lag: int) -> WindowSpec:
    """Return a per-group window from ``max_lag`` to ``min_lag`` days before the landing date."""
    date_window = Window.partitionBy(*by).orderBy(F.unix_date("landing_date"))
    return date_window.rangeBetween(-max_lag, -min_lag)


def build_partner_scorecard(journeys: DataFrame) -> DataFrame:
    """Build a scorecard per partner and landing month.

    Includes conversion, its monthly change, best channel, top drop-off step and mean days to pay.
    """
    journey_days = FUNNEL.full_journey_days()
    exit_steps = [t.name for t in FUNNEL.transitions]
    channel_totals = _aggregate_non_null_groups(
        journeys.groupBy(
            "partner_id", month_start("landing_date").alias("month"), "channel"
        ),
        "landing_date",
        F.count_if("converted_paid").alias("paid"),
        F.sum(journey_days).alias("days"),
        F.count(journey_days).alias("timed"),
        *(F.count_if(F.col("dropped_at") == step).alias(step) for step in exit_steps),
    )
    channel_order = F.struct(
        -F.col("paid") / F.col("visitors"), F.isnull("channel"), "channel"
    )
    step_dropoffs = (
        F.when(
            F.sum(step) > 0,
            F.struct((-F.sum(step)).alias("order"), F.lit(step).alias("step")),
        )
        for step in exit_steps
    )
    monthly = channel_totals.groupBy("partner_id", "month").agg(
        *sum_columns("visitors", "paid"),
        F.min_by("channel", channel_order).alias("best_channel"),
        F.least(*step_dropoffs)["step"].alias("biggest_leak"),
        F.try_divide(F.sum("days"), F.sum("timed")).alias("avg_days_to_pay"),
    )
    partner_window = Window.partitionBy("partner_id").orderBy("month")
    has_prior_month = F.lag("month").over(partner_window) == F.add_months("month", -1)
    rate = percent("paid", "visitors")
    return monthly.select(
        "partner_id",
        "month",
        "visitors",
        "paid",
        rate.alias("conversion_pct"),
        F.when(has_prior_month, rate - F.lag(rate).over(partner_window)).alias(
            "change_pp"
        ),
        "best_channel",
        "biggest_leak",
        "avg_days_to_pay",
    )


def compute_cohort_curves(
    journeys: DataFrame, horizons: Sequence[int] = HORIZONS, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Count journeys reaching each step within each horizon, per channel and weekly cohort.

    A cohort is mature once the full horizon has elapsed since its last day (Sunday).
    """
    days_to_step = {
        step.volume: F.when(F.col(step.flag), F.datediff(step.date, "landing_date"))
        for step in FUNNEL.later_steps
    }
    curve = F.array(
        *(
            F.struct(
                F.lit(days).alias("horizon_days"),
                *(
                    F.count_if(F.col(name).between(0, days)).alias(name)
                    for name in days_to_step
                ),
            )
            for days in horizons
        )
    )
    week = F.trunc("landing_date", "week").alias("cohort_week")
    cohorts = journeys.withColumns(days_to_step).groupBy("channel", week)
    return (
        _aggregate_non_null_groups(cohorts, "landing_date", curve.alias("curve"))
        .select("*", F.inline("curve"))
        .select(
            "channel",
            "cohort_week",
            "horizon_days",
            "visitors",
            *days_to_step,
            percent("paid", "visitors").alias("paid_pct"),
            (F.date_add("cohort_week", F.col("horizon_days") + 6) <= as_of).alias(
                "is_mature"
            ),
        )
    )


def compute_rolling_conversion(
    journeys: DataFrame,
    by: Sequence[str] = ("partner_id", "channel"),
    window_sizes: Sequence[int] = (7, 28),
) -> DataFrame:
    """Compute daily traffic, plus rolling traffic and paid rate per window size in calendar days."""
    traffic, rates = {}, {}
    for days in window_sizes:
        window = _trailing_days_window(by, days - 1, 0)
        traffic[f"visitors_{days}d"] = visitors = F.sum("visitors").over(window)
        rates[f"conversion_{days}d_pct"] = percent(F.sum("paid").over(window), visitors)
    paid = F.count_if("converted_paid").alias("paid")
    daily = _aggregate_non_null_groups(
        journeys.groupBy(*by, "landing_date"), "landing_date", paid
    )
    return daily.withColumns(traffic | rates)


def detect_signup_anomalies(
    journeys: DataFrame,
    by: Sequence[str] = ("channel",),
    baseline_days: int = 28,
    min_baseline_size: int = 100,
    z_threshold: float = 3.29,
) -> DataFrame:
    """Flag anomalous daily signup rates by z-score against the pooled rate of the preceding days.

    The default threshold corresponds to a false positive rate of one day in a thousand.
    """
    baseline_window = _trailing_days_window(by, baseline_days, 1)
    baseline_size = F.sum("visitors").over(baseline_window)
    baseline_rate = F.col("baseline_rate")
    z_score = F.col("z")
    standard_error = F.sqrt(baseline_rate * (1 - baseline_rate) / F.col("visitors"))
    anomaly_label = (
        F.when(
            z_score.isNull() | (F.col("baseline_size") < min_baseline_size), "unknown"
        )
        .when(z_score < -z_threshold, "drop")
        .when(z_score > z_threshold, "spike")
        .otherwise("normal")
    )
    signups = F.count_if("signed_up").alias("signups")
    return (
        _aggregate_non_null_groups(
            journeys.groupBy(*by, "landing_date"), "landing_date", signups
        )
        .withColumns(
            {
                "signup_rate": F.col("signups") / F.col("visitors"),
                "baseline_rate": F.sum("signups").over(baseline_window) / baseline_size,
                "baseline_size": baseline_size,
            }
        )
        .withColumn(
            "z", F.try_divide(F.col("signup_rate") - baseline_rate, standard_error)
        )
        .withColumn("verdict", anomaly_label)
        .drop("signups", "baseline_size")
    )


def count_open_trials(
    journeys: DataFrame, by: Sequence[str] = ("partner_id",), trial_days: int = 30
) -> DataFrame:
    """Count open, starting and ending trials per day. Payment ends a trial early.

    Trials are pre-aggregated by start date and duration before being exploded into daily rows.
    """
    days_to_paid = F.when(
        F.col("converted_paid"), F.datediff("paid_date", "trial_date")
    )
    day_offset = F.col("age")
    last_day_offset = F.col("last_age")
    trial_groups = journeys.filter("started_trial").groupBy(
        *by,
        "trial_date",
        (F.least(days_to_paid, F.lit(trial_days)) - 1).alias("last_age"),
    )
    return (
        _aggregate_non_null_groups(trial_groups, "trial_date")
        .withColumn(
            "age",
            F.explode(
                F.when(last_day_offset >= 0, F.sequence(F.lit(0), last_day_offset))
            ),
        )
        .groupBy(*by, F.date_add("trial_date", day_offset).alias("day"))
        .agg(
            F.sum("visitors").alias("n_open"),
            sum_where(day_offset == 0, "visitors").alias("n_started"),
            sum_where(day_offset == last_day_offset, "visitors").alias("n_last_day"),
        )
    )


def estimate_payment_survival(
    journeys: DataFrame, by: Sequence[str] = ("channel",), as_of: date = EXPORT_DATE
) -> DataFrame:
    """Estimate the cumulative paid share of visitors by days since landing, using Kaplan-Meier.

    Journeys without a payment by ``as_of`` are right-censored, so recent journeys do not bias the
    curve downward. Payers whose payment date is missing or precedes landing are excluded.
    """
    landing_date = F.col("landing_date")
    paid_date = F.col("paid_date")
    is_valid = ~is_true("converted_paid") | (paid_date >= landing_date)
    has_paid = F.col("converted_paid") & (paid_date <= as_of)
    days = F.datediff(F.when(has_paid, paid_date).otherwise(as_of), landing_date).cast(
        "long"
    )
    group_window = Window.partitionBy(*by)
    survival_prob = F.product(1 - F.col("n_paid") / F.col("at_risk")).over(
        group_window.orderBy("days")
    )
    observed = journeys.withColumn(
        "days", F.when((landing_date <= as_of) & is_valid, days)
    )
    return (
        _aggregate_non_null_groups(
            observed.groupBy(*by, "days"), "days", F.count_if(has_paid).alias("n_paid")
        )
        .withColumn(
            "at_risk", F.sum("visitors").over(group_window.orderBy(F.desc("days")))
        )
        .filter(F.col("n_paid") > 0)
        .select(
            *by, "days", "at_risk", "n_paid", (1 - survival_prob).alias("paid_share")
        )
    )
