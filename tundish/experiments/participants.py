"""Participant-level lift, broken down by journey and payment attributes.

A participant is a visitor seen in exactly one arm of a named test. Both sides of every join are
pre-aggregated to one row per visitor, or per visitor and test, so shared ids cause no fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tundish.experiments import proportions
from tundish.experiments.arms import (
    ARM_COUNT_COLUMNS,
    ARM_SIZE_COLUMNS,
    ARMS,
    CONTROL,
    TREATMENT,
    aggregate_arm_counts,
    in_arm,
)
from tundish.functions.rates import any_true, sum_columns
from tundish.funnel import DIMENSIONS, EXPORT_DATE, FUNNEL
from tundish.journeys import first_touch
from tundish.operators.grouping import (
    unpivot_dimensions,
    aggregate_by_id,
    deduplicate_by_key,
)
from tundish.reports.segments import compare_step_rates


def participants(assignments: DataFrame) -> DataFrame:
    """Return one row per test and participant, with their ``variant`` and ``converted`` flag."""
    is_treated = in_arm(TREATMENT)
    return (
        assignments.dropna(subset=["test_name", "visitor_id"])
        .filter(F.col("variant").isin(*ARMS))
        .groupBy("test_name", "visitor_id")
        .agg(
            F.when(F.bool_and(is_treated), TREATMENT)
            .when(F.bool_and(~is_treated), CONTROL)
            .alias("arm"),
            any_true("converted").alias("converted"),
        )
        .filter(F.col("arm").isNotNull())
        .withColumnRenamed("arm", "variant")
    )


def join_first_touch(
    assignments: DataFrame, journeys: DataFrame, *columns: str
) -> DataFrame:
    """Inner join participants to ``columns`` of their first journey."""
    return participants(assignments).join(first_touch(journeys, *columns), "visitor_id")


def compute_segment_lift(
    assignments: DataFrame, journeys: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute each test's lift for every segment (dimension value) that has both arms.

    Multiple comparisons yield some small p-values by chance. ``q_value`` corrects for this with
    the Benjamini-Hochberg adjustment over all segments of the test.
    """
    arm_counts = aggregate_arm_counts(
        join_first_touch(assignments, journeys, *dimensions), ["test_name", *dimensions]
    )
    keys = ["test_name", "dimension", "value"]
    test_window = Window.partitionBy("test_name")
    p = F.col("p_value")
    scaled_p = F.try_divide(
        p * F.count(p).over(test_window), F.count(p).over(test_window.orderBy(p))
    )
    q_value = F.min("scaled").over(test_window.orderBy(p.desc_nulls_first()))
    return (
        unpivot_dimensions(arm_counts, dimensions, "test_name", *ARM_COUNT_COLUMNS)
        .groupBy(*keys)
        .agg(*sum_columns(*ARM_COUNT_COLUMNS))
        .filter(F.least(*ARM_SIZE_COLUMNS) > 0)
        .withColumns({"lift_pp": proportions.lift() * 100, "z": proportions.pooled_z()})
        .withColumn("p_value", proportions.p_value("z"))
        .withColumn("scaled", scaled_p)
        .select(*keys, *ARM_SIZE_COLUMNS, "lift_pp", p, q_value.alias("q_value"))
    )


def compute_stratified_lift(
    assignments: DataFrame,
    journeys: DataFrame,
    strata: Sequence[str] = ("channel", "device"),
) -> DataFrame:
    """Compute each test's lift as the size-weighted mean over the strata that have both arms."""
    stratum_size = F.col("control_n") + F.col("treatment_n")
    total_size = F.sum(stratum_size)
    return (
        aggregate_arm_counts(
            join_first_touch(assignments, journeys, *strata), ["test_name", *strata]
        )
        .filter(F.least(*ARM_SIZE_COLUMNS) > 0)
        .groupBy("test_name")
        .agg(
            F.count("*").alias("n_strata"),
            total_size.alias("n_participants"),
            (F.sum(stratum_size * proportions.lift()) / total_size).alias("adjusted"),
            (
                F.sqrt(F.sum(stratum_size**2 * proportions.lift_variance()))
                / total_size
            ).alias("error"),
            *sum_columns(*ARM_COUNT_COLUMNS),
        )
        .select(
            "test_name",
            "n_strata",
            "n_participants",
            (proportions.lift() * 100).alias("raw_lift_pp"),
            (F.col("adjusted") * 100).alias("adjusted_lift_pp"),
            (F.col("error") * 100).alias("std_error_pp"),
        )
    )


def compute_step_lift(assignments: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compare the arms' conversion rates per funnel step, using each participant's deepest step."""
    depths = journeys.groupBy("visitor_id").agg(F.max(FUNNEL.depth()).alias("depth"))
    joined = participants(assignments).join(depths, "visitor_id")
    return compare_step_rates(joined, ["test_name"], "variant", ARMS).withColumn(
        "lift_pp", F.col("treatment_pct") - F.col("control_pct")
    )


def compute_cumulative_lift(assignments: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compute each test's cumulative counts, lift and z statistic by first landing date."""
    enrolled = join_first_touch(assignments, journeys, "landing_date").dropna(
        subset="landing_date"
    )
    return _compute_cumulative_stats(enrolled.withColumnRenamed("landing_date", "day"))


def compute_point_in_time_lift(
    assignments: DataFrame,
    journeys: DataFrame,
    window_days: int = 30,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Compute each test's counts, lift and z statistic using only the data available on each day.

    A participant converts by paying within ``window_days`` of their first landing, and is counted
    from the day that conversion window closes.
    """
    paid_dates = (
        journeys.filter("converted_paid")
        .select("visitor_id", "paid_date")
        .dropna()
        .distinct()
    )
    by_participant = (
        join_first_touch(assignments, journeys, "landing_date")
        .withColumn("day", F.date_add("landing_date", window_days))
        .filter(F.col("day") <= as_of)
        .join(paid_dates, "visitor_id", "left")
        .groupBy("visitor_id", "test_name", "variant", "day")
    )
    paid_in_window = F.col("paid_date").between(F.col("landing_date"), F.col("day"))
    return _compute_cumulative_stats(
        by_participant.agg(any_true(paid_in_window).alias("converted"))
    )


def _compute_cumulative_stats(outcomes: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("test_name").orderBy("day")
    return (
        aggregate_arm_counts(outcomes, ["test_name", "day"])
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ARM_COUNT_COLUMNS}
        )
        .withColumns({"lift_pp": proportions.lift() * 100, "z": proportions.pooled_z()})
    )


def find_stopping_days(
    daily_stats: DataFrame,
    alpha: float = 0.05,
    typical_lift: float = 0.02,
    min_arm: int = 100,
) -> DataFrame:
    """Find each test's earliest stopping day from the output of :func:`compute_point_in_time_lift`.

    Checking a z-test daily inflates the false positive rate far above ``alpha``. The mixture
    sequential probability ratio test (Johari et al., 2017) controls it for any number of interim
    looks, and stops soonest for lifts near ``typical_lift``. A day counts as a look once both arms
    have ``min_arm`` participants; a test that never reaches that size has no stopping day.
    """
    variance = proportions.standard_error_at(proportions.pooled_rate()) ** 2
    shrinkage = typical_lift**2 / (variance + typical_lift**2)
    is_interim_look = F.isnotnull("z") & (F.least(*ARM_SIZE_COLUMNS) >= min_arm)
    inverse_likelihood_ratio = F.try_divide(
        F.exp(-shrinkage * F.col("z") ** 2 / 2), F.sqrt(1 - shrinkage)
    )
    daily_p = F.col("p_today")
    first_stop = F.min(F.when(daily_p < alpha, F.struct("day", "lift_pp")))
    return (
        daily_stats.withColumn(
            "p_today", F.when(is_interim_look, inverse_likelihood_ratio)
        )
        .groupBy("test_name")
        .agg(
            F.count(daily_p).alias("n_looks"),
            F.least(F.min(daily_p), F.lit(1.0)).alias("always_valid_p"),
            first_stop["day"].alias("stop_day"),
            first_stop["lift_pp"].alias("lift_at_stop_pp"),
        )
    )


def compute_overlap_lift(assignments: DataFrame) -> DataFrame:
    """Compute each test's lift among the visitors it shares with each arm of another test.

    To avoid a per-visitor self-join, visitors are counted by their combination of tests, arms and
    outcomes, which has at most one entry per test. Each distinct combination is then exploded into
    test pairs, weighted by its visitor count.
    """
    entry = F.struct("test_name", "variant", "converted")
    combinations = (
        aggregate_by_id(
            participants(assignments),
            ["visitor_id"],
            F.sort_array(F.collect_list(entry)).alias("tests"),
        )
        .filter(F.size("tests") > 1)
        .groupBy("tests")
        .count()
    )
    test_pairs = (
        combinations.select("*", F.inline("tests"))
        .select(
            "*",
            F.inline("tests").alias("other_test", "other_variant", "other_converted"),
        )
        .filter(F.col("test_name") != F.col("other_test"))
    )
    counts = aggregate_arm_counts(
        test_pairs, ["test_name", "other_test", "other_variant"], F.col("count")
    )
    return counts.withColumn("lift_pp", proportions.lift() * 100)


def compute_revenue_lift(assignments: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each test's lift in net revenue per participant, with Welch's t statistic."""
    revenue = (
        deduplicate_by_key(payments, "payment_id", "visitor_id", "amount_cents")
        .groupBy("visitor_id")
        .agg(F.sum("amount_cents").alias("cents"))
    )
    cents = {arm: F.when(in_arm(arm), F.coalesce("cents", F.lit(0))) for arm in ARMS}
    size = {arm: F.count(cents[arm]) for arm in ARMS}
    mean = {arm: F.avg(cents[arm]) for arm in ARMS}
    variance = {arm: F.try_divide(F.var_samp(cents[arm]), size[arm]) for arm in ARMS}
    return (
        participants(assignments)
        .join(revenue, "visitor_id", "left")
        .groupBy("test_name")
        .agg(
            *(size[arm].alias(f"{arm}_n") for arm in ARMS),
            *(mean[arm].alias(f"{arm}_mean_cents") for arm in ARMS),
            (mean[TREATMENT] - mean[CONTROL]).alias("lift_cents"),
            F.sqrt(variance[CONTROL] + variance[TREATMENT]).alias("std_error_cents"),
        )
        .filter(F.least(*ARM_SIZE_COLUMNS) > 0)
        .withColumn("t_statistic", F.try_divide("lift_cents", "std_error_cents"))
    )
