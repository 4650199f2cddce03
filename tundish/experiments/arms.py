"""Per-arm statistics from the experiment tool's raw assignments, including duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.functions.rates import count_true, percent, round_half_up, sum_where

CONTROL = "control"
TREATMENT = "treatment"
ARMS = (CONTROL, TREATMENT)
ARM_SIZE_COLUMNS = ("control_n", "treatment_n")
ARM_COUNT_COLUMNS = (*ARM_SIZE_COLUMNS, "control_converted", "treatment_converted")


def in_arm(variant: str) -> Column:
    return F.col("variant") == variant


def compute_variant_stats(assignments: DataFrame) -> DataFrame:
    """Compute size, conversions and rate per variant. The last two are null if no outcome is known."""
    return (
        assignments.groupBy("test_name", "variant")
        .agg(
            F.count("*").alias("n_visitors"),
            count_true("converted").alias("n_converted"),
        )
        .withColumn(
            "conversion_rate", round_half_up(percent("n_converted", "n_visitors"), 2)
        )
    )


def lift_report(
    assignments: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    min_arm: int = 100,
) -> DataFrame:
    """Compare control and treatment for each test, with absolute and relative lift.

    Lifts use the rounded rates so that they can be reproduced from the report. Other variants are
    ignored. A test is ``underpowered`` if an arm has fewer than ``min_arm`` rows; a missing arm
    yields nulls and does not by itself set that flag.
    """
    sizes, rates = [], []
    for arm, variant in zip(ARMS, (control, treatment)):
        size = F.sum(F.when(in_arm(variant), 1))
        conversions = count_true(F.when(in_arm(variant), F.col("converted")))
        sizes.append(size.alias(f"{arm}_n"))
        rates.append(
            round_half_up(percent(conversions, size), 2).alias(f"{arm}_conv_rate")
        )
    lift = F.col("treatment_conv_rate") - F.col("control_conv_rate")
    flag = F.when(F.least(*ARM_SIZE_COLUMNS) < min_arm, "underpowered").otherwise(
        "sufficient"
    )
    return (
        assignments.groupBy("test_name")
        .agg(*sizes, *rates)
        .withColumns(
            {
                "lift_pp": round_half_up(lift, 2),
                "lift_relative_pct": round_half_up(
                    percent(lift, "control_conv_rate"), 1
                ),
                "sample_size_flag": flag,
            }
        )
    )


def aggregate_arm_counts(
    df: DataFrame, by: Sequence[str] = ("test_name",), weight: Column | int = 1
) -> DataFrame:
    """Aggregate the sample size and conversions of both arms per group, defaulting to 0."""
    arm_filters = [in_arm(arm) for arm in ARMS]
    conditions = zip(
        ARM_COUNT_COLUMNS,
        [*arm_filters, *(cond & F.col("converted") for cond in arm_filters)],
    )
    return df.groupBy(*by).agg(
        *(sum_where(cond, weight).alias(name) for name, cond in conditions)
    )


def planned_treatment_pct() -> Column:
    """Return the planned treatment percentage, defaulting to 50 if it is null or outside 1-99."""
    planned_pct = F.col("treatment_pct")
    return F.when(planned_pct.between(1, 99), planned_pct).otherwise(50)
