"""Statistical inference for A/B tests: significance, power, randomisation checks and uncertainty.

Assignments are aggregated to per-arm counts in one pass. All statistics use those counts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tundish.experiments import proportions
from tundish.experiments.arms import (
    ARM_COUNT_COLUMNS,
    ARM_SIZE_COLUMNS,
    ARMS,
    CONTROL,
    aggregate_arm_counts,
    in_arm,
    planned_treatment_pct,
)
from tundish.functions.rates import is_true, sum_columns

# Sum of the normal quantiles for a two-sided 5% significance level and 90% power.
Z_ALPHA_PLUS_Z_BETA = 3.241516
# Chi-squared critical value for p = 0.001 with one degree of freedom.
SRM_CHI_SQUARE_THRESHOLD = 10.828

_GRID_STEPS = 1000
_GRID_HALF_WIDTH = 40.0


def compute_significance(assignments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compute each test's unrounded lift, 95% confidence interval and two-proportion z-test."""
    lift_pp = proportions.lift() * 100
    margin = F.sqrt(proportions.lift_variance()) * (100 * proportions.Z_95)
    return (
        aggregate_arm_counts(assignments)
        .select(
            "test_name",
            *ARM_SIZE_COLUMNS,
            lift_pp.alias("lift_pp"),
            (lift_pp - margin).alias("ci_low_pp"),
            (lift_pp + margin).alias("ci_high_pp"),
            proportions.pooled_z().alias("z"),
        )
        .withColumns(
            {"chi_squared": F.col("z") ** 2, "p_value": proportions.p_value("z")}
        )
        .withColumn("is_significant", F.col("p_value") < alpha)
    )


def compute_power_analysis(
    assignments: DataFrame, quantile_sum: float = Z_ALPHA_PLUS_Z_BETA
) -> DataFrame:
    """Compute each test's minimum detectable effect and the arm size its observed lift requires."""
    mde_pp = proportions.standard_error_at(proportions.rate(CONTROL)) * (
        100 * quantile_sum
    )
    control_var, treatment_var = (
        proportions.bernoulli_variance(proportions.rate(arm)) for arm in ARMS
    )
    required_n = F.try_divide(
        (control_var + treatment_var) * quantile_sum**2, proportions.lift() ** 2
    )
    return aggregate_arm_counts(assignments).select(
        "test_name",
        *ARM_SIZE_COLUMNS,
        mde_pp.alias("detectable_lift_pp"),
        required_n.alias("needed_per_arm"),
        is_true(F.least(*ARM_SIZE_COLUMNS) >= required_n).alias("is_powered"),
    )


def check_sample_ratio(
    assignments: DataFrame,
    experiments: DataFrame,
    threshold: float = SRM_CHI_SQUARE_THRESHOLD,
) -> DataFrame:
    """Check each test for sample ratio mismatch (SRM) and count visitors assigned to both arms."""
    per_visitor = assignments.groupBy("test_name", "visitor_id").agg(
        *(F.count_if(in_arm(arm)).alias(f"{arm}_n") for arm in ARMS),
        F.count_if(~is_true(F.col("variant").isin(*ARMS))).alias("other_n"),
    )
    per_test = per_visitor.groupBy("test_name").agg(
        *sum_columns(*ARM_SIZE_COLUMNS, "other_n"),
        F.count_if(F.isnotnull("visitor_id") & (F.least(*ARM_SIZE_COLUMNS) > 0)).alias(
            "n_in_both"
        ),
    )
    allocations = experiments.select(
        "test_name", "treatment_pct", F.lit(True).alias("listed")
    )
    planned_pct = planned_treatment_pct()
    sample_size = (F.col("control_n") + F.col("treatment_n")).cast("double")
    deviation = F.col("treatment_n") * 100 - sample_size * planned_pct
    chi_squared = F.try_divide(
        deviation**2, sample_size * planned_pct * (100 - planned_pct)
    )
    return per_test.join(allocations, "test_name", "left").select(
        *per_test.columns,
        is_true("listed").alias("is_registered"),
        planned_pct.alias("planned_pct"),
        chi_squared.alias("chi_squared"),
        is_true(chi_squared > threshold).alias("is_mismatch"),
    )


def compute_bootstrap_interval(
    assignments: DataFrame, n_resamples: int = 10_000, seed: int = 42
) -> DataFrame:
    """Compute a 95% percentile bootstrap interval for the lift of each test that has both arms.

    Sampling n rows with replacement from an arm gives a binomial number of conversions. Resamples
    are therefore drawn from the counts, which gives the same distribution without the raw rows.
    """

    @F.pandas_udf("low_pp double, high_pp double")
    def bootstrap_percentiles(counts: pd.DataFrame) -> pd.DataFrame:
        bounds = []
        for row in counts.itertuples():
            sizes = np.array([row.control_n, row.treatment_n])
            rates = np.array([row.control_converted, row.treatment_converted]) / sizes
            sampled_rates = (
                np.random.default_rng(seed).binomial(sizes, rates, (n_resamples, 2))
                / sizes
            )
            bounds.append(100 * np.quantile(np.diff(sampled_rates), [0.025, 0.975]))
        return pd.DataFrame(bounds, columns=["low_pp", "high_pp"])

    return (
        aggregate_arm_counts(assignments)
        .where(F.least(*ARM_SIZE_COLUMNS) > 0)
        .withColumn("interval", bootstrap_percentiles(F.struct(*ARM_COUNT_COLUMNS)))
        .select("test_name", (proportions.lift() * 100).alias("lift_pp"), "interval.*")
    )


def compute_win_probabilities(assignments: DataFrame, min_arm: int = 20) -> DataFrame:
    """Apply :func:`add_probability_of_best` to non-null variants with at least ``min_arm`` rows."""
    return add_probability_of_best(
        assignments.dropna(subset=["test_name", "variant"])
        .groupBy("test_name", "variant")
        .agg(
            F.count("*").alias("n_visitors"),
            F.count_if("converted").alias("n_converted"),
        )
        .where(F.col("n_visitors") >= min_arm)
    )


def add_probability_of_best(arms: DataFrame) -> DataFrame:
    """Add ``p_best``, the posterior probability that an arm has the highest true rate in its test.

    With uniform priors, integrate each arm's posterior density times the other arms' CDFs. The
    arms of a test share one grid of rates, so the cost is linear in the number of arms.
    """
    mass, log_cdf = F.col("mass"), F.col("log_below")
    cdf = (
        F.sum(mass).over(Window.partitionBy("test_name", "variant").orderBy("point"))
        - mass / 2
    )
    others_log_cdf = (
        F.sum(log_cdf).over(Window.partitionBy("test_name", "point")) - log_cdf
    )
    win_mass = F.sum("wins")
    return (
        _discretise_posteriors(arms)
        .withColumn("log_below", F.log(F.greatest(cdf, F.lit(sys.float_info.min))))
        .withColumn("wins", mass * F.exp(others_log_cdf))
        .groupBy(*arms.columns)
        .agg(
            (win_mass / F.sum(win_mass).over(Window.partitionBy("test_name"))).alias(
                "p_best"
            )
        )
    )


def _discretise_posteriors(arms: DataFrame) -> DataFrame:
    """Discretise each arm's Beta posterior into a ``mass`` at each ``point`` of its test's grid.

    The grid is in log odds and centred on a lower bound for the best rate. Its spacing there scales
    with the narrowest posterior and grows geometrically outwards, so every arm that can win is well
    resolved, even if one has twenty rows and another a billion.
    """
    successes = F.col("n_converted") + 1.0
    failures = F.col("n_visitors") - F.col("n_converted") + 1.0
    std_dev = F.sqrt(1 / successes + 1 / failures)
    test_window = Window.partitionBy("test_name")
    arm_window = Window.partitionBy("test_name", "variant")

    scaled_point = (
        F.asinh(_GRID_HALF_WIDTH / F.col("finest")) * F.col("point") / _GRID_STEPS
    )
    log_odds = F.col("centre") + F.col("finest") * F.sinh(scaled_point)
    log_density = -successes * F.log1p(F.exp(-log_odds)) - failures * F.log1p(
        F.exp(log_odds)
    )
    return (
        arms.withColumns(
            {
                "centre": F.max(F.log(successes / failures) - 2 * std_dev).over(
                    test_window
                ),
                "finest": F.min(std_dev).over(test_window),
            }
        )
        .withColumn(
            "point", F.explode(F.sequence(F.lit(-_GRID_STEPS), F.lit(_GRID_STEPS)))
        )
        .withColumn("log_mass", log_density + F.log(F.cosh(scaled_point)))
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(arm_window))
        )
        .withColumn("mass", F.col("mass") / F.sum("mass").over(arm_window))
    )
