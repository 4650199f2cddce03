"""Two-proportion statistics as column expressions over the output of ``aggregate_arm_counts``.

Statistics that compare the arms are null if either arm is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tundish.experiments.arms import CONTROL, TREATMENT
from tundish.functions.special import two_sided_normal_tail

# Critical z value for a two-sided 95% confidence interval.
Z_95 = 1.959964
MIN_P_VALUE = 1e-12


def rate(arm: str) -> Column:
    return F.try_divide(f"{arm}_converted", f"{arm}_n")


def bernoulli_variance(probability: Column) -> Column:
    """Return the variance of a single Bernoulli trial."""
    return probability * (1 - probability)


def lift() -> Column:
    """Return the treatment rate minus the control rate, as a fraction."""
    return rate(TREATMENT) - rate(CONTROL)


def lift_variance() -> Column:
    """Return the unpooled variance of :func:`lift`."""
    control_var, treatment_var = (
        F.try_divide(bernoulli_variance(rate(arm)), f"{arm}_n")
        for arm in (CONTROL, TREATMENT)
    )
    return control_var + treatment_var


def standard_error_at(probability: Column) -> Column:
    """Return the standard error of :func:`lift` if both arms convert with the given probability."""
    one = F.lit(1.0)
    scale = F.try_divide(one, "control_n") + F.try_divide(one, "treatment_n")
    return F.sqrt(bernoulli_variance(probability) * scale)


def pooled_rate() -> Column:
    """Return the conversion rate of both arms combined."""
    return F.try_divide(
        F.col("control_converted") + F.col("treatment_converted"),
        F.col("control_n") + F.col("treatment_n"),
    )


def pooled_z() -> Column:
    """Return the z statistic without continuity correction; also null if all or none converted."""
    return F.try_divide(lift(), standard_error_at(pooled_rate()))


def p_value(z_col: str) -> Column:
    """Return the two-sided p-value for ``z_col``, floored at ``MIN_P_VALUE``."""
    return F.when(
        F.isnotnull(z_col), F.greatest(two_sided_normal_tail(z_col), F.lit(MIN_P_VALUE))
    )
