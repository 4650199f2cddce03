"""Data quality checks that count violations without rejecting any journeys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.functions.parsing import try_parse_date
from tundish.functions.rates import any_of, is_true, sum_where
from tundish.funnel import FUNNEL


def skips_step(
    earlier_flag: str = "signed_up", later_flag: str = "started_trial"
) -> Column:
    """Check if the later flag is true and the earlier one is false. Null is not treated as false."""
    return ~F.col(earlier_flag) & F.col(later_flag)


def order_violations(
    journeys: DataFrame,
    earlier_flag: str = "signed_up",
    later_flag: str = "started_trial",
) -> DataFrame:
    """Return one row with the total number of journeys and the number that skip a step."""
    return journeys.agg(
        F.count("*").alias("n_rows"),
        F.count_if(skips_step(earlier_flag, later_flag)).alias("order_violations"),
    )


def count_integrity_violations(
    raw: DataFrame, by: Sequence[str] = ("partner_id",)
) -> DataFrame:
    """Count raw journeys per group that fail each check. A row can fail several checks."""
    dates = {step: F.col(f"{step.name}_day") for step in FUNNEL.steps}
    later_steps = FUNNEL.later_steps
    violations = {
        "trial_without_signup": skips_step("signed_up", "started_trial"),
        "paid_without_trial": skips_step("started_trial", "converted_paid"),
        "null_flag": any_of(F.isnull(step.flag) for step in later_steps),
        "unreadable_date": any_of(
            F.isnotnull(step.date) & dates[step].isNull() for step in dates
        ),
        "flag_without_date": any_of(
            F.col(step.flag) & dates[step].isNull() for step in later_steps
        ),
        "date_without_flag": any_of(
            ~is_true(step.flag) & dates[step].isNotNull() for step in later_steps
        ),
        "negative_gap": any_of(
            dates[t.target] < dates[t.source] for t in FUNNEL.transitions
        ),
    }
    # Finding duplicates shuffles all journeys, so pack violations into a bitmask to keep rows small.
    bits = {name: 1 << position for position, name in enumerate(violations)}
    bitmask = sum(
        F.when(violations[name], bit).otherwise(0) for name, bit in bits.items()
    )
    row_count = F.col("count")
    return (
        raw.withColumns(
            {f"{step.name}_day": try_parse_date(step.date) for step in FUNNEL.steps}
        )
        .groupBy(*by, "event_id", bitmask.alias("defects"))
        .count()
        .groupBy(*by)
        .agg(
            F.sum(row_count).alias("n_rows"),
            *(
                sum_where(F.col("defects").bitwiseAND(bit) > 0, row_count).alias(name)
                for name, bit in bits.items()
            ),
            F.sum(row_count - 1).alias("extra_copies"),
        )
    )
