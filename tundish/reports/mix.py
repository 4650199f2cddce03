"""Conversion rates adjusted for traffic mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.clock import month_start
from tundish.functions.rates import percent, sum_where
from tundish.reports.segments import count_visitors_and_payers
from tundish.sources.scratch import materialized

MIX_COLUMNS = ("channel", "device", "country")
_ITERATIONS_PER_PLAN = 3


def decompose_mix_and_rate_effects(
    journeys: DataFrame, by: str = "channel"
) -> DataFrame:
    """Decompose the month-over-month change in conversion into mix and rate effects.

    Each effect is weighted by the mean of both months, so they sum to the overall change with no
    residual. A group missing from one month uses its rate from the other.
    """
    monthly = count_visitors_and_payers(
        journeys, month_start("landing_date").alias("landed"), by
    )
    # Emit each month twice: as the current period, and as the next month's prior period.
    periods = monthly.withColumn("is_prior", F.explode(F.lit([False, True])))
    totals = (
        sum_where(F.col("is_prior") == is_prior, name).alias(prefix + name)
        for prefix, is_prior in (("", False), ("prior_", True))
        for name in ("visitors", "paid")
    )
    month = F.add_months("landed", F.col("is_prior").cast("int")).alias("month")
    month_window = Window.partitionBy("month")
    share, prior_share = (
        F.try_divide(name, F.sum(name).over(month_window))
        for name in ("visitors", "prior_visitors")
    )
    raw_rate = F.try_divide("paid", "visitors")
    raw_prior_rate = F.try_divide("prior_paid", "prior_visitors")
    rate = F.coalesce(raw_rate, raw_prior_rate)
    prior_rate = F.coalesce(raw_prior_rate, raw_rate)
    return (
        periods.groupBy(month, by)
        .agg(*totals)
        .select(
            "month",
            by,
            share.alias("traffic_share"),
            prior_share.alias("prior_share"),
            rate.alias("paid_rate"),
            prior_rate.alias("prior_rate"),
            (100 * (share - prior_share) * (rate + prior_rate) / 2).alias(
                "mix_effect_pp"
            ),
            (100 * (rate - prior_rate) * (share + prior_share) / 2).alias(
                "rate_effect_pp"
            ),
        )
        .dropna(subset=["month", "traffic_share", "prior_share"])
    )


def compute_raked_conversion(
    journeys: DataFrame,
    by: str = "partner_id",
    mix_cols: Sequence[str] = MIX_COLUMNS,
    sweeps: int = 20,
) -> DataFrame:
    """Compute each group's paid rate reweighted to the overall traffic mix.

    Uses raking (iterative proportional fitting): each of the ``sweeps`` iterations rescales the
    weights to the overall marginals of each column in ``mix_cols``. ``effective_visitors`` is the
    effective sample size. Journeys in a cell share a weight, so raking runs on cell aggregates.
    """
    cells = materialized(count_visitors_and_payers(journeys, by, *mix_cols))
    raked = cells.withColumn("mass", F.col("visitors").cast("double"))
    for name in mix_cols:
        target_total = F.sum("visitors").alias(f"target_{name}")
        targets = cells.groupBy(F.col(name).alias("value")).agg(target_total)
        raked = raked.join(targets, F.col(name).eqNullSafe(F.col("value"))).drop(
            "value"
        )
    for iteration in range(sweeps):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            raked = materialized(raked)
        for name in mix_cols:
            marginal_total = F.sum("mass").over(Window.partitionBy(by, name))
            raked = raked.withColumn(
                "mass", F.col("mass") * F.col(f"target_{name}") / marginal_total
            )
    weighted_count = F.col("mass")
    weight = weighted_count / F.col("visitors")
    return raked.groupBy(by).agg(
        F.sum("visitors").alias("visitors"),
        percent(F.sum("paid"), F.sum("visitors")).alias("raw_pct"),
        percent(F.sum(weight * F.col("paid")), F.sum(weighted_count)).alias(
            "adjusted_pct"
        ),
        (F.sum(weighted_count) ** 2 / F.sum(weight * weighted_count)).alias(
            "effective_visitors"
        ),
    )
