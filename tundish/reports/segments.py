"""Segment comparisons: ranks, shares, device gaps and estimated gains from reducing drop-off."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.rates import percent, round_half_up, sum_where, sum_columns
from tundish.funnel import DIMENSIONS, FUNNEL
from tundish.operators.grouping import unpivot_dimensions


def count_visitors_and_payers(journeys: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``visitors`` and ``paid`` per group, the base aggregate for most comparisons."""
    return journeys.groupBy(*by).agg(
        F.count("*").alias("visitors"), F.count_if("converted_paid").alias("paid")
    )


def rank_segments(journeys: DataFrame) -> DataFrame:
    """Rank channels, devices and their pairs by rounded paid rate, descending and ascending."""
    level = (
        F.when(F.grouping("device") == 1, "channel")
        .when(F.grouping("channel") == 1, "device")
        .otherwise("channel_device")
    )
    level_window = Window.partitionBy("level")
    return (
        count_visitors_and_payers(journeys, "channel", "device")
        .groupingSets(
            [["channel"], ["device"], ["channel", "device"]], "channel", "device"
        )
        .agg(level.alias("level"), *sum_columns("visitors", "paid"))
        .select("level", "channel", "device", "visitors", "paid")
        .withColumn("conv_rate", round_half_up(percent("paid", "visitors"), 2))
        .withColumns(
            {
                "best_rank": F.rank()
                .over(level_window.orderBy(F.desc("conv_rate")))
                .cast("long"),
                "worst_rank": F.rank()
                .over(level_window.orderBy("conv_rate"))
                .cast("long"),
            }
        )
    )


def compute_traffic_and_payer_shares(
    journeys: DataFrame, dimensions: Sequence[str] = (*DIMENSIONS, "dropped_at")
) -> DataFrame:
    """Compute each dimension value's share of all journeys and of all payers."""
    dimension_window = Window.partitionBy("dimension")
    return (
        unpivot_dimensions(
            count_visitors_and_payers(journeys, *dimensions),
            dimensions,
            "visitors",
            "paid",
        )
        .groupBy("dimension", "value")
        .agg(*sum_columns("visitors", "paid"))
        .withColumns(
            {
                "traffic_pct": percent(
                    "visitors", F.sum("visitors").over(dimension_window)
                ),
                "paid_pct": percent("paid", F.sum("paid").over(dimension_window)),
            }
        )
    )


def count_step_transitions(depths: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``n_entering`` and ``n_passing`` per group and ``step`` from rows with a ``depth``.

    Reaching a step counts as passing all earlier steps, so no rate can exceed 100.
    """
    reached_counts = depths.groupBy(*by).agg(
        *(
            F.count_if(F.col("depth") >= n).alias(f"reached_{n}")
            for n in range(len(FUNNEL.steps))
        )
    )
    step_structs = (
        F.struct(
            F.lit(transition.name).alias("step"),
            F.col(f"reached_{transition.depth}").alias("n_entering"),
            F.col(f"reached_{transition.depth + 1}").alias("n_passing"),
        )
        for transition in FUNNEL.transitions
    )
    return reached_counts.select(*by, F.inline(F.array(*step_structs)))


def compare_step_rates(
    depths: DataFrame, by: Sequence[str], column: str, values: Sequence[str]
) -> DataFrame:
    """Pivot per-step entry counts (``<value>_n``) and pass rates (``<value>_pct``) on ``column``."""
    n_entering = {
        value: sum_where(F.col(column) == value, "n_entering") for value in values
    }
    n_passing = {
        value: sum_where(F.col(column) == value, "n_passing") for value in values
    }
    return (
        count_step_transitions(
            depths.filter(F.col(column).isin(*values)), [*by, column]
        )
        .groupBy(*by, "step")
        .agg(
            *(n_entering[value].alias(f"{value}_n") for value in values),
            *(
                percent(n_passing[value], n_entering[value]).alias(f"{value}_pct")
                for value in values
            ),
        )
    )


def compute_mobile_gap(
    journeys: DataFrame, by: Sequence[str] = ("partner_id",)
) -> DataFrame:
    """Compute the desktop-mobile rate gap per step and the resulting lost mobile conversions."""
    depths = journeys.withColumn("depth", FUNNEL.depth())
    return (
        compare_step_rates(depths, by, "device", ["mobile", "desktop"])
        .withColumn("gap_pp", F.col("desktop_pct") - F.col("mobile_pct"))
        .withColumn("mobile_missed", F.col("gap_pp") * F.col("mobile_n") / 100)
    )


def estimate_step_improvement_gains(
    journeys: DataFrame,
    by: Sequence[str] = ("partner_id", "channel"),
    improvement: float = 0.05,
) -> DataFrame:
    """Estimate extra payers if one step's rate rises by ``improvement``, with later rates fixed."""
    n_entering = F.col("n_entering")
    n_passing = F.col("n_passing")
    extra_passing = F.col("extra_passing")
    is_last = F.col("step") == FUNNEL.transitions[-1].name
    payers = F.max(F.when(is_last, n_passing)).over(Window.partitionBy(*by))
    return (
        count_step_transitions(journeys.withColumn("depth", FUNNEL.depth()), by)
        .withColumn(
            "extra_passing", F.least(n_entering * improvement, n_entering - n_passing)
        )
        .withColumn(
            "extra_paid",
            F.when(is_last, extra_passing).otherwise(
                F.try_divide(extra_passing * payers, n_passing)
            ),
        )
    )
