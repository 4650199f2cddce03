"""Conversion, drop-off and timing metrics for each funnel step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.rates import (
    count_true,
    percent,
    round_half_up,
    round_half_even,
    sum_where,
    sum_columns,
)
from tundish.funnel import DIMENSIONS, FUNNEL, Funnel, Step
from tundish.operators.grouping import window_by_id

OVERVIEW_KEYS = ("channel", "partner_id")
SEGMENT_KEYS = ("channel", "device")


def _total_column_name(step: Step) -> str:
    return f"total_{step.volume}"


def compute_step_totals(
    journeys: DataFrame, by: Sequence[str], funnel: Funnel = FUNNEL
) -> DataFrame:
    """Count journeys per group and step. A total is null if its flag is all null in the group."""
    return journeys.groupBy(*by).agg(
        F.count("*").alias(_total_column_name(funnel.entry)),
        *(
            count_true(step.flag).alias(_total_column_name(step))
            for step in funnel.later_steps
        ),
    )


def add_up(totals: DataFrame, by: Sequence[str], funnel: Funnel = FUNNEL) -> DataFrame:
    """Sum :func:`compute_step_totals` results across batches or to a coarser grain."""
    return totals.groupBy(*by).agg(*sum_columns(*map(_total_column_name, funnel.steps)))


def with_step_rates(totals: DataFrame, funnel: Funnel = FUNNEL) -> DataFrame:
    """Add per-step and overall conversion rates. A rate can exceed 100 if steps are skipped."""

    def compute_rate(source: Step, target: Step) -> Column:
        return round_half_up(
            percent(_total_column_name(target), _total_column_name(source)), 2
        )

    rates = {
        f"pct_{t.name}": compute_rate(t.source, t.target) for t in funnel.transitions
    }
    return totals.withColumns(
        {**rates, "pct_overall_conversion": compute_rate(funnel.entry, funnel.goal)}
    )


def overview(
    journeys: DataFrame, by: Sequence[str] = OVERVIEW_KEYS, funnel: Funnel = FUNNEL
) -> DataFrame:
    """Compute step totals, step rates and the overall conversion rate for each group."""
    return with_step_rates(compute_step_totals(journeys, by, funnel), funnel)


def filter_dropoffs(journeys: DataFrame) -> DataFrame:
    """Return the journeys that dropped off before the final step."""
    return journeys.filter(F.col("dropped_at").isNotNull())


def dropoff(
    journeys: DataFrame, by: Sequence[str] = SEGMENT_KEYS, funnel: Funnel = FUNNEL
) -> DataFrame:
    """Count drop-offs per exit step and segment, with the segment's share of that step's total.

    ``slice_conversion_rate`` is the paid rate among drop-offs, so it is never above zero; it is
    part of the published schema. :func:`compute_dropoff_shares` gives the segment's actual rate.
    """
    n_dropped = F.count("*")
    n_dropped_at_step = F.sum(n_dropped).over(Window.partitionBy("dropped_at"))
    return (
        filter_dropoffs(journeys)
        .groupBy("dropped_at", *by)
        .agg(
            n_dropped.alias("visitors_dropped"),
            round_half_up(percent(n_dropped, n_dropped_at_step), 2).alias(
                "pct_of_stage_dropoffs"
            ),
            round_half_up(percent(count_true(funnel.goal.flag), n_dropped), 2).alias(
                "slice_conversion_rate"
            ),
        )
    )


def compute_dropoff_shares(
    journeys: DataFrame, by: Sequence[str] = SEGMENT_KEYS, funnel: Funnel = FUNNEL
) -> DataFrame:
    """Compute each segment's paid rate, and its per-step drop-off rate and share of all drop-offs."""
    count, depth = F.col("count"), F.col("depth")
    is_dropoff = depth < len(funnel.transitions)
    counts = journeys.groupBy(*by, funnel.depth().alias("depth")).count()
    total_dropoffs = counts.agg(sum_where(is_dropoff, count)).scalar()
    segment_window = Window.partitionBy(*by)
    n_reached = F.sum(count).over(segment_window.orderBy(depth.desc()))
    payers = sum_where(~is_dropoff, count).over(segment_window)
    return filter_dropoffs(
        counts.select(
            funnel.exit_step(depth).alias("dropped_at"),
            *by,
            count.alias("visitors_dropped"),
            percent(count, total_dropoffs).alias("pct_of_all_leavers"),
            percent(count, n_reached).alias("step_loss_pct"),
            percent(payers, F.sum(count).over(segment_window)).alias(
                "segment_conversion_rate"
            ),
        )
    )


def step_timing(
    journeys: DataFrame, by: Sequence[str] = ("channel",), funnel: Funnel = FUNNEL
) -> DataFrame:
    """Compute mean and exact median days per step, and the mean duration of completed journeys.

    Spark's median keeps one counter per distinct value. Durations are whole days, so the
    aggregation state is bounded by the date range regardless of group size.
    """
    measures = {}
    for transition in funnel.transitions:
        measures[f"avg_days_{transition.name}"] = F.avg(transition.gap)
        measures[f"med_days_{transition.name}"] = F.median(transition.gap)
    measures["avg_days_full_journey"] = F.avg(funnel.full_journey_days())
    return journeys.groupBy(*by).agg(
        F.count("*").alias(_total_column_name(funnel.entry)),
        *(round_half_up(measure, 1).alias(name) for name, measure in measures.items()),
    )


def profile_funnel(
    raw: DataFrame, by: str = "channel", funnel: Funnel = FUNNEL
) -> DataFrame:
    """Profile a raw export with pooled funnel metrics per non-null ``by`` value and in total.

    Visitors are rows with a non-null entry flag. Rates use half-even rounding.
    """

    def compute_rate(source: Step, target: Step, digits: int) -> Column:
        return round_half_even(F.try_divide(target.volume, source.volume) * 100, digits)

    # A rollup of empty input has no total row. An all-null row forces one without changing counts.
    null_row = raw.sparkSession.range(1, numPartitions=1).select()
    return (
        raw.select(by, *funnel.flags)
        .unionByName(null_row, allowMissingColumns=True)
        .rollup(by)
        .agg(
            (F.grouping(by) == 1).alias("is_total"),
            F.count(funnel.entry.flag).alias(funnel.entry.volume),
            *funnel.step_counts(),
        )
        .filter(F.col("is_total") | F.col(by).isNotNull())
        .select(
            "is_total",
            by,
            *(step.volume for step in funnel.steps),
            *(
                compute_rate(t.source, t.target, 1).alias(t.name)
                for t in funnel.transitions
            ),
            compute_rate(funnel.entry, funnel.goal, 2).alias("overall_conv"),
        )
    )


def build_funnel_cube(
    journeys: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate the funnel over every subset of the dimensions, with exact unique visitor counts.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first in the highest bit.

    A distinct count over a cube would shuffle every visitor once per grouping set. A visitor in a
    single cell adds exactly one to each subtotal containing it, so those are pre-aggregated and
    only the few multi-cell visitors need a distinct count by ID.
    """
    volume_sums = sum_columns(*(step.volume for step in FUNNEL.steps))
    per_visitor = (
        journeys.groupBy(*dimensions, "visitor_id")
        .agg(F.count("*").alias("visitors"), *FUNNEL.step_counts())
        .withColumn("cells", F.count("*").over(window_by_id("visitor_id")))
    )
    is_multi_cell = F.col("cells") > 1
    cells = per_visitor.groupBy(
        *dimensions, F.when(is_multi_cell, F.col("visitor_id")).alias("roamer")
    ).agg(
        *volume_sums,
        F.count(F.when(~is_multi_cell, F.col("visitor_id"))).alias("settled"),
    )
    return (
        cells.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            (F.sum("settled") + F.count_distinct("roamer")).alias("unique_visitors"),
            *volume_sums,
        )
        .select(
            "rolled_up",
            *dimensions,
            "visitors",
            "unique_visitors",
            *(step.volume for step in FUNNEL.later_steps),
            percent("paid", "visitors").alias("conversion_pct"),
        )
    )
