"""Headline findings: the top channels, devices, experiments and drop-off steps.

Rankings exclude null measures, apply no minimum segment size and break ties by name, ascending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.functions.rates import percent, round_half_up
from tundish.operators.grouping import union_all
from tundish.reports.conversion import SEGMENT_KEYS, add_up, compute_step_totals


def _top_k(
    df: DataFrame,
    measure: str,
    tiebreak_cols: Sequence[str],
    k: int,
    lowest: bool = False,
) -> DataFrame:
    order = F.asc(measure) if lowest else F.desc(measure)
    ranked = df.filter(F.col(measure).isNotNull()).orderBy(
        order, *map(F.asc_nulls_last, tiebreak_cols)
    )
    return ranked.limit(k)


def best_channel(overview: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` channels by unweighted mean of their partners' overall rates.

    Rates are averaged in whole hundredths so exact halves round up regardless of summation order.
    """
    hundredths = F.round(F.col("pct_overall_conversion") * 100)
    means = overview.groupBy("channel").agg(
        (F.round(F.avg(hundredths)) / 100).alias("avg_conv")
    )
    return _top_k(means, "avg_conv", ["channel"], k)


def biggest_leak(dropoff: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` steps with the most drop-offs."""
    step_dropoffs = dropoff.groupBy("dropped_at").agg(
        F.sum("visitors_dropped").alias("n_dropped")
    )
    return _top_k(step_dropoffs, "n_dropped", ["dropped_at"], k)


def best_experiment(results: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` experiments with the highest absolute lift, regardless of sample size."""
    rates = results.select(
        "test_name", "lift_pp", "control_conv_rate", "treatment_conv_rate"
    )
    return _top_k(rates, "lift_pp", ["test_name"], k)


def get_best_segments(totals: DataFrame, by: Sequence[str], k: int = 1) -> DataFrame:
    """Return the top segments by pooled paid rate, from step totals at that grain or finer."""
    return _top_k(_compute_pooled_rates(totals, by), "conv_rate", by, k)


def get_worst_segments(totals: DataFrame, by: Sequence[str], k: int = 1) -> DataFrame:
    """Return the bottom segments by pooled paid rate, from step totals at that grain or finer."""
    return _top_k(_compute_pooled_rates(totals, by), "conv_rate", by, k, lowest=True)


def _compute_pooled_rates(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    rate = round_half_up(percent("total_paid", "total_visitors"), 2)
    return add_up(totals, by).select(*by, rate.alias("conv_rate"))


def faster_channel(
    timing: DataFrame,
    by: Sequence[str] = (),
    candidate: str = "referral",
    baseline: str = "paid_social",
) -> DataFrame:
    """Return which of two channels has the shorter mean journey duration, overall or per group.

    Ties go to ``baseline``. A group is omitted unless both channels have a completed journey.
    """
    duration_cols = {name: f"{name}_days" for name in (candidate, baseline)}
    durations = (
        F.max(F.when(F.col("channel") == name, F.col("avg_days_full_journey"))).alias(
            column
        )
        for name, column in duration_cols.items()
    )
    days_saved = F.col(duration_cols[baseline]) - F.col(duration_cols[candidate])
    return (
        timing.filter(F.col("channel").isin(*duration_cols))
        .groupBy(*by)
        .agg(*durations)
        .filter(days_saved.isNotNull())
        .withColumns(
            {
                "faster_channel": F.when(days_saved > 0, candidate).otherwise(baseline),
                "faster_days": F.least(*duration_cols.values()),
                "is_tie": days_saved == 0,
            }
        )
    )


def compute_headline_findings(
    journeys: DataFrame,
    overview: DataFrame,
    dropoff: DataFrame,
    timing: DataFrame,
    experiments: DataFrame,
) -> DataFrame:
    """Return the six findings as rows of ``kpi``, ``subject``, ``detail`` and ``value``.

    Four come from precomputed reports; the two device findings share one scan of the journeys.
    """
    segment_totals = compute_step_totals(journeys, SEGMENT_KEYS)
    best_segment = get_best_segments(segment_totals, SEGMENT_KEYS)
    findings = [
        _format_finding("best_channel", best_channel(overview), "channel", "avg_conv"),
        _format_finding(
            "biggest_leak", biggest_leak(dropoff), "dropped_at", "n_dropped"
        ),
        _format_finding(
            "best_experiment", best_experiment(experiments), "test_name", "lift_pp"
        ),
        _format_finding(
            "best_device",
            get_best_segments(segment_totals, ["device"]),
            "device",
            "conv_rate",
        ),
        _format_finding(
            "best_channel_device", best_segment, "channel", "conv_rate", detail="device"
        ),
        _format_finding(
            "faster_channel", faster_channel(timing), "faster_channel", "faster_days"
        ),
    ]
    return union_all(findings)


def _format_finding(
    kpi: str, df: DataFrame, subject: str, value: str, detail: str | None = None
) -> DataFrame:
    return df.select(
        F.lit(kpi).alias("kpi"),
        F.col(subject).alias("subject"),
        (F.col(detail) if detail else F.lit(None).cast("string")).alias("detail"),
        F.col(value).cast("double").alias("value"),
    )
