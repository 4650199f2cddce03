"""Job entry points that run the clickstream analyses on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tundish.clickstream import attribution, sketches
from tundish.clickstream.hits import (
    rank_exit_pages,
    build_ordered_journeys,
    reconcile_sources,
    build_visitor_sessions,
)
from tundish.sources.inputs import read_input
from tundish.sources.lake import Lake


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "site_hits")


def journeys_from_hits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one journey per visitor with the timestamp of each step, matched in funnel order."""
    return (
        Lake(spark, out)
        .table("hit_journeys")
        .store(build_ordered_journeys(_read_hits(spark, data_dir)))
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile visitors across the journey export, the hit log and billing."""
    return reconcile_sources(
        read_input(spark, data_dir, "funnel_events"),
        _read_hits(spark, data_dir),
        read_input(spark, data_dir, "payments"),
    )


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's hits, splitting on inactivity gaps of more than 30 minutes."""
    return build_visitor_sessions(_read_hits(spark, data_dir))


def exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pages where visitors drop off, for each funnel step."""
    return rank_exit_pages(_read_hits(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute paid conversions to channels using four common rule-based models."""
    return attribution.compute_rule_based_attribution(_read_hits(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect on conversions from all visitors' paths."""
    return attribution.compute_removal_effects(_read_hits(spark, data_dir))


def approx_visitor_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a visitor sketch per partner and day, and estimate daily and 28-day reach from them."""
    daily_sketches = sketches.daily_visitor_sketches(_read_hits(spark, data_dir))
    return sketches.estimate_rolling_reach(
        Lake(spark, out).table("daily_visitor_sketches").store(daily_sketches)
    )


def approx_step_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between funnel steps, per channel."""
    return sketches.estimate_duration_quantiles(
        build_ordered_journeys(_read_hits(spark, data_dir))
    )


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of channels."""
    return sketches.estimate_audience_overlap(_read_hits(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor IDs and page URLs with at least 0.2% of all hits, and estimate their counts."""
    return sketches.find_heavy_hitters(_read_hits(spark, data_dir))
