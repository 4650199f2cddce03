"""Job entry points that run the funnel reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tundish.journeys import aggregate_by_visitor, read_journeys
from tundish.reports import (
    audiences,
    conversion,
    findings,
    mix,
    quality,
    segments,
    trends,
)
from tundish.sources.inputs import read_input
from tundish.sources.lake import Lake


def channel_funnel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the pooled funnel per channel and in total, as a sanity check on an export."""
    return conversion.profile_funnel(read_input(spark, data_dir, "funnel_events"))


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journeys per partner with skipped steps, bad dates, inconsistent flags or duplicates."""
    return quality.count_integrity_violations(
        read_input(spark, data_dir, "funnel_events")
    )


def one_row_per_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per visitor, with their first touch and all steps they reached."""
    return aggregate_by_visitor(read_journeys(spark, data_dir))


def segment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels, devices and channel-device pairs by paid rate."""
    return segments.rank_segments(read_input(spark, data_dir, "funnel_events"))


def traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's share of payers with its share of traffic."""
    return segments.compute_traffic_and_payer_shares(read_journeys(spark, data_dir))


def dropoff_segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-off shares overall and within each segment, with the segment's paid rate."""
    return conversion.compute_dropoff_shares(
        read_input(spark, data_dir, "funnel_events")
    )


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel cube by partner, channel, country and device for BI tools."""
    return conversion.build_funnel_cube(read_input(spark, data_dir, "funnel_events"))


def device_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion gap between mobile and desktop per partner and step."""
    return segments.compute_mobile_gap(read_input(spark, data_dir, "funnel_events"))


def leak_fix_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate extra payers per partner and channel from a 5 percentage point lift at one step."""
    return segments.estimate_step_improvement_gains(
        read_input(spark, data_dir, "funnel_events")
    )


def monthly_partner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partner's monthly conversion, trend, best channel, top drop-off and days to pay."""
    return trends.build_partner_scorecard(read_journeys(spark, data_dir))


def partner_channel_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare time to payment between referral and paid social for each partner."""
    timing = conversion.step_timing(
        read_journeys(spark, data_dir), ["partner_id", "channel"]
    )
    return findings.faster_channel(timing, ["partner_id"])


def cohort_conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion within 1 to 90 days of landing for each channel's weekly cohorts."""
    return trends.compute_cohort_curves(read_journeys(spark, data_dir))


def rolling_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic and rolling 7- and 28-day paid rates per partner and channel."""
    return trends.compute_rolling_conversion(read_journeys(spark, data_dir))


def signup_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a channel's signup rate dropped or spiked, e.g. due to a broken form."""
    return trends.detect_signup_anomalies(read_journeys(spark, data_dir))


def open_trials_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, starting and ending trials per partner and day."""
    return trends.count_open_trials(read_journeys(spark, data_dir))


def time_to_paid_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's paid share by days since landing, censoring unfinished journeys."""
    return trends.estimate_payment_survival(read_journeys(spark, data_dir))


def mix_rate_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose conversion changes into channel mix effects and within-channel rate effects."""
    return mix.decompose_mix_and_rate_effects(read_journeys(spark, data_dir))


def mix_adjusted_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partner paid rates standardized to the same channel, device and country mix."""
    return mix.compute_raked_conversion(read_input(spark, data_dir, "funnel_events"))


def stalled_signups(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the re-engagement list: signups older than a week that never led to a trial."""
    audience = audiences.find_stalled_signups(read_journeys(spark, data_dir))
    return Lake(spark, out).table("stalled_signups").store(audience)
