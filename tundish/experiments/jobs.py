"""Experiment setup and analysis jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tundish.experiments import arms, assignment, inference, participants
from tundish.journeys import read_journeys
from tundish.sources.csv_files import write_csv
from tundish.sources.inputs import read_input
from tundish.sources.lake import Lake


def _read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ab_tests")


def experiment_setup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrol exactly 30% of the visitors and write their tests, arms and outcomes as CSV."""
    enrolled = assignment.enrol_exact_share(
        read_input(spark, data_dir, "funnel_events"),
        read_input(spark, data_dir, "experiments"),
    )
    write_csv(enrolled, Lake(spark, out).path("assignments"))
    return enrolled


def sticky_arm_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrol about 30% of the visitors, keeping assignments stable as new visitors arrive."""
    return assignment.enrol_by_hash(
        read_input(spark, data_dir, "funnel_events"),
        read_input(spark, data_dir, "experiments"),
    )


def outcome_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each assignment's recorded outcome with the outcome derived from the journeys."""
    journeys = read_input(spark, data_dir, "funnel_events")
    return assignment.attach_outcomes(_read_assignments(spark, data_dir), journeys)


def arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, conversions and rate for all variants, including misspelt and extra ones."""
    return arms.compute_variant_stats(_read_assignments(spark, data_dir))


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistical significance and 95% confidence interval of each test's lift."""
    return inference.compute_significance(_read_assignments(spark, data_dir))


def experiment_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each test is large enough for 90% power at the 5% significance level."""
    return inference.compute_power_analysis(_read_assignments(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broken randomisation: sample ratio mismatch and visitors assigned to both arms."""
    experiments = read_input(spark, data_dir, "experiments")
    return inference.check_sample_ratio(_read_assignments(spark, data_dir), experiments)


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each test's lift interval, for arms too small for the normal approximation."""
    return inference.compute_bootstrap_interval(_read_assignments(spark, data_dir))


def arm_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that each variant is the best in its test, for any number of arms."""
    return inference.compute_win_probabilities(_read_assignments(spark, data_dir))


def experiment_segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's lift by partner, channel, country and device, with FDR control."""
    return participants.compute_segment_lift(
        _read_assignments(spark, data_dir), read_journeys(spark, data_dir)
    )


def stratified_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's lift, post-stratified by channel and device."""
    return participants.compute_stratified_lift(
        _read_assignments(spark, data_dir), read_journeys(spark, data_dir)
    )


def experiment_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's lift at every funnel step."""
    journeys = read_input(spark, data_dir, "funnel_events")
    return participants.compute_step_lift(_read_assignments(spark, data_dir), journeys)


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each test's lift by its visitors' arms in other tests to reveal interactions."""
    return participants.compute_overlap_lift(_read_assignments(spark, data_dir))


def cumulative_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's cumulative lift and z statistic by day."""
    journeys = read_journeys(spark, data_dir)
    return participants.compute_cumulative_lift(
        _read_assignments(spark, data_dir), journeys
    )


def sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test's earliest stopping day, with a p-value that is valid under daily peeking."""
    tables = _read_assignments(spark, data_dir), read_journeys(spark, data_dir)
    return participants.find_stopping_days(
        participants.compute_point_in_time_lift(*tables)
    )


def experiment_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's lift in revenue per participant, net of refunds."""
    payments = read_input(spark, data_dir, "payments")
    return participants.compute_revenue_lift(
        _read_assignments(spark, data_dir), payments
    )
