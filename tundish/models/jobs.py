"""Job entry points that run the models on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tundish.funnel import EXPORT_DATE
from tundish.journeys import read_journeys
from tundish.models import behaviour, conversion, forecast, shrinkage, spend_response
from tundish.operators.grouping import deduplicate_by_key
from tundish.sources.inputs import read_input


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate adjusted conversion odds ratios for each partner, channel, country and device."""
    return conversion.estimate_odds_ratios(read_input(spark, data_dir, "funnel_events"))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each journey's conversion probability from features available at landing."""
    return conversion.score_journeys(read_journeys(spark, data_dir))


def days_to_paid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days from trial to payment, for scheduling reminders."""
    return conversion.predict_days_to_paid(read_journeys(spark, data_dir))


def treatment_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the treatment's uplift in conversion probability for each test participant."""
    assignments = read_input(spark, data_dir, "ab_tests")
    return conversion.predict_uplift(assignments, read_journeys(spark, data_dir))


def trial_conversion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each first trial's 45-day conversion probability from pre-trial activity."""
    return behaviour.score_trials(read_input(spark, data_dir, "site_hits"))


def visitor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitors into five clusters by browsing and return activity, and flag payers."""
    return behaviour.cluster_visitors(read_input(spark, data_dir, "site_hits"))


def segment_rate_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paid rates for the most granular segments, shrunk to reduce sampling noise."""
    return shrinkage.compute_shrunk_rates(read_input(spark, data_dir, "funnel_events"))


def signup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily signups per channel for the export's last four weeks."""
    return forecast.forecast_signups(read_journeys(spark, data_dir))


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each channel's lagged, saturating spend response and propose a budget reallocation."""
    paid_journeys = read_journeys(spark, data_dir).filter("converted_paid")
    payers = deduplicate_by_key(paid_journeys, "event_id", "channel", "paid_date")
    return _build_budget_plan(
        read_input(spark, data_dir, "channel_spend"), payers, EXPORT_DATE
    )


def regional_spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit response curves on randomised budgets and propose a reallocation per sales region."""
    spend = read_input(spark, data_dir, "regional_spend")
    payers = read_input(spark, data_dir, "regional_payers")
    as_of = spend_response.get_last_covered_date(spend, payers)
    return _build_budget_plan(spend, payers.distinct(), as_of, "region_id")


def _build_budget_plan(
    spend: DataFrame, payers: DataFrame, as_of: date, *group_cols: str
) -> DataFrame:
    weekly = spend_response.aggregate_weekly_spend_and_payers(
        spend, payers, group_cols, as_of
    )
    return spend_response.propose_budget(
        spend_response.fit_response_curves(weekly, group_cols), group_cols
    )
