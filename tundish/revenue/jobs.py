"""Job entry points that build cost and revenue reports from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tundish.journeys import read_journeys
from tundish.revenue import cohorts, costs
from tundish.sources.inputs import read_input


def _read_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "channel_spend")


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's cost and its attributed visitors and payers."""
    return costs.compute_campaign_results(
        read_input(spark, data_dir, "site_hits"), _read_spend(spark, data_dir)
    )


def channel_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost per visitor and customer acquisition cost by month, partner and channel."""
    return costs.compute_acquisition_costs(
        read_journeys(spark, data_dir), _read_spend(spark, data_dir)
    )


def budget_shift_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's net change in payers if 10% of paid social spend moved to referral."""
    journeys = read_input(spark, data_dir, "funnel_events")
    return costs.simulate_social_to_referral_shift(
        journeys, _read_spend(spark, data_dir)
    )


def cac_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CAC payback period, in months, for each channel and monthly cohort."""
    payments = read_input(spark, data_dir, "payments")
    return cohorts.compute_payback(
        read_journeys(spark, data_dir), _read_spend(spark, data_dir), payments
    )


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and cumulative revenue per subscriber by channel and cohort."""
    payments = read_input(spark, data_dir, "payments")
    return cohorts.compute_retention(payments, read_journeys(spark, data_dir))


def partner_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly attributed revenue and commission for each partner."""
    payments, partners = (
        read_input(spark, data_dir, table) for table in ("payments", "partners")
    )
    return cohorts.compute_commissions(
        payments, read_journeys(spark, data_dir), partners
    )
