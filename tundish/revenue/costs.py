"""Acquisition cost metrics: marketing spend per visitor and per payer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.clickstream.hits import HIT_ORDER, is_hit_type, filter_valid_hits
from tundish.functions.clock import month_start
from tundish.functions.parsing import extract_query_parameter
from tundish.functions.rates import sum_where, sum_columns
from tundish.funnel import EXPORT_DATE
from tundish.operators.grouping import aggregate_by_id, union_all, deduplicate_by_key
from tundish.reports.segments import count_visitors_and_payers


def aggregate_spend(spend: DataFrame, *by: str) -> DataFrame:
    """Deduplicate spend and sum net ``cost_cents`` per group, treating null costs as 0."""
    unique_spend = deduplicate_by_key(spend, "spend_id", *by, "cost_cents")
    return (
        unique_spend.fillna(0, "cost_cents")
        .groupBy(*by)
        .agg(*sum_columns("cost_cents"))
    )


def _join_results_and_costs(
    results: DataFrame, costs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Combine visitors, payers and costs per group, with null-safe full outer join semantics."""
    measures = [name for name in (*results.columns, *costs.columns) if name not in by]
    return (
        union_all([results, costs])
        .fillna(0, measures)
        .groupBy(*by)
        .agg(*sum_columns(*measures))
    )


def _aggregate_results_and_costs(
    journeys: DataFrame, spend: DataFrame, by: Sequence[str]
) -> DataFrame:
    unique_journeys = deduplicate_by_key(journeys, "event_id", *by, "converted_paid")
    return _join_results_and_costs(
        count_visitors_and_payers(unique_journeys, *by), aggregate_spend(spend, *by), by
    )


def compute_acquisition_costs(
    journeys: DataFrame, spend: DataFrame, by: Sequence[str] = ("partner_id", "channel")
) -> DataFrame:
    """Compute monthly cost per visitor and customer acquisition cost (CAC) for each group."""
    return (
        _aggregate_results_and_costs(
            journeys.withColumn("month", month_start("landing_date")),
            spend.withColumn("month", month_start("spend_date")),
            ["month", *by],
        )
        .filter(F.isnotnull("month"))
        .withColumns(
            {
                "cost_per_visitor_cents": F.try_divide("cost_cents", "visitors"),
                "cac_cents": F.try_divide("cost_cents", "paid"),
            }
        )
    )


def compute_campaign_results(hits: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute cost, visitors and subsequent payers per campaign, by first UTM-tagged visit."""
    campaign = extract_query_parameter("page_url", "utm_campaign")
    may_be_tagged = is_hit_type("visit") & F.col("page_url").contains("utm_campaign=")
    tagged_visit = F.when(F.isnotnull("campaign"), F.struct(*HIT_ORDER, "campaign"))
    visitors = aggregate_by_id(
        filter_valid_hits(hits)
        .filter(may_be_tagged | is_hit_type("paid"))
        .withColumn("campaign", F.when(is_hit_type("visit"), campaign)),
        ["visitor_id"],
        F.min(tagged_visit).alias("entry"),
        F.max(F.when(is_hit_type("paid"), F.col("hit_at"))).alias("last_paid_at"),
    )
    results = visitors.groupBy("entry.campaign").agg(
        F.count("*").alias("visitors"),
        F.count_if(F.col("last_paid_at") >= F.col("entry.hit_at")).alias("payers"),
    )
    return (
        _join_results_and_costs(
            results, aggregate_spend(spend, "campaign"), ["campaign"]
        )
        .filter(F.isnotnull("campaign"))
        .withColumn("cost_per_payer_cents", F.try_divide("cost_cents", "payers"))
    )


def simulate_social_to_referral_shift(
    journeys: DataFrame,
    spend: DataFrame,
    shift_fraction: float = 0.1,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Estimate payers lost and gained by moving ``shift_fraction`` of paid social spend to referral.

    Assumes a constant cost per payer in each channel. Returns one row per partner with spend in both.
    """
    channels = {"social": "paid_social", "referral": "referral"}
    is_social_or_referral = F.col("channel").isin(*channels.values())
    totals = _aggregate_results_and_costs(
        journeys.filter(is_social_or_referral & F.col("converted_paid")),
        spend.filter(is_social_or_referral & (F.col("spend_date") <= as_of)),
        ["partner_id", "channel"],
    )
    payers_lost = F.col("social_paid") * shift_fraction
    payers_gained = F.try_divide(
        F.col("social_cost_cents") * shift_fraction * F.col("referral_paid"),
        "referral_cost_cents",
    )
    return (
        totals.groupBy("partner_id")
        .agg(
            *(
                sum_where(F.col("channel") == channel, measure).alias(
                    f"{prefix}_{measure}"
                )
                for measure in ("cost_cents", "paid")
                for prefix, channel in channels.items()
            )
        )
        .filter(F.least("social_cost_cents", "referral_cost_cents") > 0)
        .withColumns(
            {
                "payers_lost": payers_lost,
                "payers_gained": payers_gained,
                "net_payers": payers_gained - payers_lost,
            }
        )
    )
