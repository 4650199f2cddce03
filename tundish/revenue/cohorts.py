"""Cohort revenue reports: acquisition payback, subscriber retention and partner commissions.

Payments are pre-aggregated by visitor and month, so even a heavily shared visitor ID contributes
at most one row per month to any join or window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.clock import month_start, calendar_months_between
from tundish.functions.rates import percent, sum_columns
from tundish.journeys import first_touch
from tundish.operators.grouping import union_all, deduplicate_by_key
from tundish.revenue.costs import aggregate_spend

COHORT_KEYS = ("channel", "cohort_month")


def aggregate_monthly_payments(payments: DataFrame) -> DataFrame:
    """Return net ``revenue_cents`` and an ``is_active`` flag per non-null visitor ID and month."""
    identified_payments = payments.filter(F.isnotnull("visitor_id"))
    month = month_start("paid_at").alias("month")
    return (
        deduplicate_by_key(
            identified_payments, "payment_id", "visitor_id", month, "amount_cents"
        )
        .groupBy("visitor_id", "month")
        .agg(
            F.sum("amount_cents").alias("revenue_cents"),
            F.bool_or(F.col("amount_cents") > 0).alias("is_active"),
        )
    )


def compute_payback(
    journeys: DataFrame, spend: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the months until each channel's landing cohort first breaks even on its spend."""
    visitor_cohorts = (
        first_touch(journeys, "channel", "landing_date")
        .filter(F.isnotnull("landing_date"))
        .withColumn("cohort_month", month_start("landing_date"))
    )
    # The join yields one row per visitor and payment month, so count only each visitor's first row.
    is_first_row = (
        F.row_number().over(Window.partitionBy("visitor_id").orderBy("month")) == 1
    )
    revenue = visitor_cohorts.join(
        aggregate_monthly_payments(payments), "visitor_id", "left"
    ).select(
        *COHORT_KEYS,
        F.greatest(calendar_months_between("cohort_month", "month"), F.lit(0)).alias(
            "age"
        ),
        is_first_row.cast("long").alias("visitors"),
        "revenue_cents",
    )
    costs = aggregate_spend(
        spend.withColumn("cohort_month", month_start("spend_date")), *COHORT_KEYS
    )
    measures = ["visitors", "cost_cents", "revenue_cents"]
    totals_by_age = (
        union_all([revenue, costs])
        .fillna(0)
        .groupBy(*COHORT_KEYS, "age")
        .agg(*sum_columns(*measures))
    )

    age = F.col("age")
    profit = F.col("revenue_cents") - F.col("cost_cents")
    # A cohort with no costs or payments in its first month breaks even at age 0.
    break_even_age = F.when(F.min(age) > 0, 0).otherwise(
        F.min(F.when(F.col("balance") >= 0, age))
    )
    return (
        totals_by_age.withColumn(
            "balance", F.sum(profit).over(Window.partitionBy(*COHORT_KEYS).orderBy(age))
        )
        .groupBy(*COHORT_KEYS)
        .agg(*sum_columns(*measures), break_even_age.alias("payback_months"))
        .filter(F.col("visitors") > 0)
    )


def compute_retention(payments: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compute active subscribers and revenue by channel, cohort and months since first payment."""
    first_paid_month = F.min(F.when(F.col("is_active"), F.col("month")))
    cohort_window = Window.partitionBy(*COHORT_KEYS)
    # Every subscriber is active in their first payment month, so the maximum is the cohort size.
    cohort_size = F.max("n_active").over(cohort_window)
    cumulative_revenue = F.sum("revenue_cents").over(cohort_window.orderBy("month_no"))
    return (
        aggregate_monthly_payments(payments)
        .withColumn(
            "cohort_month", first_paid_month.over(Window.partitionBy("visitor_id"))
        )
        .filter(F.col("month") >= F.col("cohort_month"))
        .join(first_touch(journeys, "channel"), "visitor_id", "left")
        .groupBy(
            *COHORT_KEYS,
            calendar_months_between("cohort_month", "month").alias("month_no"),
        )
        .agg(F.count_if("is_active").alias("n_active"), *sum_columns("revenue_cents"))
        .select(
            *COHORT_KEYS,
            "month_no",
            cohort_size.alias("cohort_size"),
            "n_active",
            percent("n_active", cohort_size).alias("retention_pct"),
            "revenue_cents",
            (cumulative_revenue / cohort_size).alias("value_per_subscriber_cents"),
        )
    )


def compute_commissions(
    payments: DataFrame, journeys: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compute monthly net revenue and commission per partner, using first-touch attribution.

    Unattributed revenue is grouped under a null ``partner_id``. The commission is rounded to whole
    cents, half away from zero, and is null if the partner has no commission rate.
    """
    commission = (
        F.col("revenue_cents").cast("decimal(20,0)") * F.col("commission_bps") / 10_000
    )
    return (
        aggregate_monthly_payments(payments)
        .join(first_touch(journeys, "partner_id"), "visitor_id", "left")
        .groupBy("partner_id", "month")
        .agg(F.count_if("is_active").alias("n_payers"), *sum_columns("revenue_cents"))
        .join(partners.select("partner_id", "commission_bps"), "partner_id", "left")
        .withColumn("commission_cents", F.round(commission).cast("long"))
    )
