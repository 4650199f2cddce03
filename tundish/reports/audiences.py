"""Audience lists for marketing campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.functions.rates import any_true
from tundish.funnel import EXPORT_DATE
from tundish.operators.grouping import aggregate_by_id


def find_stalled_signups(
    journeys: DataFrame, as_of: date = EXPORT_DATE, grace_days: int = 7
) -> DataFrame:
    """Return visitors with no trial or payment whose latest signup is older than ``grace_days``."""
    has_progressed = F.col("started_trial") | F.col("converted_paid")
    age_days = F.datediff(F.lit(as_of), "signup_date").cast("long")
    detail_cols = ["event_id", "partner_id", "channel", "device", "signup_date"]
    signup = F.when(
        age_days.isNotNull(), F.struct(age_days.alias("days_stalled"), *detail_cols)
    )
    return (
        aggregate_by_id(
            journeys.filter(
                F.col("visitor_id").isNotNull() & (F.col("signed_up") | has_progressed)
            ),
            ["visitor_id"],
            F.min(signup).alias("latest"),
            any_true(has_progressed).alias("went_on"),
        )
        .filter(~F.col("went_on") & (F.col("latest.days_stalled") > grace_days))
        .select(
            "visitor_id", *(f"latest.{name}" for name in (*detail_cols, "days_stalled"))
        )
    )
