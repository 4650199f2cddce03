"""Transformations that derive journeys, sessions and exit pages from the hit log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.functions.clock import timestamp_ntz_literal
from tundish.functions.parsing import strip_query_and_fragment
from tundish.functions.rates import any_true, is_true, percent
from tundish.funnel import EXPORT_DATE, FUNNEL
from tundish.operators.grouping import aggregate_by_id, union_all
from tundish.operators.ranking import rank_by_count
from tundish.operators.sequences import match_ordered_steps, sessionize

HIT_ORDER = ("hit_at", "hit_id")
STEP_TIMESTAMP_COLUMNS = ("landed_at", "signup_at", "trial_at", "paid_at")


def is_hit_type(*hit_types: str) -> Column:
    return F.col("hit_type").isin(*hit_types)


def filter_valid_hits(hits: DataFrame, *hit_types: str) -> DataFrame:
    """Keep hits with a visitor ID and timestamp, optionally filtered by type. Duplicates remain."""
    valid_hits = hits.filter(F.isnotnull("visitor_id") & F.isnotnull("hit_at"))
    return valid_hits.filter(is_hit_type(*hit_types)) if hit_types else valid_hits


def get_channel_visits(hits: DataFrame) -> DataFrame:
    """Return the visitor ID, timestamp, hit ID and channel of each valid visit."""
    return filter_valid_hits(hits, "visit").select("visitor_id", *HIT_ORDER, "channel")


def get_first_hit_times(hits: DataFrame, hit_type: str) -> DataFrame:
    """Return each visitor's earliest timestamp for ``hit_type`` as ``<hit_type>_at``."""
    first_hit_at = F.min("hit_at").alias(f"{hit_type}_at")
    return filter_valid_hits(hits, hit_type).groupBy("visitor_id").agg(first_hit_at)


def build_ordered_journeys(hits: DataFrame) -> DataFrame:
    """Build one journey per visitor from their first visit, counting steps only in funnel order."""
    acquisition_cols = ["partner_id", "channel", "device"]
    step_times = [F.col(f"at_{depth}") for depth in range(len(STEP_TIMESTAMP_COLUMNS))]
    depth = sum(time.isNotNull().cast("int") for time in step_times[1:])
    return match_ordered_steps(
        filter_valid_hits(hits, *FUNNEL.hit_types),
        key="visitor_id",
        time="hit_at",
        depth=FUNNEL.hit_depth(),
        n_steps=len(STEP_TIMESTAMP_COLUMNS),
        opening=F.struct("hit_id", *acquisition_cols),
    ).select(
        "visitor_id",
        *(f"opening.{name}" for name in acquisition_cols),
        *(time.alias(name) for time, name in zip(step_times, STEP_TIMESTAMP_COLUMNS)),
        FUNNEL.stage(depth).alias("funnel_stage"),
    )


def build_visitor_sessions(
    hits: DataFrame, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize hits by visitor, with hit and step counts and the entry channel and device."""
    is_step = is_true(is_hit_type(*(step.name for step in FUNNEL.later_steps)))
    aggregations = {
        "n_hits": (F.sum, F.lit(1)),
        "n_steps": (F.sum, is_step.cast("int")),
        "opening": (F.min, F.struct(*HIT_ORDER, "channel", "device")),
    }
    sessions = sessionize(
        filter_valid_hits(hits), "visitor_id", *HIT_ORDER, session_gap, aggregations
    )
    return sessions.select("*", "opening.channel", "opening.device").drop("opening")


def rank_exit_pages(hits: DataFrame) -> DataFrame:
    """Count and rank the last pages viewed by non-paying visitors, per drop-off step."""
    is_page_view = is_hit_type("visit", "page_view") & F.isnotnull("page_url")
    visitors = aggregate_by_id(
        filter_valid_hits(hits, "page_view", *FUNNEL.hit_types).select(
            "visitor_id",
            F.coalesce(FUNNEL.hit_depth(), F.lit(0)).alias("depth"),
            F.when(
                is_page_view,
                F.struct(
                    *HIT_ORDER, strip_query_and_fragment("page_url").alias("page")
                ),
            ).alias("view"),
        ),
        ["visitor_id"],
        FUNNEL.exit_step(F.max("depth")).alias("dropped_at"),
        F.max("view")["page"].alias("page"),
    )
    exit_counts = (
        visitors.dropna()
        .groupBy("dropped_at", "page")
        .agg(F.count("*").alias("n_leavers"))
    )
    return rank_by_count(exit_counts, "dropped_at", "n_leavers").select(
        *exit_counts.columns,
        percent("n_leavers", "group_total").alias("pct_of_step"),
        F.col("rank").alias("page_rank"),
    )


def reconcile_sources(
    journeys: DataFrame, hits: DataFrame, payments: DataFrame, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Count visitors by export stage, hit log stage and whether they have a payment.

    Hits and payments after ``as_of`` are ignored because they postdate the export. The sources
    are unioned and grouped once to avoid two outer joins.
    """
    cutoff = timestamp_ntz_literal(as_of + timedelta(days=1))
    step_hits = filter_valid_hits(hits, *FUNNEL.hit_types).filter(
        F.col("hit_at") < cutoff
    )
    charges = payments.filter((F.col("amount_cents") > 0) & (F.col("paid_at") < cutoff))
    combined_df = union_all(
        [
            journeys.select("visitor_id", FUNNEL.depth().alias("export")),
            step_hits.select("visitor_id", FUNNEL.hit_depth().alias("hit")),
            charges.select("visitor_id", F.lit(True).alias("billed")),
        ]
    )
    stage_exprs = (
        F.coalesce(FUNNEL.stage(F.max(source)), F.lit("absent")).alias(
            f"{source}_stage"
        )
        for source in ("export", "hit")
    )
    return (
        combined_df.filter(F.isnotnull("visitor_id"))
        .groupBy("visitor_id")
        .agg(*stage_exprs, any_true("billed").alias("has_payment"))
        .groupBy("export_stage", "hit_stage", "has_payment")
        .agg(F.count("*").alias("n_visitors"))
    )
