"""Typed and enriched journeys for downstream jobs, with one wide row per funnel visit."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.functions.parsing import try_parse_date, parse_boolean_strict
from tundish.functions.rates import any_true
from tundish.funnel import DIMENSIONS, FUNNEL, Funnel
from tundish.operators.grouping import first_by, aggregate_by_id, deduplicate_by_key
from tundish.sources.inputs import read_input

IDENTITY_COLUMNS = ("event_id", "visitor_id", *DIMENSIONS)


def enrich_journeys(
    raw_df: DataFrame, *passthrough_cols: str, funnel: Funnel = FUNNEL
) -> DataFrame:
    """Cast raw journey columns and add the days between steps, furthest stage and drop-off point.

    Rows are never dropped or corrected. Unparseable dates become null, while invalid booleans fail
    the job. Durations depend only on the dates and may be negative; ``funnel_stage`` and
    ``dropped_at`` depend only on the flags. ``passthrough_cols`` are appended to the output.
    """
    flags_to_parse = [
        name
        for name, dtype in raw_df.dtypes
        if name in funnel.flags and dtype != "boolean"
    ]
    if flags_to_parse:
        raw_df = raw_df.withColumns(
            {name: parse_boolean_strict(name) for name in flags_to_parse}
        )
    date_cols, derived_cols = _build_journey_columns(funnel)
    typed_df = raw_df.select(
        *IDENTITY_COLUMNS, *date_cols, *funnel.flags, *passthrough_cols
    )
    return typed_df.select(
        *IDENTITY_COLUMNS,
        *funnel.dates,
        *funnel.flags,
        *derived_cols,
        *passthrough_cols,
    )


@cache
def _build_journey_columns(funnel: Funnel) -> tuple[list[Column], list[Column]]:
    """Build the parsed date and derived funnel columns. Cached because nearly every job uses them."""
    date_cols = [try_parse_date(name).alias(name) for name in funnel.dates]
    duration_cols = [
        F.datediff(transition.target.date, transition.source.date)
        .cast("long")
        .alias(transition.gap)
        for transition in funnel.transitions
    ]
    depth = funnel.depth()
    stage = funnel.stage(depth)
    exit_step = funnel.exit_step(depth)
    return date_cols, [
        *duration_cols,
        stage.alias("funnel_stage"),
        exit_step.alias("dropped_at"),
    ]


def read_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich the journey export. Spark prunes any columns that a job does not use."""
    return enrich_journeys(read_input(spark, data_dir, "funnel_events"))


def landing_order() -> list[Column]:
    """Return the journey sort keys: landing date (nulls last), then event ID."""
    return [F.col("landing_date").isNull(), F.col("landing_date"), F.col("event_id")]


def first_touch(journeys_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the first journey of each non-null ``visitor_id``."""
    return aggregate_by_id(
        journeys_df.filter(F.col("visitor_id").isNotNull()),
        ["visitor_id"],
        first_by(landing_order(), columns).alias("first"),
    ).select("visitor_id", "first.*")


def aggregate_by_visitor(journeys_df: DataFrame) -> DataFrame:
    """Return the first journey and the steps reached in any journey per non-null ``visitor_id``."""
    first_touch_cols = [*DIMENSIONS, "landing_date"]
    flags = [step.flag for step in FUNNEL.later_steps]
    identified_df = journeys_df.filter(F.col("visitor_id").isNotNull())
    return aggregate_by_id(
        deduplicate_by_key(
            identified_df, "event_id", "visitor_id", *first_touch_cols, *flags
        ),
        ["visitor_id"],
        first_by(landing_order(), ["event_id", *first_touch_cols]).alias("first"),
        *(any_true(flag).alias(flag) for flag in flags),
        F.count("*").alias("n_journeys"),
    ).select("visitor_id", "first.*", *flags, "n_journeys")


def get_paid_outcomes(journeys_df: DataFrame) -> DataFrame:
    """Return whether each non-null ``visitor_id`` converted to paid in any journey."""
    return (
        journeys_df.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(any_true("converted_paid").alias("converted_paid"))
    )
