"""Identity resolution: group visitor IDs linked by logins, email links and checkouts by person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.functions.rates import any_true, percent
from tundish.funnel import FUNNEL
from tundish.journeys import landing_order
from tundish.operators.graphs import connected_components
from tundish.operators.grouping import first_by, aggregate_by_id, deduplicate_by_key
from tundish.operators.skew import lookup
from tundish.reports.conversion import SEGMENT_KEYS


def resolve_identities(links: DataFrame) -> DataFrame:
    """Map each linked ``visitor_id`` to ``component``, a representative ID for that person."""
    edges = links.select(
        F.col("visitor_id").alias("a"),
        F.coalesce("other_visitor_id", "visitor_id").alias("b"),
    )
    return connected_components(edges).withColumnRenamed("node", "visitor_id")


def persons(links: DataFrame) -> DataFrame:
    """Return each linked ID with its ``person_id`` (the person's smallest ID) and ID count."""
    identities = resolve_identities(links)
    person_ids = aggregate_by_id(
        identities,
        ["component"],
        F.min("visitor_id").alias("person_id"),
        F.count("*").alias("n_ids"),
    )
    return lookup(identities, person_ids, "component").drop("component")


def compute_person_funnel(journeys: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the person-level funnel by the channel and device of each person's first journey."""
    flags = [step.flag for step in FUNNEL.later_steps]
    columns = ["event_id", "landing_date", *SEGMENT_KEYS, *flags]
    identified = journeys.filter(F.isnotnull("visitor_id")).select(
        "visitor_id", *columns
    )
    person_key = F.coalesce("component", "visitor_id").alias("person")
    person_summaries = aggregate_by_id(
        deduplicate_by_key(
            lookup(identified, resolve_identities(links), "visitor_id", "left"),
            *columns,
            person_key,
        ),
        ["person"],
        first_by(landing_order(), SEGMENT_KEYS).alias("first"),
        F.count("*").alias("journeys"),
        *(any_true(flag).alias(flag) for flag in flags),
        (F.min("device") != F.max("device")).alias("is_cross_device"),
    )
    return (
        person_summaries.groupBy(*(f"first.{name}" for name in SEGMENT_KEYS))
        .agg(
            F.count("*").alias("persons"),
            F.sum("journeys").alias("journeys"),
            *FUNNEL.step_counts(),
            F.count_if("is_cross_device").alias("cross_device"),
        )
        .withColumn("conversion_pct", percent("paid", "persons"))
    )
