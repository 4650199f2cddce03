"""Visitor enrolment, test and arm assignment, and outcome attribution.

Randomisation hashes the visitor id with a seed, so results are deterministic regardless of row
order, partitioning and retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tundish.experiments.arms import CONTROL, TREATMENT, planned_treatment_pct
from tundish.functions.hashing import hash_to_uniform
from tundish.functions.rates import is_true
from tundish.journeys import get_paid_outcomes
from tundish.operators.ranking import exact_sample
from tundish.operators.skew import lookup_materialized
from tundish.sources.scratch import materialized

ENROLLED_SHARE = 0.3
SEED = 42


def assign_arms(
    visitors: DataFrame, experiments: DataFrame, seed: int = SEED
) -> DataFrame:
    """Add a uniformly chosen ``test_name`` and a ``variant`` based on that test's planned split."""
    if not (n_tests := experiments.count()):
        raise ValueError("no test is registered, so nobody can be assigned")
    allocations = experiments.select(
        "test_name",
        planned_treatment_pct().alias("_treatment_pct"),
        (F.row_number().over(Window.orderBy("test_name")) - 1).alias("_test_no"),
    )
    test_index = (hash_to_uniform("visitor_id", seed, "test") * n_tests).cast("int")
    is_treated = hash_to_uniform("visitor_id", seed, "arm") * 100 < F.col(
        "_treatment_pct"
    )
    variant = F.when(is_treated, TREATMENT).otherwise(CONTROL).alias("variant")
    assigned = visitors.join(allocations, test_index == F.col("_test_no"))
    return assigned.select(*visitors.columns, "test_name", variant)


def enrol_exact_share(
    journeys: DataFrame,
    experiments: DataFrame,
    share: float = ENROLLED_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Enrol exactly ``share`` of the visitors into 50/50 splits and add their ``converted`` flag."""
    population = materialized(get_paid_outcomes(journeys))
    enrolled = exact_sample(population, "visitor_id", share, seed)
    even_splits = experiments.withColumn("treatment_pct", F.lit(50))
    return assign_arms(enrolled, even_splits, seed).select(
        "visitor_id", "test_name", "variant", F.col("converted_paid").alias("converted")
    )


def enrol_by_hash(
    journeys: DataFrame,
    experiments: DataFrame,
    share: float = ENROLLED_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Enrol each visitor with probability ``share``, independently of other visitors."""
    visitors = journeys.select("visitor_id").dropna().distinct()
    is_enrolled = hash_to_uniform("visitor_id", seed, "enrolment") < share
    return assign_arms(visitors, experiments, seed).select(
        "visitor_id",
        is_enrolled.alias("is_enrolled"),
        *(
            F.when(is_enrolled, F.col(name)).alias(name)
            for name in ("test_name", "variant")
        ),
    )


def attach_outcomes(assignments: DataFrame, journeys: DataFrame) -> DataFrame:
    """Join each assignment to its paid outcome and flag mismatches with the recorded outcome."""
    has_paid = is_true("converted_paid")
    return lookup_materialized(
        assignments, get_paid_outcomes(journeys), "visitor_id", "left"
    ).select(
        *assignments.columns,
        F.isnotnull("converted_paid").alias("has_journey"),
        has_paid.alias("converted_paid"),
        is_true(F.col("converted") != has_paid).alias("disagrees"),
    )
