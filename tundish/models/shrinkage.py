"""Empirical Bayes shrinkage of small segments' rates toward the overall rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tundish.functions.rates import percent
from tundish.functions.special import log_rising_factorial
from tundish.funnel import DIMENSIONS
from tundish.reports.segments import count_visitors_and_payers
from tundish.sources.scratch import materialized

PRIOR_STRENGTHS = [1 << power for power in range(13)]
LIKELIHOOD_TOLERANCE = 1e-6


def compute_shrunk_rates(
    journeys: DataFrame, by: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Shrink segment paid rates by adding ``prior_strength`` pseudo-visitors at the pooled rate."""
    observation = Observation()
    pooled_rate_expr = F.try_divide(F.sum("paid"), F.sum("visitors")).alias("rate")
    segments = materialized(
        count_visitors_and_payers(journeys, *by).observe(observation, pooled_rate_expr)
    )
    rate = observation.get["rate"] or 0.0
    strength = (
        estimate_prior_strength(segments, rate) if 0 < rate < 1 else PRIOR_STRENGTHS[0]
    )
    return segments.withColumns(
        {
            "prior_strength": F.lit(strength),
            "shrunk_pct": percent(
                F.col("paid") + strength * rate, F.col("visitors") + strength
            ),
        }
    )


def estimate_prior_strength(segments: DataFrame, rate: float) -> int:
    """Return the smallest prior strength that maximises the segments' beta-binomial likelihood."""
    strength = F.col("strength")
    visitors = F.col("visitors")
    paid = F.col("paid")
    # Up to a constant, a segment's likelihood is a ratio of three rising factorials.
    terms = ((1, rate, paid), (1, 1 - rate, visitors - paid), (-1, 1.0, visitors))
    factors = (
        F.struct(
            F.lit(sign).alias("sign"),
            (strength * share).alias("base"),
            count.alias("n"),
        )
        for sign, share, count in terms
    )
    log_likelihoods = dict(
        segments.groupBy("visitors", "paid")
        .count()
        .withColumn("strength", F.explode(F.lit(PRIOR_STRENGTHS)))
        .select("strength", "count", F.inline(F.array(*factors)))
        .groupBy("strength")
        .agg(F.sum(F.col("count") * F.col("sign") * log_rising_factorial("base", "n")))
        .collect()
    )
    threshold = max(log_likelihoods.values()) - LIKELIHOOD_TOLERANCE
    return min(
        strength
        for strength in PRIOR_STRENGTHS
        if log_likelihoods[strength] >= threshold
    )
