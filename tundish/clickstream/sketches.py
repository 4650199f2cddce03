"""Approximate aggregations using sketches: fixed-size summaries built per task and then merged."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.clickstream.hits import (
    STEP_TIMESTAMP_COLUMNS,
    is_hit_type,
    filter_valid_hits,
)
from tundish.functions.clock import seconds_between
from tundish.funnel import FUNNEL
from tundish.operators.grouping import (
    unpivot_dimensions,
    aggregate_by_id,
    deduplicate_by_key,
)

# Log2 of the sketch sizes, giving standard errors of about 0.8% and 0.4%.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 16
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_PARTITIONS_PER_MERGE = 256
_GRID_WIDTH = 8


def daily_visitor_sketches(hits: DataFrame) -> DataFrame:
    """Return the exact hit count and a HyperLogLog sketch of ``visitors`` per partner and day."""
    day = F.col("hit_at").cast("date").alias("day")
    visitor_hash = _hash_id("visitor_id").alias("visitor")
    return aggregate_by_id(
        deduplicate_by_key(
            filter_valid_hits(hits), "hit_id", visitor_hash, "partner_id", day
        ),
        ["partner_id", "day"],
        F.count("*").alias("n_hits"),
        F.hll_sketch_agg("visitor", _HLL_LG_CONFIG_K).alias("visitors"),
    )


def _hash_id(id_col: str) -> Column:
    """Hash an id to 64 bits. Without hashing, sketches would skip empty-string ids."""
    return F.xxhash64(id_col)


def estimate_rolling_reach(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate unique visitors per day and over the trailing ``days`` from the daily sketches."""
    window = (
        Window.partitionBy("partner_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "partner_id",
        "day",
        "n_hits",
        F.hll_sketch_estimate("visitors").alias("visitors_1d"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors").over(window)).alias(
            f"visitors_{days}d"
        ),
    )


def estimate_duration_quantiles(
    journeys: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate step duration quantiles in seconds, per channel, for journeys from the hit log."""
    durations = {
        step.name: seconds_between(
            STEP_TIMESTAMP_COLUMNS[step.depth], STEP_TIMESTAMP_COLUMNS[step.depth + 1]
        )
        for step in FUNNEL.transitions
    }
    durations["full_journey"] = seconds_between(
        STEP_TIMESTAMP_COLUMNS[0], STEP_TIMESTAMP_COLUMNS[-1]
    )
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        unpivot_dimensions(journeys.withColumns(durations), list(durations), "channel")
        .filter(F.isnotnull("value"))
        .groupBy("channel", F.col("dimension").alias("step"))
        .agg(
            F.count("*").alias("n"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def estimate_audience_overlap(hits: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels.

    Hits are aggregated to one theta sketch per channel before the self-join, which yields one pair
    per result row. Channels are hashed to a grid row and column, so each pair joins in one cell.
    """
    audiences = (
        hits.filter(
            is_hit_type("visit") & F.isnotnull("visitor_id") & F.isnotnull("channel")
        )
        .groupBy("channel")
        .agg(F.theta_sketch_agg(_hash_id("visitor_id"), _THETA_LG_NOM_ENTRIES))
    )
    bucket = F.pmod(F.hash("channel"), F.lit(_GRID_WIDTH))
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(_GRID_WIDTH - 1)))
    left = audiences.select("*", bucket, all_buckets).toDF(
        "channel_a", "a", "row", "column"
    )
    right = audiences.select("*", all_buckets, bucket).toDF(
        "channel_b", "b", "row", "column"
    )
    pairs = left.join(right, ["row", "column"]).filter(
        F.col("channel_a") < F.col("channel_b")
    )
    n_union = F.theta_sketch_estimate(F.theta_union("a", "b", _THETA_LG_NOM_ENTRIES))
    n_intersection = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select(
        "channel_a",
        "channel_b",
        n_union.alias("n_either"),
        F.least(n_intersection, n_union).alias("n_both"),
    )


def find_heavy_hitters(
    df: DataFrame,
    dimensions: Sequence[str] = ("visitor_id", "page_url"),
    min_share: float = 0.002,
) -> DataFrame:
    """Return all values found in at least ``min_share`` of the rows, and none below half that share.

    Frequent-item sketches count in a single pass without shuffling raw values. They are sized for an
    error below ``min_share / 8``, and are merged in two stages so that no task receives them all.
    """
    threshold = 0.75 * min_share
    max_items_tracked = math.ceil(25 / min_share)
    # k is an upper bound on the number of values that can reach the threshold.
    candidates = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    partial_sketches = (
        unpivot_dimensions(df, dimensions)
        .withColumn(
            "merge_group", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
        )
        .groupBy("dimension", "merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    return (
        partial_sketches.groupBy("dimension")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select("dimension", "n_rows", F.inline(candidates))
        .filter(F.isnotnull("item") & (F.col("count") >= F.col("n_rows") * threshold))
        .select(
            "dimension", F.col("item").alias("value"), F.col("count").alias("n_hits")
        )
    )
