"""Clickstream models for trial conversion scoring and visitor clustering."""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.clickstream.hits import (
    HIT_ORDER,
    get_first_hit_times,
    is_hit_type,
    filter_valid_hits,
)
from tundish.functions.clock import interval
from tundish.functions.parsing import strip_query_and_fragment
from tundish.functions.rates import any_true, sum_columns
from tundish.models.fitting import (
    HOLDOUT_START_DATE,
    log2_bucket,
    fit_logistic_regression,
    is_before,
    traits,
)
from tundish.operators.concurrency import run_concurrently
from tundish.operators.grouping import aggregate_by_id, deduplicate_by_key
from tundish.operators.skew import HotKeys, lookup_materialized
from tundish.sources.scratch import materialized, materialize_and_count

_ACQUISITION_COLUMNS = ("partner_id", "channel", "device")
_ACTIVITY_COLUMNS = ("n_visits", "n_page_views", "active_days")
_NUM_SPLITS = 10_000

HITS_PER_TASK = 500_000


def build_trial_features(
    hits: DataFrame, horizon: timedelta = timedelta(days=45)
) -> DataFrame:
    """Build features from each visitor's hits up to their first trial.

    ``label`` is true if the visitor paid within ``horizon`` after the trial started.
    """
    trial_at = F.col("trial_at")
    hit_at = F.col("hit_at")
    is_prior = hit_at <= trial_at
    is_conversion = (
        is_hit_type("paid") & ~is_prior & (hit_at <= trial_at + interval(horizon))
    )
    valid_hits = filter_valid_hits(hits).select(
        "visitor_id",
        *HIT_ORDER,
        "hit_type",
        *_ACQUISITION_COLUMNS,
        strip_query_and_fragment("page_url").endswith("/pricing").alias("is_pricing"),
    )
    trial_visitor_hits = lookup_materialized(
        valid_hits, get_first_hit_times(hits, "trial"), "visitor_id"
    )
    return aggregate_by_id(
        trial_visitor_hits.filter(is_prior | is_conversion).distinct(),
        ["visitor_id", "trial_at"],
        F.count_if(is_prior & is_hit_type("visit")).alias("prior_visits"),
        F.count_if(is_prior & is_hit_type("page_view")).alias("prior_page_views"),
        F.count_if(is_prior & F.col("is_pricing")).alias("pricing_views"),
        any_true(is_conversion).alias("label"),
        F.min(F.struct(*HIT_ORDER, *_ACQUISITION_COLUMNS)).alias("first_hit"),
    )


def score_trials(
    hits: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each first trial's conversion probability using only the hits up to its start."""
    trials = materialized(
        build_trial_features(hits).withColumn(
            "is_train", is_before("trial_at", holdout_start)
        )
    )
    features = traits(
        **{name: F.col(f"first_hit.{name}") for name in _ACQUISITION_COLUMNS},
        visits=log2_bucket(F.col("prior_visits") - 1),
        page_views=log2_bucket(F.col("prior_page_views")),
        pricing_views=log2_bucket(F.col("pricing_views")),
        days_known=log2_bucket(F.datediff("trial_at", "first_hit.hit_at")),
    )
    model = fit_logistic_regression(trials.filter("is_train"), features, "label")
    return model.predict(trials, features, "score").drop("pricing_views", "first_hit")


def compute_visitor_activity(hits: DataFrame) -> DataFrame:
    """Count each visitor's visits, page views and active days, and flag whether they paid.

    A task holds aggregation state for nearly every hit and day it processes, so the data is
    repartitioned by visitor, with the partition count scaled to the number of hits. Hot keys
    (visitors with too many hits for one task) are aggregated in stages.
    """
    day = F.col("hit_at").cast("date").alias("day")
    valid_hits = filter_valid_hits(hits).select("hit_id", "visitor_id", "hit_type", day)
    n_hits = hits.count()
    parallelism = hits.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_hits / HITS_PER_TASK))
    return HotKeys.of(valid_hits, "visitor_id", n_hits).apart(
        valid_hits,
        hot=_aggregate_activity,
        ordinary=lambda df: _aggregate_activity(
            df.repartition(n_partitions, "visitor_id")
        ),
    )


def _aggregate_activity(hits: DataFrame) -> DataFrame:
    return (
        deduplicate_by_key(hits, "hit_id", "visitor_id", "hit_type", "day")
        .groupBy("visitor_id", "day")
        .agg(
            F.count_if(is_hit_type("visit")).alias("n_visits"),
            F.count_if(is_hit_type("page_view")).alias("n_page_views"),
            any_true(is_hit_type("paid")).alias("is_payer"),
        )
        .groupBy("visitor_id")
        .agg(
            *sum_columns("n_visits", "n_page_views"),
            F.count("*").alias("active_days"),
            F.bool_or("is_payer").alias("is_payer"),
        )
    )


def cluster_visitors(
    hits: DataFrame, k: int = 5, n_init: int = 3, seed: int = 42
) -> DataFrame:
    """Cluster visitors with k-means on log-transformed visits, page views and active days.

    The counts are mostly small integers, so there are few distinct feature vectors. These are
    weighted by visitor count and clustered from ``n_init`` random initialisations. The model with
    the lowest training cost is used.
    """
    visitors, n_visitors = materialize_and_count(compute_visitor_activity(hits))
    features = array_to_vector(F.array(*map(F.log1p, _ACTIVITY_COLUMNS)))
    # Spark ignores weights when sampling initial centroids, so split high-weight points across rows.
    n_splits = F.ceil(F.col("count") / max(n_visitors / _NUM_SPLITS, 1))
    points, n_distinct = materialize_and_count(
        visitors.groupBy(*_ACTIVITY_COLUMNS)
        .count()
        .withColumn("piece", F.explode(F.sequence(F.lit(1), n_splits)))
        .sortWithinPartitions(*_ACTIVITY_COLUMNS)
        .withColumns({"features": features, "weight": F.col("count") / n_splits}),
        F.col("piece") == 1,
    )
    if n_distinct < 2:
        return visitors.withColumn("cluster", F.lit(0))
    kmeans = partial(KMeans, k=k, weightCol="weight", predictionCol="cluster")
    fit_actions = (partial(kmeans(seed=seed + i).fit, points) for i in range(n_init))
    best_model = min(
        run_concurrently(hits.sparkSession, *fit_actions),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(visitors.withColumn("features", features)).drop(
        "features"
    )
