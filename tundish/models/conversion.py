"""Models on the journey export: conversion drivers, propensity, time to payment and uplift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.experiments.arms import (
    ARM_SIZE_COLUMNS,
    ARMS,
    CONTROL,
    TREATMENT,
    aggregate_arm_counts,
)
from tundish.experiments.participants import join_first_touch
from tundish.functions.rates import is_true, sum_columns
from tundish.funnel import DIMENSIONS
from tundish.models.fitting import (
    HOLDOUT_START_DATE,
    log2_bucket,
    fit_logistic_regression,
    fit_linear_regression,
    is_before,
    make_prior_penalty,
    trait,
    traits,
)
from tundish.operators.grouping import unpivot_dimensions, deduplicate_by_key
from tundish.operators.skew import lookup
from tundish.sources.scratch import materialized


def estimate_odds_ratios(journeys: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Estimate the conversion odds ratio for each partner, channel, country and device.

    All dimensions are fitted jointly, so a channel's effect is adjusted for its device mix.
    Returns an empty DataFrame if all journeys or none of them converted.
    """
    paid = is_true("converted_paid").alias("paid")
    deduplicated = deduplicate_by_key(journeys, "event_id", *DIMENSIONS, paid)
    counts = materialized(
        deduplicated.groupBy(*DIMENSIONS, "paid").agg(F.count("*").alias("n_journeys"))
    )
    model = fit_logistic_regression(
        counts,
        traits(*DIMENSIONS),
        "paid",
        lambda _: penalty,
        weight="n_journeys",
        tolerance=1e-7,
    )
    dimension_values = unpivot_dimensions(counts, DIMENSIONS, "n_journeys").groupBy(
        "dimension", "value"
    )
    dimension_values = dimension_values.agg(*sum_columns("n_journeys"))
    if model.weights is None:
        return dimension_values.withColumn("odds_ratio", F.lit(1.0)).limit(0)
    with_weights = dimension_values.join(
        model.weights, trait("dimension", "value") == F.col("trait")
    )
    return with_weights.select(
        *dimension_values.columns, F.exp("weight").alias("odds_ratio")
    )


def score_journeys(
    journeys: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each journey's conversion probability from partner, channel, country and device."""
    dataset = deduplicate_by_key(
        journeys,
        "event_id",
        is_before("landing_date", holdout_start).alias("is_train"),
        is_true("converted_paid").alias("label"),
        *DIMENSIONS,
    )
    dataset = materialized(dataset)
    features = traits(*DIMENSIONS)
    model = fit_logistic_regression(dataset.filter("is_train"), features, "label")
    return model.predict(dataset, features, "score").drop(*DIMENSIONS)


def predict_days_to_paid(
    journeys: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each payer's actual days from trial to payment and the prediction at trial start.

    The target is log-transformed, so the model predicts the typical delay rather than the mean,
    which a few very late payers would inflate.
    """
    days = F.col("time_to_paid_days")
    payers = deduplicate_by_key(
        journeys.filter(F.col("started_trial") & F.col("converted_paid") & (days >= 0)),
        "event_id",
        is_before("trial_date", holdout_start).alias("is_train"),
        days.alias("actual_days"),
        *DIMENSIONS,
        log2_bucket(F.datediff("trial_date", "landing_date")).alias("pace"),
    )
    payers = materialized(payers)
    features = traits(*DIMENSIONS, "pace")
    model = fit_linear_regression(
        payers.filter("is_train"),
        features,
        F.log1p("actual_days"),
        make_prior_penalty(5),
    )
    return model.predict(payers, features, "log_days").select(
        "event_id",
        "is_train",
        "actual_days",
        F.greatest(F.expm1("log_days"), F.lit(0.0)).alias("predicted_days"),
    )


def predict_uplift(
    assignments: DataFrame,
    journeys: DataFrame,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict each participant's conversion probability in both test arms, and the uplift.

    One model is pooled across all tests, so small tests benefit from shared segment effects. Each
    arm has its own baseline, and each treatment has interaction terms for channel and device. The
    probability is null if the arm has no participants in the training set.
    """

    def build_arm_key(arm: Column) -> Column:
        return F.concat_ws(":", arm, "test_name")

    def build_features(arm: Column) -> Column:
        interactions = {
            f"{name}_effect": F.when(
                arm == TREATMENT, F.to_json(F.struct("test_name", name))
            )
            for name in ("channel", "device")
        }
        return traits(*DIMENSIONS, "test_name", arm=build_arm_key(arm), **interactions)

    participants = materialized(
        join_first_touch(assignments, journeys, *DIMENSIONS, "landing_date").withColumn(
            "is_train", is_before("landing_date", holdout_start)
        )
    )
    train_df = participants.filter("is_train")
    model = fit_logistic_regression(
        train_df, build_features(F.col("variant")), "converted"
    )
    train_arm_sizes = aggregate_arm_counts(train_df).select(
        "test_name", *ARM_SIZE_COLUMNS
    )
    scored = lookup(participants, train_arm_sizes, "test_name", "left")
    for arm in ARMS:
        scored = model.predict(scored, build_features(F.lit(arm)), arm)
    probabilities = {arm: F.when(F.col(f"{arm}_n") > 0, F.col(arm)) for arm in ARMS}
    return scored.select(
        "test_name",
        "visitor_id",
        "variant",
        "converted",
        "is_train",
        *(probabilities[arm].alias(f"p_{arm}") for arm in ARMS),
        (probabilities[TREATMENT] - probabilities[CONTROL]).alias("uplift"),
    )
