"""Test model inputs against reference SQL and model predictions on held-out data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import (
    as_tuples,
    assert_same_rows,
    create_df,
    create_input_df,
    run_query,
)
from tundish.funnel import DIMENSIONS
from tundish.journeys import read_journeys
from tundish.models import behaviour, conversion, forecast, jobs, spend_response
from tundish.sources.inputs import read_input


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def log_loss(labels: pd.Series, probs) -> float:
    return -np.log(np.where(labels, probs, 1 - probs)).mean()


def test_odds_ratios_match_newtons_method(spark, data_dir):
    journeys = run_query(data_dir, "SELECT DISTINCT * FROM funnel_events").to_pylist()
    levels = list(
        {(name, journey[name]) for journey in journeys for name in DIMENSIONS}
    )
    features = np.array(
        [[*(row[name] == value for name, value in levels), 1.0] for row in journeys]
    )
    labels = np.array([bool(journey["converted_paid"]) for journey in journeys])
    penalty = np.diag([0.001 * len(journeys)] * len(levels) + [0])
    weights = np.zeros(len(penalty))
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )

    fitted = {
        row[:3]: row[3] for row in as_tuples(jobs.conversion_drivers(spark, data_dir))
    }
    expected = {
        (*level, n): np.exp(w) for level, n, w in zip(levels, features.sum(0), weights)
    }
    assert fitted == pytest.approx(expected, rel=0.005)


def test_single_class_labels_give_no_odds_ratios_and_constant_scores(spark, odd_rows):
    journeys = read_journeys(spark, odd_rows).withColumn("converted_paid", F.lit(True))
    assert conversion.estimate_odds_ratios(journeys).count() == 0
    assert set(as_tuples(conversion.score_journeys(journeys).select("score"))) == {
        (1.0,)
    }


def test_propensity_scores_every_journey(spark, odd_rows):
    scored = jobs.conversion_propensity(spark, odd_rows).toArrow()
    sql = """SELECT DISTINCT event_id, (landing_date < DATE '2025-09-01') IS TRUE,
             converted_paid IS TRUE FROM journeys"""
    assert_same_rows(scored.drop_columns("score"), run_query(odd_rows, sql, "journeys"))
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())


def test_propensity_beats_channel_rate_baseline(spark, large_sample):
    journeys = run_query(
        large_sample, "SELECT DISTINCT * FROM funnel_events"
    ).to_pandas()
    scored = jobs.conversion_propensity(spark, large_sample).toArrow().to_pandas()
    scored = scored.merge(journeys[["event_id", *DIMENSIONS]].astype(str))
    training = scored[scored.is_train]
    held_out = scored[~scored.is_train]
    baseline = held_out.channel.map(training.groupby("channel").label.mean())
    assert area_under_roc(held_out.label, held_out.score) > area_under_roc(
        held_out.label, baseline
    )
    assert training.score.mean() == pytest.approx(training.label.mean(), abs=0.005)
    assert scored.groupby(list(DIMENSIONS)).score.nunique().max() == 1


def test_held_out_labels_do_not_leak_into_training(spark, odd_rows):
    journeys = read_journeys(spark, odd_rows)
    train_label = F.when(
        F.col("landing_date") < date(2025, 9, 1), F.col("converted_paid")
    )
    scores = [
        dict(as_tuples(conversion.score_journeys(df).select("event_id", "score")))
        for df in (
            journeys,
            journeys.withColumn("converted_paid", train_label.otherwise(True)),
        )
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_trial_features_exclude_hits_after_trial_start(spark, odd_rows):
    sql = """
        WITH trials AS (
            SELECT visitor_id, min(hit_at) AS trial_at FROM unique_hits WHERE hit_type = 'trial'
            GROUP BY 1)
        SELECT visitor_id, trial_at, count(*) FILTER (hit_type = 'visit' AND hit_at <= trial_at),
            count(*) FILTER (hit_type = 'page_view' AND hit_at <= trial_at),
            count(*) FILTER (hit_type = 'paid' AND hit_at > trial_at
                AND hit_at <= trial_at + INTERVAL 45 DAY) > 0,
            trial_at < DATE '2025-09-01'
        FROM trials JOIN unique_hits USING (visitor_id) GROUP BY 1, 2"""
    scored = jobs.trial_conversion_scoring(spark, odd_rows).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), run_query(odd_rows, sql, "unique_hits")
    )
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())


def test_trial_scores_meet_minimum_held_out_auc(spark, sample):
    scored = jobs.trial_conversion_scoring(spark, sample).toArrow().to_pandas()
    training = scored[scored.is_train]
    held_out = scored[~scored.is_train]
    assert area_under_roc(held_out.label, held_out.score) >= 0.6
    assert training.score.mean() == pytest.approx(training.label.mean(), abs=0.005)


def test_uplift_is_null_only_for_untrained_arms(spark, odd_rows):
    rows = as_tuples(jobs.treatment_uplift(spark, odd_rows))
    sql = """SELECT test_name, visitor_id, variant, converted,
             (landing_date < DATE '2025-09-01') IS TRUE
             FROM participants JOIN one_row_per_visitor USING (visitor_id)"""
    expected = run_query(odd_rows, sql, "participants", "one_row_per_visitor")
    assert_same_rows([row[:5] for row in rows], expected)
    trained_arms = {(row[0], row[2]) for row in rows if row[4]}
    for test_name, *_, control, treatment, uplift in rows:
        assert (control is not None) == ((test_name, "control") in trained_arms)
        assert (treatment is not None) == ((test_name, "treatment") in trained_arms)
        assert uplift == (None if None in (control, treatment) else treatment - control)


def test_uplift_model_beats_base_rate_for_each_large_arm(spark, large_sample):
    scored = jobs.treatment_uplift(spark, large_sample).toArrow().to_pandas()
    loss_reductions = []
    for (_, variant), arm in scored.groupby(["test_name", "variant"]):
        training = arm[arm.is_train]
        held_out = arm[~arm.is_train]
        if min(len(training), len(held_out)) >= 1000:
            baseline = log_loss(held_out.converted, training.converted.mean())
            loss_reductions.append(
                baseline - log_loss(held_out.converted, held_out[f"p_{variant}"])
            )
    assert min(loss_reductions) > 0


def test_days_to_paid_are_predicted_for_every_payer(spark, odd_rows):
    predicted = jobs.days_to_paid_model(spark, odd_rows).toArrow()
    sql = """SELECT DISTINCT event_id, trial_date < DATE '2025-09-01', time_to_paid_days
             FROM journeys WHERE started_trial AND converted_paid AND paid_date >= trial_date"""
    assert_same_rows(
        predicted.drop_columns("predicted_days"), run_query(odd_rows, sql, "journeys")
    )
    assert all(days >= 0 for days in predicted["predicted_days"].to_pylist())


def test_days_to_paid_model_beats_mean_baseline(spark, sample):
    predicted = jobs.days_to_paid_model(spark, sample).toArrow().to_pandas()
    training = predicted[predicted.is_train]
    held_out = predicted[~predicted.is_train]
    baseline_mae = (held_out.actual_days - training.actual_days.mean()).abs().mean()
    assert (
        held_out.actual_days - held_out.predicted_days
    ).abs().mean() <= 0.9 * baseline_mae


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    clustered = jobs.visitor_clusters(spark, data_dir).toArrow()
    sql = """SELECT visitor_id, count(*) FILTER (hit_type = 'visit'),
             count(*) FILTER (hit_type = 'page_view'), count(DISTINCT hit_at::DATE),
             count(*) FILTER (hit_type = 'paid') > 0 FROM unique_hits GROUP BY 1"""
    assert_same_rows(
        clustered.drop_columns("cluster"), run_query(data_dir, sql, "unique_hits")
    )
    visitors = clustered.to_pandas()
    feature_cols = ["n_visits", "n_page_views", "active_days"]
    assert set(visitors.cluster) == set(range(5))
    assert visitors.groupby(feature_cols).cluster.nunique().max() == 1
    features = np.log1p(visitors[feature_cols])
    squared_errors = (
        features - features.groupby(visitors.cluster).transform("mean")
    ) ** 2
    assert (
        squared_errors.sum().sum()
        <= 0.3 * ((features - features.mean()) ** 2).sum().sum()
    )


def test_visitor_activity_partitions_scale_with_hit_count(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "HITS_PER_TASK", 50, raising=False)
    n_visitors = 200 * spark.sparkContext.defaultParallelism
    visit = {"hit_type": "visit", "hit_at": datetime(2025, 3, 1)}
    visitors = [f"v{n}" for n in range(n_visitors)] + ["busy"] * 300
    hits = [
        visit | {"hit_id": n, "visitor_id": visitor}
        for n, visitor in enumerate(visitors)
    ]
    activity = behaviour.compute_visitor_activity(
        create_input_df(spark, "site_hits", hits * 2)
    )
    actual = activity.withColumn("task", F.spark_partition_id()).toArrow()
    expected = [
        (visitor, visitors.count(visitor), 0, 1, False) for visitor in set(visitors)
    ]
    assert_same_rows(actual.drop_columns("task"), expected)
    assert actual.to_pandas().task.value_counts().max() <= 50


def test_clustering_handles_single_visitor(spark, odd_rows):
    hits = read_input(spark, odd_rows, "site_hits").where("visitor_id = 'shared'")
    assert as_tuples(behaviour.cluster_visitors(hits).select("cluster")) == [(0,)]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    sql = """SELECT channel, signup_date, count(DISTINCT event_id) FROM journeys
             WHERE signed_up AND signup_date IS NOT NULL GROUP BY ALL"""
    signups = {
        row[:2]: row[2] for row in as_tuples(run_query(data_dir, sql, "journeys"))
    }
    start_date = date(2025, 12, 4)
    days = [start_date + timedelta(days=n) for n in range(28)]
    channels = {channel for channel, day in signups if day < start_date}
    rows = as_tuples(jobs.signup_forecast(spark, data_dir))
    expected = [
        (name, day, signups.get((name, day), 0)) for name in channels for day in days
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert min(row[3] for row in rows) >= 0
    improvement = 0
    for channel, day, actual, predicted in rows:
        lag_date = start_date + timedelta(days=(day - start_date).days % 7 - 7)
        improvement += abs(actual - signups.get((channel, lag_date), 0)) - abs(
            actual - predicted
        )
    assert improvement > 0 or sum(row[2] for row in rows) < 200


def test_forecast_does_not_use_future_data(spark, sample):
    journeys = read_journeys(spark, sample)
    history = journeys.where(F.col("signup_date") <= date(2025, 12, 3))
    with_future, without_future = map(forecast.forecast_signups, (journeys, history))
    assert_same_rows(
        with_future.drop("actual_signups"), without_future.drop("actual_signups")
    )


def test_recovers_response_curves_and_shifts_budget_to_stronger_channel(spark):
    rng, rows = np.random.default_rng(0), []
    true_params = {"strong": (3, 0.3, 2.0, 900), "weak": (1, 0.0, 0.5, 100)}
    for channel, (delay, carryover, multiple, ceiling) in true_params.items():
        spend = rng.integers(100, 2000, 60)
        weights = carryover ** abs(np.arange(9) - delay)
        adstock = np.convolve(spend, weights / weights.sum())[:60]
        payers = (
            50 + np.arange(60) + ceiling * adstock / (adstock + multiple * spend.mean())
        )
        rows += [(channel, n - 59, int(spend[n]), float(payers[n])) for n in range(60)]
    weekly = create_df(
        spark, "channel string, week bigint, cost_cents bigint, payers double", rows
    )
    plan = spend_response.propose_budget(spend_response.fit_response_curves(weekly))
    strong, weak = plan.orderBy("channel").collect()
    for curve, (delay, carryover, _, ceiling) in zip(
        (strong, weak), true_params.values()
    ):
        assert (curve.delay_weeks, curve.carryover) == (delay, carryover)
        assert curve.ceiling_payers == pytest.approx(ceiling, rel=0.15)
        assert curve.held_out_error < curve.trend_only_error / 4
    assert strong.proposed_weekly_cents > strong.weekly_cents
    assert strong.extra_weekly_payers > -weak.extra_weekly_payers > 0


def test_budget_covers_all_channels_and_reallocates_only_fitted_ones(spark, data_dir):
    plan = jobs.spend_response_model(spark, data_dir).toArrow()
    expected_channels = run_query(
        data_dir, "SELECT DISTINCT channel FROM channel_spend"
    )
    assert_same_rows(plan.select(["channel"]), expected_channels)
    plan = plan.to_pandas()
    is_fitted = plan.status == "fitted"
    assert not plan[is_fitted].isna().any(axis=None)
    assert (plan.held_out_error < plan.trend_only_error)[is_fitted].all()
    assert plan.proposed_weekly_cents.sum() == pytest.approx(plan.weekly_cents.sum())
    budget_changes = (plan.proposed_weekly_cents - plan.weekly_cents).abs()
    assert (budget_changes <= is_fitted * plan.weekly_cents / 2 + 1e-6).all()


def test_weekly_aggregates_ignore_old_date_outlier(spark, sample):
    spend = read_input(spark, sample, "channel_spend")
    payers = read_journeys(spark, sample).where("converted_paid")
    outlier = dict(
        spend_id=-1, spend_date=date(2015, 3, 1), channel="referral", cost_cents=1
    )
    with_outlier = spend.union(create_input_df(spark, "channel_spend", [outlier]))
    weekly = (
        spend_response.aggregate_weekly_spend_and_payers(df, payers)
        for df in (spend, with_outlier)
    )
    assert_same_rows(*weekly)


def test_curves_fitted_on_randomized_budgets_beat_trend_baseline(spark, large_sample):
    plan = jobs.regional_spend_response(spark, large_sample).toArrow().to_pandas()
    evaluated = plan.dropna(subset="held_out_error")
    assert evaluated.held_out_error.sum() < 0.9 * evaluated.trend_only_error.sum()
    budgets = plan.groupby("region_id")[["weekly_cents", "proposed_weekly_cents"]].sum()
    assert list(budgets.proposed_weekly_cents) == pytest.approx(
        list(budgets.weekly_cents)
    )


def test_regional_budgets_use_most_recent_weeks(spark, tmp_path):
    days = [date(2026, 1, 31) - timedelta(weeks=week) for week in range(30)]
    series = {"region_id": 1, "channel": "paid_social"}
    spend = [
        {
            **series,
            "spend_id": n,
            "spend_date": day,
            "cost_cents": 900 if day.year > 2025 else 100,
        }
        for n, day in enumerate(days)
    ]
    payers = [{**series, "payer_id": n, "paid_date": day} for n, day in enumerate(days)]
    input_dir = awkward.write_tables(
        tmp_path, {"regional_spend": spend, "regional_payers": payers}
    )
    [plan] = jobs.regional_spend_response(spark, input_dir).collect()
    assert plan.weekly_cents == (5 * 900 + 3 * 100) / 8
    assert plan.spending_weeks == len(days) - spend_response.HOLDOUT_WEEKS


@pytest.mark.parametrize(
    ("spent", "paid", "last"),
    [
        (["2026-01-31", None], ["2026-01-20"], "2026-01-31"),
        (["2015-01-05", "2026-01-20"], ["2026-03-02"], "2026-03-02"),
        (["2026-01-31", "2062-01-05"], ["2026-01-20"], "2026-01-31"),
        (["2026-01-31", "2027-06-01"], ["2026-01-20", "2027-06-09"], "2027-06-09"),
        (["2026-01-31"], [], "2026-01-31"),
    ],
)
def test_last_covered_date_uses_both_tables_and_ignores_outliers(
    spark, spent, paid, last
):
    def create_dates_df(table: str, column: str, days: list):
        rows = [{column: day and date.fromisoformat(day)} for day in days]
        return create_input_df(spark, table, rows)

    spend = create_dates_df("regional_spend", "spend_date", spent)
    payers = create_dates_df("regional_payers", "paid_date", paid)
    assert spend_response.get_last_covered_date(spend, payers) == date.fromisoformat(
        last
    )
