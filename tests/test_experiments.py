"""Check probabilistic experiment jobs against their expected distributions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, assert_same_rows, create_df, run_query
from tundish.experiments import assignment, inference, jobs, participants, proportions
from tundish.experiments.arms import ARM_COUNT_COLUMNS
from tundish.journeys import read_journeys
from tundish.sources.inputs import read_input


def assert_within_binomial_tolerance(count: int, trials: int, prob: float) -> None:
    assert abs(count - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob)) + 1


def get_visitor_outcomes(data_dir: str) -> dict[str, bool]:
    sql = "SELECT visitor_id, converted_paid FROM one_row_per_visitor"
    return dict(as_tuples(run_query(data_dir, sql, "one_row_per_visitor")))


def get_planned_shares(data_dir: str) -> dict[str, float]:
    allocations = as_tuples(
        run_query(data_dir, "SELECT test_name, treatment_pct FROM experiments")
    )
    return {
        test_name: (pct if pct in range(1, 100) else 50) / 100
        for test_name, pct in allocations
    }


def test_setup_enrols_exactly_30_percent_evenly_across_arms(spark, data_dir):
    outcomes = get_visitor_outcomes(data_dir)
    planned_shares = get_planned_shares(data_dir)
    rows = as_tuples(jobs.experiment_setup(spark, data_dir))
    assert len(rows) == len({row[0] for row in rows}) == len(outcomes) * 3 // 10
    assert all(converted == outcomes[visitor] for visitor, _, _, converted in rows)
    assert_within_binomial_tolerance(
        sum(row[3] for row in rows), len(rows), np.mean(list(outcomes.values()))
    )
    arm_sizes = Counter(row[1:3] for row in rows)
    for test_name in planned_shares:
        for variant in ("control", "treatment"):
            assert_within_binomial_tolerance(
                arm_sizes.pop((test_name, variant), 0),
                len(rows),
                0.5 / len(planned_shares),
            )
    assert not arm_sizes


def test_exact_enrolment_depends_on_seed_not_partitioning_or_duplicates(spark, sample):
    journeys_df, experiments_df = (
        read_input(spark, sample, name) for name in ("funnel_events", "experiments")
    )
    enrolled = as_tuples(assignment.enrol_exact_share(journeys_df, experiments_df))
    shuffled_df = journeys_df.union(journeys_df).repartition(7)
    assert_same_rows(
        assignment.enrol_exact_share(shuffled_df, experiments_df.repartition(3)),
        enrolled,
    )
    assert set(
        as_tuples(assignment.enrol_exact_share(journeys_df, experiments_df, seed=1))
    ) != set(enrolled)


def test_sticky_assignment_follows_planned_splits(spark, data_dir):
    rows = as_tuples(jobs.sticky_arm_assignment(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(get_visitor_outcomes(data_dir))
    arm_sizes = Counter(row[1:] for row in rows)
    planned_shares = get_planned_shares(data_dir)
    assert_within_binomial_tolerance(arm_sizes.pop((False, None, None)), len(rows), 0.7)
    for test_name, share in planned_shares.items():
        for variant, prob in (("treatment", share), ("control", 1 - share)):
            arm_size = arm_sizes.pop((True, test_name, variant), 0)
            assert_within_binomial_tolerance(
                arm_size, len(rows), 0.3 * prob / len(planned_shares)
            )
    assert not arm_sizes


def test_sticky_assignment_is_independent_of_other_visitors(spark, sample):
    journeys_df, experiments_df = (
        read_input(spark, sample, name) for name in ("funnel_events", "experiments")
    )
    all_assignments = set(
        as_tuples(assignment.enrol_by_hash(journeys_df, experiments_df))
    )
    subset_assignments = set(
        as_tuples(
            assignment.enrol_by_hash(journeys_df.filter("signed_up"), experiments_df)
        )
    )
    assert subset_assignments < all_assignments


def test_bootstrap_interval_matches_row_level_resampling(spark, data_dir):
    intervals = as_tuples(jobs.bootstrap_lift_interval(spark, data_dir))
    assert_same_rows(jobs.bootstrap_lift_interval(spark, data_dir), intervals)
    sql = """SELECT test_name, list(converted IS TRUE) FILTER (variant = 'control'),
             list(converted IS TRUE) FILTER (variant = 'treatment') FROM ab_tests GROUP BY 1"""
    arms_by_test = {
        test_name: arms
        for test_name, *arms in as_tuples(run_query(data_dir, sql))
        if all(arms)
    }
    assert {row[0] for row in intervals} == set(arms_by_test)
    rng = np.random.default_rng(0)
    for test_name, lift, ci_lower, ci_upper in intervals:
        control, treatment = (
            rng.choice(arm, (4000, len(arm))).mean(1) for arm in arms_by_test[test_name]
        )
        lifts = 100 * (treatment - control)
        assert lift == pytest.approx(
            100
            * (
                np.mean(arms_by_test[test_name][1])
                - np.mean(arms_by_test[test_name][0])
            )
        )
        for bound, quantile in ((ci_lower, 0.025), (ci_upper, 0.975)):
            min_bound, max_bound = np.quantile(
                lifts, [quantile - 0.012, quantile + 0.012]
            )
            assert min_bound - 1e-9 <= bound <= max_bound + 1e-9


def assert_agrees_with_simulation(arms: list[tuple]) -> None:
    rng = np.random.default_rng(0)
    for test_name in {arm[0] for arm in arms}:
        arm_sizes, conversions, win_probs = np.array(
            [arm[2:] for arm in arms if arm[0] == test_name]
        ).T
        best_arms = rng.beta(
            1 + conversions, 1 + arm_sizes - conversions, (200_000, len(arm_sizes))
        ).argmax(1)
        simulated_probs = np.bincount(best_arms, minlength=len(arm_sizes)) / len(
            best_arms
        )
        assert win_probs == pytest.approx(simulated_probs, abs=0.005)
        assert win_probs.sum() == pytest.approx(1)
        assert 0 <= win_probs.min() <= win_probs.max() <= 1


def test_win_probabilities_agree_with_simulation(spark, data_dir):
    arms = as_tuples(jobs.arm_win_probability(spark, data_dir))
    sql = """SELECT test_name, variant, count(*), count(*) FILTER (converted) FROM ab_tests
             WHERE test_name || variant IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
    assert_same_rows([arm[:4] for arm in arms], run_query(data_dir, sql))
    assert_agrees_with_simulation(arms)


def test_win_probabilities_handle_extreme_counts_and_many_arms(spark):
    arms_by_test = {
        "uneven": [(20, 2), (10**11, 10**10), (10**11, 10**10 + 10**5)],
        "none": [(20, 0), (1000, 0), (10**9, 0)],
        "all": [(20, 20), (30, 30), (30, 0)],
        "alone": [(25, 3)],
        "many": [(500, 40 + n // 4) for n in range(60)],
    }
    rows = [
        (test_name, str(n), *arm)
        for test_name, arms in arms_by_test.items()
        for n, arm in enumerate(arms)
    ]
    schema = "test_name string, variant string, n_visitors bigint, n_converted bigint"
    assert_agrees_with_simulation(
        as_tuples(inference.add_probability_of_best(create_df(spark, schema, rows)))
    )


def test_sequential_testing_controls_false_positive_rate(spark):
    rng, rows = np.random.default_rng(0), []
    for test_id, lift in enumerate([0.0] * 300 + [0.03] * 20):
        cumulative_conversions = (
            rng.binomial(200, [0.1, 0.1 + lift], (60, 2)).cumsum(0).tolist()
        )
        rows += [
            (test_id, day, 200 * day, 200 * day, *counts)
            for day, counts in enumerate(cumulative_conversions, 1)
        ]
    schema = ", ".join(
        f"{name} int" for name in ("test_name", "day", *ARM_COUNT_COLUMNS)
    )
    daily_df = create_df(spark, schema, rows).withColumns(
        {"lift_pp": proportions.lift() * 100, "z": proportions.pooled_z()}
    )
    stopped_test_ids = (
        participants.find_stopping_days(daily_df)
        .dropna()
        .toArrow()["test_name"]
        .to_numpy()
    )
    assert (stopped_test_ids < 300).sum() <= 0.05 * 300
    assert (stopped_test_ids >= 300).sum() == 20


def test_stopping_day_has_no_lookahead_bias(spark, large_sample):
    journeys_df = read_journeys(spark, large_sample)
    # Split paying visitors 3:1 between treatment and control to simulate a strong treatment effect.
    is_treated = "pmod(hash(visitor_id), 4) < if(converted_paid, 3, 2)"
    variant = F.expr(f"if({is_treated}, 'treatment', 'control') AS variant")
    assignments_df = journeys_df.select("visitor_id", variant).withColumns(
        {"test_name": F.lit("strong"), "converted": F.lit(False)}
    )

    def get_stopping_result(observed_df):
        daily_df = participants.compute_point_in_time_lift(assignments_df, observed_df)
        return (
            participants.find_stopping_days(daily_df)
            .select("stop_day", "lift_at_stop_pp")
            .first()
        )

    full_history_result = get_stopping_result(journeys_df)
    assert full_history_result.stop_day is not None
    paid_by_stop_day = F.col("converted_paid") & (
        F.col("paid_date") <= full_history_result.stop_day
    )
    assert (
        get_stopping_result(journeys_df.withColumn("converted_paid", paid_by_stop_day))
        == full_history_result
    )


def test_assignment_raises_when_no_experiments_are_registered(spark, sample):
    journeys_df, experiments_df = (
        read_input(spark, sample, name) for name in ("funnel_events", "experiments")
    )
    with pytest.raises(ValueError, match="no test is registered"):
        assignment.enrol_by_hash(journeys_df, experiments_df.filter(F.lit(False)))
