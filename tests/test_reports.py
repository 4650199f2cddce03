"""Tests for the core reports on small datasets with hand-calculated expected results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, assert_same_rows, create_df, create_input_df
from tundish.experiments.arms import lift_report
from tundish.funnel import FUNNEL, Funnel
from tundish.journeys import enrich_journeys
from tundish.reports import conversion, findings, mix, quality

COLUMNS = (
    "channel partner_id device landing_date signed_up signup_date started_trial trial_date "
    "converted_paid paid_date"
).split()
ROWS = [
    (
        "referral",
        "P1",
        "laptop",
        "2025-1-1",
        True,
        "2025-1-2",
        True,
        "2025-1-5",
        True,
        "2025-1-15",
    ),
    (
        "referral",
        "P1",
        "mobile",
        "2025-12-30",
        True,
        "2026-1-1",
        True,
        "2026-1-5",
        False,
    ),
    ("referral", "P2", "mobile", "2025-3-1", True, "2025-3-1", False, None, False),
    ("direct", "P1", "tablet", "2025-3-1", False, None, False, None, False),
    ("direct", "P1", "tablet", "2025-3-1", False, None, False, None, False),
    (
        "social",
        "P1",
        "mobile",
        "2025-2-27",
        True,
        "2025-2-30",
        True,
        "2025-3-4",
        True,
        "2025-3-11",
    ),
    ("social", "P1", "mobile", "2025-4-1", False, None, True, "2025-4-3", False),
    (
        "social",
        "P2",
        "laptop",
        "2025-5-10",
        True,
        "2025-5-8",
        False,
        None,
        True,
        "2025-5-20",
    ),
    ("mail", "P1", "mobile", "2025-6-1"),
]


@pytest.fixture
def raw(spark):
    return create_input_df(
        spark, "funnel_events", (dict(zip(COLUMNS, row)) for row in ROWS)
    )


def explode_counts(counts):
    """Explode each row into ``n`` rows with a 1-based index column ``i``."""
    return counts.withColumn("i", F.explode(F.sequence(F.lit(1), "n")))


def test_overview_preserves_null_totals_and_rates_over_100_percent(raw):
    expected = [
        ("social", "P2", 1, 1, 0, 1, 100.0, 0.0, None, 100.0),
        ("social", "P1", 2, 1, 2, 1, 50.0, 200.0, 50.0, 50.0),
        ("referral", "P1", 2, 2, 2, 1, 100.0, 100.0, 50.0, 50.0),
        ("direct", "P1", 2, 0, 0, 0, 0.0, None, None, 0.0),
        ("referral", "P2", 1, 1, 0, 0, 100.0, 0.0, None, 0.0),
        ("mail", "P1", 1, None, None, None, None, None, None, None),
    ]
    assert_same_rows(conversion.overview(raw), expected)


def test_overview_at_realistic_volumes(spark):
    totals = [
        ("referral", "P1", 1714, 999, 635, 373),
        ("social", "P2", 4127, 1132, 434, 100),
    ]
    counts = create_df(
        spark, "channel string, partner_id string, n int, a int, b int, c int", totals
    )
    flags = {
        step.flag: F.col("i") <= F.col(count_col)
        for step, count_col in zip(FUNNEL.later_steps, "abc")
    }
    rates = [(58.28, 63.56, 58.74, 21.76), (27.43, 38.34, 23.04, 2.42)]
    report = conversion.overview(explode_counts(counts).withColumns(flags))
    assert_same_rows(
        report, [(*row, *row_rates) for row, row_rates in zip(totals, rates)]
    )


def test_dropoff_shares_are_computed_per_step(raw):
    expected = [
        ("visit_to_signup", "direct", "tablet", 2, 66.67, 0.0),
        ("visit_to_signup", "mail", "mobile", 1, 33.33, None),
        ("signup_to_trial", "referral", "mobile", 1, 100.0, 0.0),
        ("trial_to_paid", "referral", "mobile", 1, 50.0, 0.0),
        ("trial_to_paid", "social", "mobile", 1, 50.0, 0.0),
    ]
    assert_same_rows(conversion.dropoff(enrich_journeys(raw)), expected)


def test_full_journey_timing_excludes_payers_with_an_invalid_date(raw):
    expected = [
        ("referral", 3, 1.0, 1.0, 3.5, 3.5, 10.0, 10.0, 14.0),
        ("social", 3, -2.0, -2.0, None, None, 7.0, 7.0, None),
        ("direct", 2, *[None] * 7),
        ("mail", 1, *[None] * 7),
    ]
    assert_same_rows(conversion.step_timing(enrich_journeys(raw)), expected)


def test_order_violations_supports_any_step_pair(raw):
    assert as_tuples(quality.order_violations(raw)) == [(9, 1)]
    assert as_tuples(quality.order_violations(raw, "signed_up", "converted_paid")) == [
        (9, 0)
    ]


def test_string_flags_are_parsed_as_booleans_or_raise(raw):
    string_flags_df = raw.withColumn(
        "signed_up", F.when(F.col("signed_up"), "Y").otherwise("no")
    )
    assert enrich_journeys(string_flags_df).filter("signed_up").count() == 5
    with pytest.raises(Exception, match="signed_up is not a boolean"):
        enrich_journeys(raw.withColumn("signed_up", F.col("channel"))).collect()


def test_reports_support_custom_funnel(raw):
    funnel = Funnel((FUNNEL.entry, FUNNEL.goal))
    journeys = enrich_journeys(raw, funnel=funnel)
    assert conversion.overview(journeys, [], funnel).first().asDict() == {
        "total_visitors": 9,
        "total_paid": 3,
        "pct_visit_to_paid": 33.33,
        "pct_overall_conversion": 33.33,
    }
    assert as_tuples(conversion.dropoff(journeys, [], funnel)) == [
        ("visit_to_paid", 6, 100.0, 0.0)
    ]
    assert as_tuples(conversion.step_timing(journeys, [], funnel)) == [
        (9, 12.0, 12.0, 12.0)
    ]


def test_lift_is_computed_from_rounded_rates(spark):
    cases = {
        "boundary": ([(10, 100), (15, 100)], (10.0, 15.0, 5.0, 50.0, "sufficient")),
        "small arm": ([(9, 99), (10, 200)], (9.09, 5.0, -4.09, -45.0, "underpowered")),
        "zero base": ([(0, 100), (5, 100)], (0.0, 5.0, 5.0, None, "sufficient")),
        "one arm": ([(15, 150)], (10.0, None, None, None, "sufficient")),
        "one small arm": ([(5, 50)], (10.0, None, None, None, "underpowered")),
        "halves": (
            [(23, 4000), (41, 4000), (1, 1)],
            (0.57, 1.02, 0.45, 78.9, "sufficient"),
        ),
        "large lift": (
            [(224, 2527), (641, 2475)],
            (8.86, 25.9, 17.04, 192.3, "sufficient"),
        ),
    }
    arms = [
        (name, variant, *arm)
        for name, (sizes, _) in cases.items()
        for variant, arm in zip("ABC", sizes)
    ]
    counts = create_df(spark, "test_name string, variant string, wins int, n int", arms)
    assignments = explode_counts(counts).withColumn(
        "converted", F.col("i") <= F.col("wins")
    )
    report = lift_report(assignments, control="A", treatment="B").drop(
        "control_n", "treatment_n"
    )
    assert_same_rows(
        report, [(name, *expected) for name, (_, expected) in cases.items()]
    )


def test_best_channel_uses_unweighted_mean_rounded_half_up(spark):
    rates = [
        ("b", 1.0),
        ("b", 1.01),
        ("b", None),
        ("a", 1.01),
        (None, 1.01),
        ("c", None),
    ]
    overview = create_df(spark, "channel string, pct_overall_conversion double", rates)
    best_channels = as_tuples(findings.best_channel(overview, k=5))
    assert best_channels == [("a", 1.01), ("b", 1.01), (None, 1.01)]


def test_best_and_worst_segments_use_pooled_rates(raw):
    totals = conversion.compute_step_totals(raw, ["channel", "device"])
    assert as_tuples(findings.get_best_segments(totals, ["device"])) == [
        ("laptop", 100.0)
    ]
    assert as_tuples(findings.get_worst_segments(totals, ["channel"])) == [
        ("direct", 0.0)
    ]


@pytest.mark.parametrize(
    "days, verdict",
    [(23.7, [("referral", False)]), (23.8, [("paid_social", True)]), (None, [])],
)
def test_challenger_must_be_strictly_faster(spark, days, verdict):
    rows = [("referral", days), ("paid_social", 23.8), ("direct", 1.0)]
    timing = create_df(spark, "channel string, avg_days_full_journey double", rows)
    assert (
        as_tuples(findings.faster_channel(timing).select("faster_channel", "is_tie"))
        == verdict
    )


def test_raking_reweights_each_partner_to_overall_mix(spark):
    # Each partner converts on desktop and never on mobile; half of all traffic is desktop.
    sizes = {
        ("a", "desktop"): 3,
        ("a", "mobile"): 1,
        ("b", "desktop"): 1,
        ("b", "mobile"): 3,
    }
    rows = [
        {"partner_id": partner, "device": device, "converted_paid": device == "desktop"}
        for (partner, device), size in sizes.items()
        for _ in range(size)
    ]
    raked_df = mix.compute_raked_conversion(
        create_input_df(spark, "funnel_events", rows), sweeps=2
    )
    assert_same_rows(raked_df, [("a", 4, 75.0, 50.0, 3.0), ("b", 4, 25.0, 50.0, 3.0)])
