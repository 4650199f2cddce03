"""Small test cases with hand-calculated results, independent of the project's own queries."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import as_tuples, assert_same_rows, create_input_df
from tundish.clickstream.attribution import compute_rule_based_attribution
from tundish.experiments import inference, participants
from tundish.journeys import enrich_journeys
from tundish.reports.trends import estimate_payment_survival
from tundish.revenue import cohorts

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def journeys(spark, rows):
    events = ({"event_id": f"e{index}", **row} for index, row in enumerate(rows))
    return enrich_journeys(create_input_df(spark, "funnel_events", events))


@pytest.fixture
def subscribers(spark):
    """Return journeys and payments for three visitors who land in January.

    One pays 1,000 cents a month; another pays 500 and is refunded 200.
    """
    acquisition = {"channel": "mail", "partner_id": "p", "landing_date": "2025-01-05"}
    transactions = [
        ("a", 1, 1_000),
        ("a", 2, 1_000),
        ("a", 3, 1_000),
        ("b", 1, 500),
        ("b", 2, -200),
    ]
    payments = [
        dict(
            payment_id=n,
            visitor_id=visitor_id,
            paid_at=datetime(2025, month, 20),
            amount_cents=cents,
        )
        for n, (visitor_id, month, cents) in enumerate(transactions)
    ]
    journeys_df = journeys(
        spark, ({"visitor_id": visitor_id, **acquisition} for visitor_id in "abc")
    )
    return journeys_df, create_input_df(spark, "payments", [*payments, payments[0]])


def test_payback(spark, subscribers):
    # Cumulative revenue is 1,500, 2,300 and 3,300, so it exceeds 2,400 two months after landing.
    cost = dict(spend_id=1, spend_date=JANUARY, channel="mail", cost_cents=2_400)
    journeys_df, payments_df = subscribers
    report = cohorts.compute_payback(
        journeys_df, create_input_df(spark, "channel_spend", [cost]), payments_df
    )
    assert as_tuples(report) == [("mail", JANUARY, 3, 2_400, 3_300, 2)]


def test_retention(subscribers):
    assert_same_rows(
        cohorts.compute_retention(*reversed(subscribers)).drop(
            "channel", "cohort_month"
        ),
        [
            (0, 2, 2, 100.0, 1_500, 750.0),
            (1, 2, 1, 50.0, 800, 1_150.0),
            (2, 2, 1, 50.0, 1_000, 1_650.0),
        ],
    )


def test_commissions(spark, subscribers):
    # 12.5% of 1,500 is 187.5, which is rounded up.
    partners = create_input_df(
        spark, "partners", [{"partner_id": "p", "commission_bps": 1_250}]
    )
    commissions = cohorts.compute_commissions(*reversed(subscribers), partners)
    assert_same_rows(
        commissions.select("month", "n_payers", "commission_cents"),
        [(JANUARY, 2, 188), (FEBRUARY, 1, 100), (MARCH, 1, 125)],
    )


def test_survival(spark):
    # One of four pays on day 2. One is censored after 3 days, so one of two at risk pays on day 5.
    rows = [{"landing_date": "2025-12-28"}, {"landing_date": "2025-12-01"}]
    rows += [
        rows[1] | {"converted_paid": True, "paid_date": f"2025-12-0{day}"}
        for day in (3, 6)
    ]
    curve = estimate_payment_survival(journeys(spark, rows)).drop("channel")
    assert_same_rows(curve, [(2, 4, 1, 1 / 4), (5, 2, 1, 1 - 3 / 4 * 1 / 2)])


def arms(column: str, counts_by_value: dict[str, tuple]) -> list[dict]:
    """Build experiment assignment rows for each value of ``column``.

    Each tuple is (control conversions, control size, treatment conversions, treatment size).
    """
    return [
        {"test_name": "t", "variant": arm, "converted": n < conversions}
        | {"visitor_id": f"{value} {arm} {n}", column: value}
        for value, counts in counts_by_value.items()
        for arm, (conversions, size) in {
            "control": counts[:2],
            "treatment": counts[2:],
        }.items()
        for n in range(size)
    ]


def test_stratified_lift_corrects_for_device_imbalance(spark):
    # Treatment adds 10 percentage points on each device, but skews toward low-converting mobile.
    rows = arms("device", {"desktop": (20, 40, 6, 10), "mobile": (1, 10, 8, 40)})
    lift = participants.compute_stratified_lift(
        create_input_df(spark, "ab_tests", rows), journeys(spark, rows)
    )
    standard_error = 50 * math.sqrt(0.25 / 40 + 0.24 / 10 + 0.09 / 10 + 0.16 / 40)
    assert_same_rows(lift, [("t", 2, 100, -14.0, 10.0, standard_error)])


def test_q_values(spark):
    # With a 50% pooled rate and 50 per arm, the standard error is 0.1 and z is 2.4, 2, 2 and 0.
    control_conversions = {"a": 19, "b": 20, "c": 20, "d": 25}
    rows = arms(
        "device", {name: (n, 50, 50 - n, 50) for name, n in control_conversions.items()}
    )
    tables = create_input_df(spark, "ab_tests", rows), journeys(spark, rows)
    q_values = participants.compute_segment_lift(*tables, ["device"]).select(
        "value", "q_value"
    )
    # Benjamini-Hochberg: 0.0164 * 4 exceeds 0.0455 * 4 / 3, so a, b and c all take the latter.
    expected = dict.fromkeys("abc", 0.0455 * 4 / 3) | {"d": 1.0}
    assert dict(as_tuples(q_values)) == pytest.approx(expected, abs=1e-5)


def test_z_statistics(spark):
    counts = {
        "a": (177, 2509, 600, 2475),
        "b": (224, 2527, 641, 2475),
        "c": (196, 2552, 578, 2462),
    }
    report = inference.compute_significance(
        create_input_df(spark, "ab_tests", arms("test_name", counts))
    )
    expected = {"a": 16.72, "b": 15.93, "c": 15.48}
    assert dict(as_tuples(report.select("test_name", "z"))) == pytest.approx(
        expected, abs=0.005
    )


def test_multi_touch_attribution(spark):
    # Visits 14, 7 and 0 days before payment have weights 1/4, 1/2 and 1.
    # Visits before the lookback window or after the payment are excluded.
    touches = [
        (-91, "old"),
        (-14, "ad"),
        (-7, "mail"),
        (0, "mail"),
        (1, "late"),
        (0, None),
    ]
    hits = [
        dict(
            hit_id=n,
            visitor_id="v",
            channel=channel,
            hit_type="visit" if channel else "paid",
        )
        | {"hit_at": datetime(2025, 6, 1) + timedelta(days)}
        for n, (days, channel) in enumerate(touches)
    ]
    assert_same_rows(
        compute_rule_based_attribution(create_input_df(spark, "site_hits", hits)),
        [("ad", 1, 1, 0, 1 / 3, 1 / 7), ("mail", 2, 0, 1, 2 / 3, 6 / 7)],
    )
