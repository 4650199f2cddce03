"""Check clickstream jobs that cannot be defined in SQL against brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import as_tuples, assert_same_rows, run_query
from tundish.clickstream import attribution, jobs, sketches
from tundish.sources.inputs import read_input


def brute_force_removal_effects(data_dir: str) -> list[tuple]:
    sql = """
        WITH payers AS (
            SELECT visitor_id, min(hit_at) AS paid_at FROM unique_hits WHERE hit_type = 'paid'
            GROUP BY 1)
        SELECT list(channel ORDER BY hit_at, hit_id), if(paid_at IS NULL, 'lost', 'won')
        FROM unique_hits LEFT JOIN payers USING (visitor_id)
        WHERE hit_type = 'visit' AND (hit_at > paid_at) IS NOT TRUE GROUP BY visitor_id, paid_at"""
    transitions = Counter()
    for visits, outcome in as_tuples(run_query(data_dir, sql, "unique_hits")):
        transitions.update(
            pairwise(["start", *((channel,) for channel in visits), outcome])
        )
    channels = list({source for source, _ in transitions} - {"start"})

    def solve_p_won(removed_channel) -> float:
        states = [
            "start",
            *(channel for channel in channels if channel != removed_channel),
        ]
        outgoing_counts = [
            sum(n for (source, _), n in transitions.items() if source == s)
            for s in states
        ]
        transition_counts = np.array(
            [[transitions[source, target] for target in states] for source in states]
        )
        conversions = [transitions[source, "won"] for source in states]
        return float(
            np.linalg.solve(np.diag(outgoing_counts) - transition_counts, conversions)[
                0
            ]
        )

    effects = {
        channel: 1 - solve_p_won(channel) / solve_p_won(None) for channel in channels
    }
    return [
        (
            *channel,
            solve_p_won(None),
            solve_p_won(channel),
            effect,
            effect / sum(effects.values()),
        )
        for channel, effect in effects.items()
    ]


def test_markov_attribution_matches_brute_force_removal_effects(
    spark, data_dir, like_a_cluster
):
    expected = brute_force_removal_effects(data_dir)
    assert_same_rows(jobs.markov_attribution(spark, data_dir), expected)


def test_markov_attribution_assigns_no_credit_without_conversions(spark, odd_rows):
    hits_df = read_input(spark, odd_rows, "site_hits").filter("hit_type <> 'paid'")
    effects_df = attribution.compute_removal_effects(hits_df).drop("channel")
    assert set(as_tuples(effects_df)) == {(0.0, 0.0, 0.0, None)}


def test_markov_attribution_handles_high_channel_cardinality(spark):
    # Each visitor's path is search -> unique channel -> search. Every second visitor converts.
    hits_df = spark.range(4 * 6_000).selectExpr(
        "id AS hit_id",
        "string(id DIV 4) AS visitor_id",
        "TIMESTAMP_NTZ '2025-01-01' AS hit_at",
        "if(id % 4 < 3, 'visit', if(id % 8 = 3, 'paid', 'ping')) AS hit_type",
        "if(id % 4 = 1, concat('own ', id), 'search') AS channel",
    )
    effects_df = attribution.compute_removal_effects(hits_df).select(
        "p_won", "p_won_without"
    )
    assert_same_rows(effects_df, [(0.5, 0.0), *[(0.5, 3_000 / 6_001)] * 6_000])


def test_markov_attribution_limits_core_states_per_task(spark, tmp_path, monkeypatch):
    rng, hits, core_sizes = random.Random(3), [], []
    for visitor in range(30):
        path = [rng.choice(["search", f"rare {visitor % 10}", None]) for _ in range(4)]
        path += [f"rare {visitor % 10}", f"after {visitor % 10}"] * (visitor % 3)
        steps = [("visit", channel) for channel in path] + [
            ("paid", None)
        ] * rng.randrange(2)
        for hit_type, channel in steps:
            hit = {"visitor_id": str(visitor), "hit_type": hit_type, "channel": channel}
            hits.append({**hit, "hit_id": len(hits), "hit_at": datetime(2025, 1, 1)})
    grouped_data_cls = type(spark.range(0).groupBy())
    original_apply_in_arrow = grouped_data_cls.applyInArrow

    def spy_apply_in_arrow(grouped_data, *args):
        core_sizes.append(grouped_data.agg(F.count_distinct("source")).first()[0])
        return original_apply_in_arrow(grouped_data, *args)

    monkeypatch.setattr(grouped_data_cls, "applyInArrow", spy_apply_in_arrow)
    monkeypatch.setattr("tundish.operators.chains.CORE_STATES", 3)
    input_dir = awkward.write_tables(tmp_path, {"site_hits": hits})
    assert_same_rows(
        jobs.markov_attribution(spark, input_dir),
        brute_force_removal_effects(input_dir),
    )
    assert max(core_sizes) <= 1 + 3


def test_approx_reach_is_close_to_exact_distinct_count(spark, data_dir):
    sql = """
        SELECT DISTINCT partner_id, day, count(*) OVER today, count(DISTINCT visitor_id) OVER today,
            count(DISTINCT visitor_id)
                OVER (PARTITION BY partner_id ORDER BY day RANGE INTERVAL 27 DAY PRECEDING)
        FROM (SELECT *, hit_at::DATE AS day FROM unique_hits)
        WINDOW today AS (PARTITION BY partner_id, day)"""
    exact_counts = {
        row[:3]: row[3:] for row in as_tuples(run_query(data_dir, sql, "unique_hits"))
    }
    rows = as_tuples(jobs.approx_visitor_reach(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], exact_counts)
    expected = np.array([exact_counts[row[:3]] for row in rows])
    errors = abs(np.array([row[3:] for row in rows]) - expected)
    assert (errors <= np.maximum(0.05 * expected, 2)).all()


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
        SELECT channel, step, count(*), list(seconds ORDER BY seconds)
        FROM (SELECT channel, epoch(signup_at - landed_at) AS visit_to_signup,
                  epoch(trial_at - signup_at) AS signup_to_trial,
                  epoch(paid_at - trial_at) AS trial_to_paid,
                  epoch(paid_at - landed_at) AS full_journey FROM journeys_from_hits)
        UNPIVOT (seconds FOR step IN (COLUMNS(* EXCLUDE channel))) GROUP BY ALL"""
    exact_durations = {
        row[:3]: row[3]
        for row in as_tuples(run_query(data_dir, sql, "journeys_from_hits"))
    }
    rows = as_tuples(jobs.approx_step_quantiles(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], exact_durations)
    for row in rows:
        n, durations = row[2], exact_durations[row[:3]]
        assert sorted(row[3:]) == list(row[3:])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert (
                durations[min_rank - 1] - 1e-7
                <= estimate
                <= durations[max_rank - 1] + 1e-7
            )


def test_overlap_of_small_audiences_is_exact(spark, data_dir):
    sql = """SELECT channel, list(visitor_id) FROM site_hits
             WHERE hit_type = 'visit' AND visitor_id || channel IS NOT NULL GROUP BY 1"""
    audiences = {
        channel: set(ids) for channel, ids in as_tuples(run_query(data_dir, sql))
    }
    expected = [
        (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    ]
    assert_same_rows(jobs.approx_channel_overlap(spark, data_dir), expected)


def test_overlap_is_within_tolerance_when_audiences_exceed_sketch_capacity(spark):
    channel_a_df, channel_b_df = (
        spark.range(start, start + 600_000).select(
            F.col("id").cast("string").alias("visitor_id"),
            F.lit("visit").alias("hit_type"),
            F.lit(channel).alias("channel"),
        )
        for channel, start in (("a", 0), ("b", 200_000))
    )
    ((_, _, n_union, n_intersection),) = as_tuples(
        sketches.estimate_audience_overlap(channel_a_df.union(channel_b_df))
    )
    assert n_union == pytest.approx(800_000, rel=0.05)
    assert n_intersection == pytest.approx(400_000, abs=0.015 * 800_000)


def assert_heavy_hitters(
    heavy_hitters: list[tuple], exact_counts: dict[tuple, int], n_rows: int
) -> None:
    estimates = {row[:2]: row[2] for row in heavy_hitters}
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * n_rows
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert exact_counts[value] >= 0.001 * n_rows
        assert abs(estimate - exact_counts[value]) <= 0.001 * n_rows


def test_heavy_hitters_in_site_hits_are_within_error_bounds(spark, data_dir):
    hits = run_query(data_dir, "SELECT visitor_id, page_url FROM site_hits").to_pylist()
    exact_counts = Counter(
        value for hit in hits for value in hit.items() if value[1] is not None
    )
    assert_heavy_hitters(
        as_tuples(jobs.approx_heavy_hitters(spark, data_dir)), exact_counts, len(hits)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    permuted_id = F.col("id") * 7919 % 500_000
    value = F.when(permuted_id < 200_000, F.floor(permuted_id / 1000)).otherwise(
        permuted_id
    )
    pages_df = spark.range(500_000, numPartitions=3).select(
        value.cast("string").alias("page")
    )
    exact_counts = {("page", str(n)): 1000 for n in range(200)}
    assert_heavy_hitters(
        as_tuples(sketches.find_heavy_hitters(pages_df, ["page"])),
        exact_counts,
        500_000,
    )
