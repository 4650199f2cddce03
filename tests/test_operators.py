"""Test operators against brute-force results on skewed data spread across many partitions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, assert_same_rows, create_df
from tundish.functions.hashing import hash_to_uniform
from tundish.operators import graphs, nearest, ranking, sequences, skew
from tundish.operators.concurrency import run_concurrently

pytestmark = pytest.mark.usefixtures("like_a_cluster")

START = datetime(2025, 3, 9)


def generate_timestamped_rows(
    seed: int, count: int, values: list, minutes: int = 300
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", f"k{rng.randrange(60)}", f"k{rng.randrange(60)}"]),
            START + timedelta(minutes=rng.randrange(minutes)),
            rng.choice(values),
        )
        for _ in range(count)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in sorted(rows):
        groups[key].append(tuple(rest))
    return groups


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join(spark, how):
    keys = (
        ["hot"] * 300 + [None] * 100 + ["unknown"] * 50 + [f"k{n}" for n in range(40)]
    )
    df = create_df(
        spark, "key string, n int", [(key, n // 7) for n, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark, "key string, value int", [("hot", 1), ("k3", 2), (None, 3), ("idle", 4)]
    )
    assert skew.HotKeys.of(df, "key").values == ("hot", None, "unknown")
    assert_same_rows(
        skew.lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_lookup_distributes_exact_duplicates_across_partitions(spark, hot_key):
    skewed_df = spark.range(0, 6000, numPartitions=60).select(
        F.when(F.col("id") >= 10, hot_key).otherwise("cold").alias("key")
    )
    lookup_df = create_df(spark, "key string, value int", [("hot", 1), ("cold", 2)])
    joined = skew.lookup(skewed_df, lookup_df, "key", "left")
    row_counts = Counter(as_tuples(joined.select(F.spark_partition_id(), "value")))
    assert sum(row_counts.values()) == 6000
    assert max(row_counts.values()) < 2000


def test_detects_hot_key_in_high_cardinality_column(spark, configure):
    configure({skew.HOT_KEY_THRESHOLD_CONF: str(skew.DEFAULT_HOT_KEY_THRESHOLD)})
    df = spark.range(1_000_000).select(F.greatest("id", F.lit(100_000)).alias("key"))
    assert skew.HotKeys.of(df, "key").values == (100_000,)


def test_nearest_join_finds_the_nearest_candidate(spark):
    tolerance = timedelta(minutes=10)
    rows = generate_timestamped_rows(1, 400, [0, 1])
    candidates = generate_timestamped_rows(2, 300, [1, 2, 3])
    rows += [
        ("hot", ts, n) for ts in (START + tolerance, datetime.min) for n in range(40)
    ]
    expected = []
    for key, ts, tag in rows:
        matches = [
            (abs(t - ts), n, t)
            for k, t, n in candidates
            if k == key and abs(t - ts) <= tolerance
        ]
        expected.append((key, ts, tag, *min(matches, default=[None] * 3)[1:]))
    actual = nearest.nearest_join(
        create_df(spark, "key string, at timestamp_ntz, tag int", rows),
        create_df(spark, "key string, offered timestamp_ntz, n int", candidates),
        "key",
        "at",
        "offered",
        tolerance,
    )
    assert_same_rows(actual, expected)


def test_sessionize_splits_only_when_gap_exceeds_timeout(spark):
    timeout = timedelta(minutes=3)
    rows = generate_timestamped_rows(3, 600, [1, 2])
    expected = []
    for key, hits in group_by_key(rows).items():
        sessions = [[hits[0]]]
        for prev_hit, hit in pairwise(hits):
            if hit[0] - prev_hit[0] > timeout:
                sessions.append([])
            sessions[-1].append(hit)
        for session_no, session in enumerate(sessions, 1):
            times, values = zip(*session)
            expected.append((key, session_no, times[0], times[-1], sum(values)))
    hit_rows = [(hit_id, *row) for hit_id, row in enumerate(rows)]
    hits = create_df(
        spark, "id int, key string, at timestamp_ntz, n int", hit_rows + hit_rows[:200]
    )
    actual = sequences.sessionize(
        hits, "key", "at", "id", timeout, {"total": (F.sum, F.col("n"))}
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("minutes", [25, 300])
def test_ordered_steps_are_matched_across_slices(spark, minutes):
    rows = generate_timestamped_rows(4, 1500, [0, 1, 1, 2, 2, 2, 3, 3, 3], minutes)
    expected = []
    for key, hits in group_by_key(rows).items():
        times = [START]
        for depth in range(4):
            candidates = [
                ts
                for ts, step in hits
                if step == depth and times[-1] and ts >= times[-1]
            ]
            times.append(min(candidates, default=None))
        if times[1]:
            expected.append((key, 0, *times[1:]))
    hits = create_df(spark, "key string, at timestamp_ntz, step int", rows)
    actual = sequences.match_ordered_steps(
        hits, "key", "at", F.col("step"), 4, F.col("step")
    )
    assert_same_rows(actual, expected)


def test_validity_periods_are_merged_and_numbered_across_slices(spark):
    version_rows = [
        (version, *row)
        for version, row in enumerate(generate_timestamped_rows(5, 900, [*"aaaaab"]))
    ]
    latest = {(key, ts): value for _, key, ts, value in version_rows}
    rows = [(*key_and_ts, value) for key_and_ts, value in latest.items()]
    expected = []
    for key, versions in group_by_key(rows).items():
        starts = [
            next(run) for _, run in groupby(versions, key=lambda version: version[1])
        ]
        for period_no, (start, end) in enumerate(pairwise([*starts, (None,)]), 1):
            expected.append((key, period_no, start[1], start[0], end[0]))
    versions = create_df(
        spark, "version int, key string, at timestamp_ntz, value string", version_rows
    )
    assert_same_rows(
        sequences.build_validity_periods(versions, "key", "at", "version", "value"),
        expected,
    )


@pytest.mark.parametrize(
    "leaders",
    [None, partial(graphs.first_in_chunk, edges_per_chunk=3), graphs.first_neighbour],
)
def test_connected_components_handles_chain_hub_cycle_and_self_loop(spark, leaders):
    edges = [
        *((f"chain{n}", f"chain{n + 1}") for n in range(150)),
        *((f"hub{n}", "hub") for n in range(150)),
        *((f"ring{n}", f"ring{(n + 1) % 5}") for n in range(10)),
        ("loner", "loner"),
    ]
    random.Random(7).shuffle(edges)
    graph = create_df(spark, "a string, b string", edges)
    labels = as_tuples(graphs.connected_components(graph, leaders))
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node[0] == component[0] for node, component in labels)
    assert len({component for _, component in labels}) == 4


def test_roots_and_subtree_sums_handle_long_chain_hub_and_cycle(spark):
    rng = random.Random(8)
    parents = {0: None, 300: 301, 301: 302, 302: 300, 303: None}
    parents |= {n: n - 1 for n in range(1, 257)}
    parents |= {
        n: rng.choice([5, 5, rng.choice(list(parents))]) for n in range(400, 700)
    }
    parents |= {700: 300, 701: 700}
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            paths[node] = path
    expected = [
        (
            node,
            sum(descendant for descendant in paths if node in paths[descendant]),
            path[-1],
            len(path) - 1,
        )
        for node, path in paths.items()
    ] + [(node, None, None, None) for node in parents if node not in paths]
    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes = create_df(spark, "node int, parent int, weight bigint", rows)
    assert_same_rows(
        graphs.resolve_roots_and_subtree_sums(nodes, ["weight"]).drop("parent"),
        expected,
    )


def test_tied_counts_get_the_same_rank(spark):
    rows = [("a", 9), ("a", 4), ("a", 4), ("a", 1), ("b", 1)]
    ranked = ranking.rank_by_count(
        create_df(spark, "part string, n bigint", rows), "part", "n"
    )
    ranks_and_totals = [(1, 18), (2, 18), (2, 18), (4, 18), (1, 1)]
    assert_same_rows(
        ranked, [(*row, *stats) for row, stats in zip(rows, ranks_and_totals)]
    )


@pytest.mark.parametrize(
    "size, fraction, taken", [(999, 0.3, 299), (10, 0.7, 7), (3, 0.3, 0), (5, 1, 5)]
)
def test_exact_sample_is_independent_of_bucket_count(spark, size, fraction, taken):
    coarse, fine = (
        set(
            as_tuples(
                ranking.exact_sample(spark.range(size), "id", fraction, 1, buckets)
            )
        )
        for buckets in (4, 4096)
    )
    assert len(coarse) == taken
    assert coarse == fine


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


@pytest.mark.parametrize("fraction, size", [(0.001, 1), (0.3, 300), (1, 1_000)])
def test_exact_sample_matches_full_sort_when_last_bucket_is_split(
    spark, fraction, size
):
    df = spark.range(1_000)
    expected = df.orderBy(hash_to_uniform("id", 7, "sample"), "id").limit(size)
    sample = ranking.exact_sample(df, "id", fraction, seed=7, buckets=7, ranked_rows=3)
    assert sorted(sample.collect()) == sorted(expected.collect())
