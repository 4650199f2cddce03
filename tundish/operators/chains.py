"""Distributed solver for absorbing Markov chains with any number of states.

Each pass eliminates a set of non-adjacent, low-degree states, until the remaining core can be
solved in a single task. The eliminated states are then recovered by back substitution in reverse
order. Both steps are exact.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.functions.arrays import compute_expected_visits
from tundish.functions.rates import sum_columns
from tundish.operators.skew import HotKeys, lookup
from tundish.sources.scratch import materialized, materialize_and_count

# Maximum number of transient states to solve in a single task. Does not affect the result.
CORE_STATES = 500


def compute_removal_probabilities(
    transitions: DataFrame, start: str, goal: str
) -> DataFrame:
    """Compute the probability of reaching ``goal`` from ``start``, with and without each state.

    ``chance`` is the baseline probability and ``without`` is the probability with ``state`` removed.
    ``transitions`` holds the count ``n`` from ``source`` to ``target``; none may enter ``start`` or
    leave ``goal``. Removing a state loses exactly the successful paths that visit it, whose
    probability is derived from the expected visits to the state from ``start`` and from itself.
    """

    def solve_core(core: pa.Table) -> pa.Table:
        edges = zip(*(core[name].to_pylist() for name in ("source", "target", "n")))
        rows = [
            (*pair, float(n))
            for pair, n in compute_expected_visits(edges, start, goal).items()
        ]
        return pa.table(list(map(list, zip(*rows))), ["origin", "state", "visits"])

    transitions = transitions.filter("source != target").withColumn(
        "n", F.col("n").cast("double")
    )
    transitions = materialized(transitions)
    passes = []
    while True:
        states, n_states = materialize_and_count(
            _rank_states_for_elimination(transitions, start, len(passes))
        )
        if n_states <= CORE_STATES:
            break
        transitions, two_hop_paths = _eliminate_states(transitions, states, start, goal)
        passes.append(two_hop_paths)

    schema = "origin string, state string, visits double"
    visits = materialized(transitions.groupBy().applyInArrow(solve_core, schema))
    for two_hop_paths in reversed(passes):
        visits = materialized(
            visits.union(_back_substitute_visits(two_hop_paths, visits))
        )
    return _compute_absorption_probabilities(visits, start, goal)


def _rank_states_for_elimination(
    transitions: DataFrame, start: str, seed: int
) -> DataFrame:
    """Rank transient states by fill-in (transitions added by eliminating them), lowest first."""
    endpoints = transitions.select(
        F.posexplode(F.array("source", "target")).alias("end", "state")
    )
    by_state = endpoints.filter(F.col("state") != start).groupBy("state")
    fill_in = F.count_if(F.col("end") == 0) * F.count_if(F.col("end") == 1)
    rank = F.struct(
        "n_detours", F.xxhash64(F.lit(seed), "state").alias("draw"), "state"
    )
    transient_states = by_state.agg(fill_in.alias("n_detours")).filter("n_detours > 0")
    return transient_states.select("state", rank.alias("rank"))


def _eliminate_states(
    transitions: DataFrame, states: DataFrame, start: str, goal: str
) -> tuple[DataFrame, DataFrame]:
    """Eliminate the states that rank lower than all their neighbours.

    Returns the reduced chain and the two-hop paths through the eliminated states.
    """
    ranked = transitions
    for endpoint in ("source", "target"):
        ranked = HotKeys.of(transitions, endpoint).lookup(
            ranked, states.toDF(endpoint, f"{endpoint}_rank")
        )
    deferred = ranked.select(
        F.greatest("source_rank", "target_rank")["state"].alias("state")
    )
    eliminated = states.join(deferred.distinct(), "state", "left_anti")
    eliminated = materialized(eliminated.select("state", F.lit(True).alias("goes")))
    flagged = transitions
    for endpoint in ("source", "target"):
        flagged = materialized(
            lookup(
                flagged, eliminated.toDF(endpoint, f"{endpoint}_goes"), endpoint, "left"
            )
        )

    # Add zero-weight transitions from the goal and to the start, so that back substitution also
    # computes each state's expected visits from the start and to the goal.
    incoming = flagged.filter("target_goes").select("target", "source", "n")
    incoming = incoming.union(eliminated.select("state", F.lit(goal), F.lit(0.0)))
    outgoing = flagged.filter("source_goes").select("source", "target", "n")
    outgoing = outgoing.union(eliminated.select("state", F.lit(start), F.lit(0.0)))
    incoming = incoming.toDF("via", "source", "n_in")
    outgoing = outgoing.toDF("via", "target", "n_out")
    totals = outgoing.groupBy("via").agg(F.sum("n_out").alias("total"))
    two_hop_paths = materialized(incoming.join(outgoing, "via").join(totals, "via"))

    retained = flagged.filter("source_goes IS NULL AND target_goes IS NULL")
    added = two_hop_paths.selectExpr("source", "target", "n_in * n_out / total AS n")
    reduced = retained.select(*added.columns).union(
        added.filter("source != target AND n > 0")
    )
    return (
        materialized(reduced.groupBy("source", "target").agg(*sum_columns("n"))),
        two_hop_paths,
    )


def _back_substitute_visits(two_hop_paths: DataFrame, visits: DataFrame) -> DataFrame:
    """Derive expected visits to and from eliminated states using those among their neighbours."""

    def build_pair_key(origin: str, state: str) -> Column:
        return F.to_json(F.array(origin, state)).alias("pair")

    def build_term(origin: str, state: str, value: Column) -> Column:
        endpoints = F.col(origin).alias("origin"), F.col(state).alias("state")
        return F.struct(*endpoints, value.alias("visits"))

    visits_by_pair = visits.select(build_pair_key("origin", "state"), "visits")
    joined = lookup(
        two_hop_paths.select("*", build_pair_key("target", "source")),
        visits_by_pair,
        "pair",
    )
    in_weight, out_weight = (F.col(name) / F.col("total") for name in ("n_in", "n_out"))
    terms = F.array(
        build_term("via", "source", out_weight * F.col("visits")),
        build_term("target", "via", F.col("visits") * in_weight),
        build_term("via", "via", out_weight * F.col("visits") * in_weight),
    )
    initial_visits = two_hop_paths.selectExpr(
        "via AS origin", "via AS state", "1 / total"
    ).distinct()
    all_terms = joined.select(F.inline(terms)).union(initial_visits)
    return all_terms.groupBy("origin", "state").agg(*sum_columns("visits"))


def _compute_absorption_probabilities(
    visits: DataFrame, start: str, goal: str
) -> DataFrame:
    def sum_visits(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("visits")).otherwise(0.0))

    origin, state = F.col("origin"), F.col("state")
    p_baseline = F.lit(
        visits.agg(sum_visits((origin == start) & (state == goal))).first()[0] or 0.0
    )
    p_via_state = (
        sum_visits(origin == start)
        / sum_visits(origin == state)
        * sum_visits(state == goal)
    )
    return (
        visits.withColumn("passing", F.when(state == goal, origin).otherwise(state))
        .filter(~F.col("passing").isin(start, goal))
        .groupBy("passing")
        .agg(F.greatest(p_baseline - p_via_state, F.lit(0.0)).alias("without"))
        .select(F.col("passing").alias("state"), p_baseline.alias("chance"), "without")
    )
