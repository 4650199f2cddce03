"""Numerical routines that run inside Spark tasks on pre-aggregated rows."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``0 .. n_nodes - 1`` with the smallest node of its connected component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return parent


def compute_expected_visits(
    transitions: Iterable[tuple[str, str, float]], start: str, goal: str
) -> dict[tuple[str, str], float]:
    """Compute expected visits from one state to another, divided by the latter's outgoing count.

    ``transitions`` holds the transition counts of a Markov chain. The result pairs each state with
    itself and its neighbours, and ``start`` with every state. Each ``(state, goal)`` entry is the
    probability of absorption in ``goal``. States are eliminated in ascending degree order, then
    back-substituted in reverse (sparse inversion after Takahashi, Fagan and Chen, 1973). Only
    neighbouring pairs are stored, so a long tail of rare states adds negligible cost.
    """
    weights: dict[str, Counter] = defaultdict(Counter)
    for source, target, count in transitions:
        weights[source][target] += count
    adjacency = {
        state: {other for other in weights[state] if other in weights}
        for state in weights
    }
    for state, neighbours in adjacency.items():
        for other in neighbours - {state}:
            adjacency[other].add(state)

    totals = {state: sum(row.values()) for state, row in weights.items()}
    eliminated = []
    for state in sorted(
        weights, key=lambda state: (state == start, len(adjacency[state]), state)
    ):
        row, neighbours = weights.pop(state), adjacency.pop(state) - {state}
        row.pop(state, None)
        outflow = sum(row.values())
        exit_probs = Counter({target: count / outflow for target, count in row.items()})
        holding_time, in_weights = totals[state] / outflow, {}
        for other in neighbours:
            inflow = weights[other].pop(state, 0)
            in_weights[other] = holding_time * inflow / totals[other]
            weights[other].update(
                {target: inflow * prob for target, prob in exit_probs.items()}
            )
            adjacency[other] |= neighbours
            adjacency[other].discard(state)
        eliminated.append((state, holding_time, in_weights, exit_probs))

    absorption_probs, start_visits, visits = Counter({goal: 1.0}), {}, {}
    for state, holding_time, in_weights, exit_probs in reversed(eliminated):
        absorption_probs[state] = sum(
            prob * absorption_probs[target] for target, prob in exit_probs.items()
        )
        start_visits[state] = (state == start) + sum(
            start_visits[i] * in_weights[i] for i in in_weights
        )
        for other in in_weights:
            visits[state, other] = sum(
                exit_probs[i] * visits[i, other] for i in in_weights
            )
            visits[other, state] = sum(
                visits[other, i] * in_weights[i] for i in in_weights
            )
        visits[state, state] = holding_time + sum(
            exit_probs[i] * visits[i, state] for i in in_weights
        )
    visits |= {(start, state): n for state, n in start_visits.items()}
    normalised_visits = {
        (origin, state): n / totals[state] for (origin, state), n in visits.items()
    }
    return normalised_visits | {
        (state, goal): prob for state, prob in absorption_probs.items()
    }
