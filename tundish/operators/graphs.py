"""Connected components and forest traversal in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.functions.arrays import label_connected_components
from tundish.operators.grouping import aggregate_by_id
from tundish.operators.skew import HotKeys, lookup
from tundish.sources.scratch import materialized, materialize_and_count

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame,
    select_leaders: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Label each ``node`` of an undirected graph with an arbitrary node of its ``component``.

    ``edges`` has non-null columns ``a`` and ``b`` of the same type. Isolated nodes are represented
    by self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration reorders the
    nodes, merges each into its leader (the lowest-ranked node known to be connected to it), and
    rewrites the edges. Fully contracted components drop out, so iterations quickly get cheaper.
    ``select_leaders`` picks the leaders given the edges and the iteration number. It defaults to
    :func:`first_in_chunk`; :func:`first_neighbour` needs more iterations but no Python workers.
    """
    leader_mappings: list[DataFrame] = []
    n_edges = None
    while n_edges != 0:
        leaders = materialized(
            (select_leaders or first_in_chunk)(edges, len(leader_mappings))
        )
        leader_mappings.append(leaders)
        edges, n_edges = materialize_and_count(_contract_edges(edges, leaders, n_edges))

    components = leader_mappings.pop()
    while leader_mappings:
        components = lookup(
            leader_mappings.pop(), components.toDF("leader", "final"), "leader", "left"
        )
        components = materialized(
            components.select("node", F.coalesce("final", "leader"))
        )
    return components.toDF("node", "component")


def first_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader as the lowest-ranked among itself and its neighbours.

    Even iterations rank nodes by value, which contracts a star with a low-valued centre in one
    step. Odd iterations rank them randomly, which shortens long chains.
    """
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    candidates = endpoints.select("node", F.explode(F.array("a", "b")).alias("leader"))
    sort_key = F.xxhash64(F.lit(seed), "leader") if seed % 2 else F.col("leader")
    return candidates.groupBy("node").agg(F.min_by("leader", sort_key).alias("leader"))


def first_in_chunk(
    edges: DataFrame, seed: int, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Select each node's leader as the lowest-ranked node reachable within one chunk of edges.

    Chunks are taken from the existing partitions, like a map-side combine. A node's candidates
    always include its neighbours, and often much more distant nodes.
    """

    def find_local_leaders(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunk = pa.Table.from_batches(batches)
        endpoints = pc.dictionary_encode(
            pa.concat_arrays(chunk["a"].chunks + chunk["b"].chunks)
        )
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [chunk["draw_a"].to_numpy(), chunk["draw_b"].to_numpy()]
        )
        order = np.argsort(hashes)
        labels = label_connected_components(
            len(order), *np.split(np.argsort(order)[codes], 2)
        )
        nodes = endpoints.dictionary.take(order)
        columns = {
            "node": nodes,
            "leader": nodes.take(labels),
            "draw": hashes[order][labels],
        }
        return pa.table(columns).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(offset, edges_per_chunk))
                size += chunk[-1].num_rows
                if size >= edges_per_chunk:
                    yield from find_local_leaders(chunk)
                    chunk, size = [], 0
        if chunk:
            yield from find_local_leaders(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.withColumns(
        {
            f"draw_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    ).mapInArrow(process_partition, f"node {node_type}, leader {node_type}, draw long")
    return aggregate_by_id(
        candidates,
        ["node"],
        F.min(F.struct("draw", "leader"))["leader"].alias("leader"),
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, n_edges: int | None
) -> DataFrame:
    """Replace endpoints with their leaders, dropping self-loops and duplicate edges."""
    joined = edges
    for side in ("a", "b"):
        joined = HotKeys.of(edges, side, n_edges).lookup(
            joined, leaders.toDF(side, f"leader_{side}")
        )
    leader_cols = ("leader_a", "leader_b")
    return (
        joined.filter(F.col("leader_a") != F.col("leader_b"))
        .select(F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b"))
        .distinct()
    )


def resolve_roots_and_subtree_sums(
    nodes: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Resolve each node's ``root`` and sum ``weight_cols`` over its subtree.

    ``nodes`` has one row per ``node`` with its ``parent``, which is null or another node. The
    result adds ``root`` and ``depth``, and each weight becomes the total of the node and its
    descendants. All of these are null for a node whose ancestor chain reaches a cycle. Other
    columns are unchanged.

    Uses pointer doubling. After k iterations a node points 2**k levels up, or at its root if that
    is nearer, and includes the weights of descendants fewer than 2**k levels below it. If an
    iteration resolves no new nodes, all remaining nodes are in or lead to a cycle.
    """
    is_unresolved = F.col("_climbing")
    state, n_unresolved = materialize_and_count(
        nodes.withColumns(
            {
                "root": F.coalesce("parent", "node"),
                "depth": F.col("parent").isNotNull().cast("long"),
                "_climbing": F.col("parent").isNotNull(),
            }
        ),
        is_unresolved,
    )
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        prev_n_unresolved = n_unresolved
        state, n_unresolved = materialize_and_count(
            _pointer_jump(state, weight_cols, n_unresolved), is_unresolved
        )
    return state.withColumns(
        {
            name: F.when(~is_unresolved, F.col(name))
            for name in ("root", "depth", *weight_cols)
        }
    ).drop("_climbing")


def _pointer_jump(
    state: DataFrame, weight_cols: Sequence[str], n_unresolved: int
) -> DataFrame:
    unresolved = state.filter("_climbing")
    pointer_updates = {
        "root": F.col("_up.root"),
        "depth": F.col("depth") + F.col("_up.depth"),
        "_climbing": F.col("_up._climbing"),
    }
    ancestors = state.select(
        F.col("node").alias("root"), F.struct(*pointer_updates).alias("_up")
    )
    updated = (
        HotKeys.of(unresolved, "root", n_unresolved)
        .lookup(unresolved, ancestors)
        .withColumns(pointer_updates)
        .drop("_up")
    )
    descendant_sums = unresolved.groupBy(F.col("root").alias("node")).agg(
        *(F.sum(name).alias(f"_more_{name}") for name in weight_cols)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"_more_{name}", F.lit(0))
        for name in weight_cols
    }
    return (
        updated.unionByName(state.filter(~F.col("_climbing")))
        .join(descendant_sums, "node", "left")
        .withColumns(totals)
        .select(*state.columns)
    )
