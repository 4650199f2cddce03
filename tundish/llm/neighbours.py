"""Find the fingerprints that have a neighbour within a Hamming distance, using few join keys.

The bits are split into enough blocks that two close fingerprints differ by at most one bit in some
block (multi-index hashing; Norouzi, Punjani and Fleet, 2012). Fingerprints that share a block are
sorted by text length and packed into wide rows. Only these packs are replicated to the keys one bit
away, and a whole pack is skipped if its texts are too long or too short.
One comparison finds both sides of a pair, so most packs are replicated in only one direction.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.llm.corpus import materialise_filter_keys
from tundish.llm.pigeonhole import hamming_distance
from tundish.operators.grouping import union_all
from tundish.sources.scratch import materialized

# Comparisons against a pack are unrolled, and the JVM does not JIT-compile very long methods.
PACK_SIZE = 32
_SLOT_COLUMNS = [f"slot_{slot}" for slot in range(PACK_SIZE)]


def find_fingerprints_with_neighbours(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return every ``fingerprint`` with a neighbour within ``max_distance`` bits and overlapping lengths.

    ``fingerprints`` has one row per fingerprint, with a length range from ``shortest`` to ``longest``.
    There are no false negatives, but the result may include duplicates and fingerprints whose only
    neighbours are outside their length range.

    A semi-join that stops at the first match initially finds those with a neighbour in the same first
    block. This resolves most of a dense cluster, which has too many pairs to enumerate. Resolved
    fingerprints are flagged ``is_settled``.
    """
    blocks = _split_bit_blocks(max_distance)
    # There are no nulls, but fillna makes the columns non-nullable, which speeds up comparisons.
    spans = fingerprints.select("fingerprint", "shortest", "longest").fillna(0)
    resolved = materialized(_match_exact_block(spans, blocks[0][0], max_distance))
    resolved_flags = materialise_filter_keys(resolved).withColumn(
        "is_settled", F.lit(True)
    )
    spans = spans.join(resolved_flags, "fingerprint", "left").fillna(False)
    block_matches = (
        _match_within_one_bit(spans, bits, max_distance)
        for bits, may_differ in blocks
        if may_differ
    )
    return union_all([resolved, *map(materialized, block_matches)])


def _split_bit_blocks(max_distance: int) -> list[tuple[range, bool]]:
    """Return each block's bit range and whether it tolerates a one-bit difference.

    It takes two differing bits to miss such a block, and ``max_distance + 1`` to miss every block.
    """
    n_blocks = max_distance // 2 + 1
    boundaries = [64 * i // n_blocks for i in range(n_blocks + 1)]
    return [
        (range(*bounds)[:31], i > 0 or max_distance % 2 == 1)
        for i, bounds in enumerate(pairwise(boundaries))
    ]


def _add_block_key(spans: DataFrame, bits: range) -> DataFrame:
    key = F.shiftright("fingerprint", bits.start).bitwiseAND((1 << len(bits)) - 1)
    return spans.withColumn("key", key)


def _match_exact_block(spans: DataFrame, bits: range, max_distance: int) -> DataFrame:
    """Return the fingerprints with a neighbour that matches exactly on ``bits``."""
    keyed = _add_block_key(spans, bits)
    packs = _pack_fingerprints(
        keyed.withColumn("is_settled", F.lit(False))
    ).withColumnRenamed("key", "near")
    return keyed.join(
        packs.hint("merge"), _has_neighbour_in_pack(max_distance), "left_semi"
    ).select("fingerprint")


def _match_within_one_bit(
    spans: DataFrame, bits: range, max_distance: int
) -> DataFrame:
    """Return the unresolved fingerprints with a neighbour that differs in at most one of ``bits``."""
    keyed = _add_block_key(spans, bits)
    # Use the same partitioning as the packing step, so the unpacked side needs no extra shuffle.
    unpacked = (
        keyed.repartition("key")
        .withColumnRenamed("is_settled", "is_known")
        .hint("merge")
    )
    # Keep packs on the left of the join, so each is read once for all the fingerprints of a key.
    joined = _replicate_to_probe_keys(_pack_fingerprints(keyed), len(bits)).join(
        unpacked, _has_neighbour_in_pack(max_distance, ~F.col("is_known"))
    )
    fingerprint = F.col("fingerprint")
    endpoint = F.col("end")
    unresolved = F.when(F.col("is_settled"), F.array(fingerprint)).otherwise(
        F.array(fingerprint, *_SLOT_COLUMNS)
    )
    endpoints = joined.select(fingerprint, F.explode(unresolved).alias("end"))
    endpoints = endpoints.filter(
        hamming_distance(fingerprint, endpoint) <= max_distance
    )
    return endpoints.select(endpoint.alias("fingerprint")).distinct()


def _replicate_to_probe_keys(packs: DataFrame, n_bits: int) -> DataFrame:
    """Replicate each pack to its probe keys (``near``): its own key and smaller keys one bit away.

    Resolved fingerprints do not probe other packs, so their packs are also replicated to larger keys.
    """
    flip_masks = F.explode(F.lit([0, *(1 << bit for bit in range(n_bits))]))
    probe_key = F.col("key").bitwiseXOR(F.col("flip"))
    replicated = packs.withColumn("flip", flip_masks).withColumn("near", probe_key)
    return replicated.filter("is_settled or near <= key").drop("key", "flip")


def _has_neighbour_in_pack(
    max_distance: int, should_probe: Column | bool = True
) -> Column:
    """Build the join condition matching a fingerprint to packs at its key that contain a neighbour."""
    # Distance d sets bit d of a bitmask, which keeps the generated code small and branch-free.
    distance_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, bit_count(fingerprint ^ {slot}))" for slot in _SLOT_COLUMNS
        )
    )
    any_close = F.shiftright(distance_mask, 1).bitwiseAND((1 << max_distance) - 1) != 0
    lengths_overlap = (F.col("shortest") <= F.col("last")) & (
        F.col("longest") >= F.col("first")
    )
    # A single CASE WHEN guarantees that lengths are checked before fingerprints.
    is_match = F.when(lengths_overlap & should_probe, any_close).otherwise(False)
    return (F.col("key") == F.col("near")) & is_match


def _pack_fingerprints(keyed: DataFrame) -> DataFrame:
    """Pack the fingerprints of each ``key`` into wide rows with length range ``first`` to ``last``.

    Resolved fingerprints are packed separately. A partial pack is padded with one of its fingerprints.
    """
    # A single composite sort key is faster than three columns.
    group_key = F.shiftleft("key", 1) + F.col("is_settled").cast("long")
    df = keyed.repartition("key").sortWithinPartitions(
        F.shiftleft(group_key, 31) + F.col("longest")
    )
    df = df.withColumn("row", F.monotonically_increasing_id())
    slot_index = F.col("row") % PACK_SIZE
    df = df.withColumns({"slot": slot_index, "start": F.col("row") - slot_index})
    # The final zero is never used, but makes the slots non-nullable so comparisons skip null checks.
    slots = (
        F.expr(
            f"coalesce(max(if(slot = {n}, fingerprint, null)), max(fingerprint), 0) as {name}"
        )
        for n, name in enumerate(_SLOT_COLUMNS)
    )
    length_bounds = F.min("shortest").alias("first"), F.max("longest").alias("last")
    return (
        df.groupBy("key", "is_settled", "start")
        .agg(*length_bounds, *slots)
        .drop("start")
    )
