"""LSH bucket keys with no false negatives for Hamming search (Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

import math
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate cost of shuffling and sorting one key, measured in pair comparisons.
COMPARISONS_PER_KEY = 100


def choose_key_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of blocks per key that minimises estimated shuffle and comparison cost.

    With fixed-width keys, random collisions would grow quadratically with corpus size. The result
    is at least 2: text fingerprints are not uniform, so single-block keys would give hot buckets.
    """

    def estimate_cost(key_blocks: int) -> float:
        n_blocks = max_distance + key_blocks
        bucket_size = n_fingerprints / 2 ** (64 * key_blocks / n_blocks)
        return math.comb(n_blocks, key_blocks) * (COMPARISONS_PER_KEY + bucket_size / 2)

    return min(range(2, 65 - max_distance), key=estimate_cost, default=2)


def block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed 64-bit masks such that fingerprints within ``max_distance`` match under one.

    The bits are split into ``max_distance + key_blocks`` blocks, with one mask per combination of
    ``key_blocks`` blocks. At most ``max_distance`` blocks can differ, so at least one mask matches.
    More blocks per key mean more keys per fingerprint but far fewer random collisions.
    """
    n_blocks = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or n_blocks > 64:
        raise ValueError("the distance and at least one key block must fit in 64 bits")
    boundaries = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = map(sum, combinations(blocks, key_blocks))
    return [mask - (mask >> 63 << 64) for mask in masks]


def cheapest_sections(n_fingerprints: int, max_distance: int) -> int:
    """Return the section count for :func:`covering_masks` with the lowest estimated cost.

    See :func:`choose_key_block_count` for the trade-off.
    """

    def estimate_cost(n_sections: int) -> float:
        total = 0.0
        for bits, rank in _split_bit_sections(max_distance, n_sections):
            n_masks = 2**rank - 1
            bucket_size = n_fingerprints / 2 ** (len(bits) * 2 ** (rank - 1) / n_masks)
            total += n_masks * (COMPARISONS_PER_KEY + bucket_size)
        return total

    return min(range(1, max_distance + 2), key=estimate_cost, default=1)


def covering_masks(max_distance: int, n_sections: int) -> list[int]:
    """Return CoveringLSH masks (Pagh, 2016), with the same guarantee as :func:`block_masks`.

    At large distances these give much wider keys for the same number of masks.

    The bits are split into sections whose ranks sum to ``max_distance + 1``, so some section has
    fewer differing bits than its rank. Each bit maps to a binary vector of that dimension, and each
    non-zero vector defines a mask of the bits not orthogonal to it. The differing bits are too few
    to span the space, so some vector is orthogonal to all of them. Fewer sections mean more keys
    per fingerprint but fewer random collisions.
    """
    masks = []
    for bits, rank in _split_bit_sections(max_distance, n_sections):
        n_vectors = 2**rank - 1
        # Spread small sections over all vectors; using only the first few would leave empty masks.
        stride = max(1, n_vectors // len(bits))
        bit_vectors = {bit: bit * stride % n_vectors + 1 for bit in bits}
        masks += (
            sum(1 << bit for bit in bits if (vector & bit_vectors[bit]).bit_count() % 2)
            for vector in range(1, n_vectors + 1)
        )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _split_bit_sections(max_distance: int, n_sections: int) -> list[tuple[range, int]]:
    """Return the bit range and rank of each section."""
    if not 1 <= n_sections <= max_distance + 1 <= 64:
        raise ValueError(
            "the distance must be 0 to 63 bits, with at most one section more"
        )
    boundaries = [64 * i // n_sections for i in range(n_sections + 1)]
    ranks = [(max_distance + 1 + i) // n_sections for i in range(n_sections)]
    return [(range(*bounds), rank) for bounds, rank in zip(pairwise(boundaries), ranks)]


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def bucket_key(fingerprint: Column, mask: Column) -> Column:
    """Hash a mask and the masked fingerprint into a single bucket key."""
    return F.xxhash64(mask, fingerprint.bitwiseAND(mask))


def explode_block_masks(max_distance: int, key_blocks: int) -> Column:
    """Return a generator column that emits one row per mask from :func:`block_masks`."""
    masks = block_masks(max_distance, key_blocks)
    return F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
