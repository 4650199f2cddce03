"""Ranking and sampling for groups that are too large to sort in one task."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.hashing import hash_to_uniform

SAMPLE_BUCKETS = 1 << 14
MAX_RANKED_ROWS = 10_000


def rank_by_count(counts: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Add each row's ``rank`` by descending count, and the ``group_total`` of the counts.

    ``group_col`` is a non-null column with a few fixed values. Ranks are computed on the distinct
    counts. These sum to at most the group total N, so each group has fewer than sqrt(2N) of them,
    which makes them safe to sort in one task and to broadcast.
    """
    group_window = Window.partitionBy(group_col)
    preceding = group_window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        counts.groupBy(group_col, count_col)
        .agg(F.count("*").alias("ties"))
        .select(
            group_col,
            count_col,
            (F.coalesce(F.sum("ties").over(preceding), F.lit(0)) + 1).alias("rank"),
            F.sum(F.col("ties") * F.col(count_col))
            .over(group_window)
            .alias("group_total"),
        )
    )
    return counts.join(F.broadcast(ranks), [group_col, count_col])


def exact_sample(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int,
    buckets: int = SAMPLE_BUCKETS,
    ranked_rows: int = MAX_RANKED_ROWS,
) -> DataFrame:
    """Return a uniform sample of exactly ``fraction`` of the rows, rounded down.

    ``key`` must be unique. The rows with the smallest key hashes are selected. A histogram of the
    hashes, with a fixed number of buckets, locates the bucket containing the cutoff. That bucket is
    subdivided until at most ``ranked_rows`` remain, and only those are sorted. Neither ``buckets``
    nor ``ranked_rows`` affects the result. ``df`` is evaluated several times and should be a plain
    scan.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    key_hash = hash_to_uniform(key, seed, "sample")
    counts, lows, highs = _histogram(df, key_hash, 0.0, 1.0, buckets)
    n_needed = int(Fraction(str(fraction)) * int(counts.sum()))
    if n_needed == 0:
        return df.limit(0)
    while True:
        cutoff_bucket = np.searchsorted(counts.cumsum(), n_needed)
        n_needed -= int(counts[:cutoff_bucket].sum())
        low = float(lows[cutoff_bucket])
        high = float(highs[cutoff_bucket])
        if counts[cutoff_bucket] <= ranked_rows or low == high:
            break
        counts, lows, highs = _histogram(df, key_hash, low, high, buckets)
    remainder = (
        df.filter(key_hash.between(low, high)).orderBy(key_hash, key).limit(n_needed)
    )
    return df.filter(key_hash < low).unionByName(remainder)


def _histogram(
    df: DataFrame, value: Column, low: float, high: float, buckets: int
) -> list[np.ndarray]:
    """Return the row count, min and max of each non-empty bucket between ``low`` and ``high``."""
    bucket_stats = (
        df.filter(value.between(low, high))
        .groupBy(F.floor((value - low) / (high - low) * buckets))
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .toArrow()
        .sort_by("low")
    )
    return [bucket_stats[name].to_numpy() for name in ("size", "low", "high")]
