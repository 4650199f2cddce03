"""Grouping helpers. The aggregations use map-side combines, so they tolerate hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tundish.functions import ColumnOrName


def first_by(
    order_by: Sequence[ColumnOrName], columns: Sequence[ColumnOrName]
) -> Column:
    """Build an aggregate returning ``columns`` of the first row by ``order_by``, as a struct."""
    return F.min_by(F.struct(*columns), F.struct(*order_by))


def aggregate_by_id(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimised for ID keys and string or struct aggregates.

    Spark uses sort-based aggregation for these types, and the sort is fast only when the first
    eight bytes of the first key differ. IDs usually share that prefix, so their hash is prepended
    to the grouping keys.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def get_latest_per_id(
    df: DataFrame, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each ID according to ``order_by``. Nulls sort first."""
    payload = F.struct(*(name for name in df.columns if name != key))
    latest = F.max_by(payload, F.struct(*order_by)).alias("_last")
    return aggregate_by_id(df, [key], latest).select(key, "_last.*")


def window_by_id(key: str) -> WindowSpec:
    """Return a window partitioned by ID, with its hash prepended as in :func:`aggregate_by_id`.

    All rows for an ID go to one task, so the row count per ID must already be bounded.
    """
    return Window.partitionBy(F.xxhash64(key), key)


def deduplicate_by_key(df: DataFrame, key: str, *columns: ColumnOrName) -> DataFrame:
    """Return one row per ``key``, assuming rows with the same key are exact duplicates.

    Only the selected columns are shuffled.
    """
    return df.select(key, *columns).distinct()


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and dimension, with columns ``dimension`` and ``value``."""
    return df.unpivot(list(id_cols), list(dimensions), "dimension", "value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
