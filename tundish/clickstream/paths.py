"""Visitor conversion paths across channels.

A path begins at ``start``, follows the channels of a visitor's visits up to their first payment,
and ends in ``won`` or ``lost``. A channel's state is its name prefixed with a colon, or ``?`` if
the channel is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.clickstream.hits import HIT_ORDER, get_channel_visits, get_first_hit_times
from tundish.functions.rates import sum_columns
from tundish.operators.grouping import deduplicate_by_key
from tundish.operators.skew import HotKeys

START, WON, LOST = "start", "won", "lost"
_UNKNOWN_CHANNEL = "?"


def state_to_channel(state_col: str) -> Column:
    """Extract the channel name from a state, or null if the channel is unknown."""
    return F.when(F.col(state_col) != _UNKNOWN_CHANNEL, F.substr(state_col, F.lit(2)))


def count_path_transitions(hits: DataFrame) -> DataFrame:
    """Count the transitions from ``source`` to ``target`` across all visitor paths, as ``n``."""
    visits = get_channel_visits(hits)
    payers = get_first_hit_times(hits, "paid")
    hot_keys = HotKeys.of(visits, "visitor_id")
    transitions = hot_keys.apart(
        visits,
        hot=lambda df: _get_transitions_across_slices(
            _build_path_states(df, hot_keys.broadcast(payers))
        ),
        ordinary=lambda df: _get_transitions_within_slices(
            _build_path_states(df, payers)
        ),
    )
    grouped = transitions.groupBy("source", F.coalesce("target", "end").alias("target"))
    start_transition = F.struct(
        F.lit(START).alias("source"),
        F.col("source").alias("target"),
        F.col("openings").alias("n"),
    )
    return (
        grouped.agg(*sum_columns("n", "openings"))
        .select(F.inline(F.array(F.struct("source", "target", "n"), start_transition)))
        .filter(F.col("n") > 0)
        .groupBy("source", "target")
        .agg(*sum_columns("n"))
    )


def _build_path_states(visits: DataFrame, payers: DataFrame) -> DataFrame:
    """Return deduplicated path visits with their state (``source``) and path outcome (``end``)."""
    paid_at = F.col("paid_at")
    is_on_path = paid_at.isNull() | (F.col("hit_at") <= paid_at)
    return deduplicate_by_key(
        visits.join(payers, "visitor_id", "left").filter(is_on_path),
        "hit_id",
        "visitor_id",
        "hit_at",
        F.coalesce(F.concat(F.lit(":"), "channel"), F.lit(_UNKNOWN_CHANNEL)).alias(
            "source"
        ),
        F.when(paid_at.isNull(), LOST).otherwise(WON).alias("end"),
    )


def _get_transitions_within_slices(states: DataFrame, *slice_cols: str) -> DataFrame:
    """Return each outgoing transition; ``target`` is null for the last of a visitor or slice."""
    path_window = Window.partitionBy("_hash", "visitor_id", *slice_cols).orderBy(
        *HIT_ORDER
    )
    return states.withColumn("_hash", F.xxhash64("visitor_id")).select(
        "visitor_id",
        *slice_cols,
        "end",
        "source",
        F.lead("source").over(path_window).alias("target"),
        F.lit(1).cast("long").alias("n"),
        (F.row_number().over(path_window) == 1).cast("long").alias("openings"),
    )


def _get_transitions_across_slices(states: DataFrame) -> DataFrame:
    """Return the transitions of hot-key visitors.

    Visits are sliced into range partitions, which stay balanced even if all timestamps are equal.
    The last transition of each slice is linked to the first state of the next.
    """
    partitioned = states.repartitionByRange("visitor_id", *HIT_ORDER)
    visitor_window = Window.partitionBy("visitor_id")
    later_slices = visitor_window.orderBy(F.desc("slice")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    first_state = F.when(F.col("openings") == 1, F.col("source"))
    is_first_slice = F.col("slice") == F.min("slice").over(visitor_window)
    return (
        _get_transitions_within_slices(
            partitioned.withColumn("slice", F.spark_partition_id()), "slice"
        )
        .groupBy("visitor_id", "slice", "end", "source", "target")
        .agg(*sum_columns("n", "openings"))
        .withColumn(
            "target", F.coalesce("target", F.last(first_state, True).over(later_slices))
        )
        .withColumn("openings", F.when(is_first_slice, F.col("openings")).otherwise(0))
        .drop("slice")
    )
