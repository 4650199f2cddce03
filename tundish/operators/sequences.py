"""Operators on the time-ordered rows of each key.

Rows with non-hot keys are shuffled and sorted once. Rows with hot keys are first split into time
slices that are aggregated in parallel, and the partial results are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tundish.functions.clock import interval, time_bucket
from tundish.operators.grouping import aggregate_by_id
from tundish.operators.skew import HotKeys

# A year has 52,560 slices, which bounds the number of partial results for even the hottest key.
SLICE_DURATION = timedelta(minutes=10)

Measure = tuple[Callable[[str], Column], Column]


def sessionize(
    df: DataFrame,
    key: str,
    time: str,
    row_id: str,
    max_gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Group each key's rows into sessions, splitting on inactivity longer than ``max_gap``.

    Returns a 1-based ``session_no``, ``started_at``, ``ended_at`` and the measures. Each measure
    pairs an aggregate function that can merge its own partial results (sum, min, max) with its
    input column. Rows with the same ``row_id`` are duplicates and count once.
    """
    aggregates = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
    ]

    def preaggregate_slices(hot_df: DataFrame) -> DataFrame:
        # Slices are max_gap wide, so a key's rows within a slice belong to the same session.
        sliced = hot_df.distinct().withColumn(
            "_slice", time_bucket("started_at", max_gap)
        )
        slices = aggregate_by_id(
            sliced, [key, "_slice"], F.min(row_id).alias(row_id), *aggregates
        )
        return slices.drop("_slice")

    spans = df.select(
        key,
        row_id,
        F.col(time).alias("started_at"),
        F.col(time).alias("ended_at"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    )
    window = Window.partitionBy("_hash", key).orderBy("started_at", row_id)
    is_same_session = F.col("started_at") <= F.col("_previous_end") + interval(max_gap)
    n_starts = F.count_if(is_same_session.isNull() | ~is_same_session)
    return (
        HotKeys.of(df, key)
        .apart(spans, preaggregate_slices)
        .withColumn("_hash", F.xxhash64(key))
        .withColumns(
            {
                "_previous_id": F.lag(row_id).over(window),
                "_previous_end": F.lag("ended_at").over(window),
            }
        )
        .filter(~F.col(row_id).eqNullSafe(F.col("_previous_id")))
        .withColumn(
            "session_no",
            n_starts.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("_hash", key, "session_no")
        .agg(*aggregates)
        .drop("_hash")
    )


def match_ordered_steps(
    df: DataFrame, key: str, time: str, depth: Column, n_steps: int, opening: Column
) -> DataFrame:
    """Find when each key first reached steps ``0 .. n_steps - 1`` in order.

    ``depth`` is a row's step index. ``at_0`` is the timestamp of the key's earliest step 0 row, and
    ``at_n`` that of its earliest step n row at or after ``at_<n-1>``, or null. ``opening`` is taken
    from the earliest step 0 row, with ties broken by the smallest value. Keys without step 0 are
    excluded.
    """
    step = F.col("_step")
    opening = F.when(depth == 0, opening).alias("opening")
    steps = df.select(key, depth.alias("_step"), time, opening)

    def prune_candidates(hot_df: DataFrame) -> DataFrame:
        # Slices are processed independently, so the step reached in earlier slices is unknown.
        # Match from every possible starting step and keep only the few rows used by a match.
        deduplicated = aggregate_by_id(
            hot_df.withColumn("_later", F.when(step > 0, F.col(time))),
            [key, "_step", "_later"],
            F.min(F.struct(time, "opening")).alias("_first"),
        ).select(
            key,
            "_step",
            "_first.*",
            time_bucket(f"_first.{time}", SLICE_DURATION).alias("_slice"),
        )
        is_matched = F.lit(False)
        for n in range(n_steps):
            times = [F.col(f"_from_{start}_at_{n}") for start in range(n + 1)]
            is_matched |= (step == n) & F.col(time).isin(*times)
        slice_window = Window.partitionBy("_slice", key)
        sequences = _add_step_times(
            deduplicated, slice_window, time, range(n_steps), n_steps
        )
        return sequences.filter(is_matched).select(*steps.columns)

    key_window = Window.partitionBy("_hash", key)
    candidates = (
        HotKeys.of(df, key)
        .apart(steps, prune_candidates)
        .withColumn("_hash", F.xxhash64(key))
        .withColumn(
            "_row", F.row_number().over(key_window.orderBy(step, time, "opening"))
        )
        .filter((step > 0) | (F.col("_row") == 1))
    )
    step_times = (F.col(f"_from_0_at_{n}").alias(f"at_{n}") for n in range(n_steps))
    sequences = _add_step_times(candidates, key_window, time, [0], n_steps)
    return sequences.filter(step == 0).select(key, "opening", *step_times)


def _add_step_times(
    df: DataFrame,
    window: WindowSpec,
    time: str,
    start_steps: Sequence[int],
    n_steps: int,
) -> DataFrame:
    """Add ``_from_<start>_at_<n>``, the time a sequence from step ``start`` reaches step n."""
    for offset in range(n_steps):
        step_times = {}
        for start in start_steps:
            if (n := start + offset) < n_steps:
                is_match = F.col("_step") == n
                if offset:
                    is_match &= F.col(time) >= F.col(f"_from_{start}_at_{n - 1}")
                step_times[f"_from_{start}_at_{n}"] = F.min(
                    F.when(is_match, F.col(time))
                ).over(window)
        df = df.withColumns(step_times)
    return df


def build_validity_periods(
    df: DataFrame, key: str, time: str, version: str, value: str
) -> DataFrame:
    """Merge each key's consecutive rows with the same non-null ``value`` into validity periods.

    Returns a 1-based ``period_no``, the value, ``valid_from`` and ``valid_to``, which is the start
    of the next period or null. Rows with the same timestamp are deduplicated by keeping the highest
    ``version``. Null timestamps sort first.
    """
    df = df.select(key, F.col(time).alias("valid_from"), version, value)

    def build_periods(records: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy("_hash", *partition_cols).orderBy(
            "valid_from", version
        )
        time_struct = F.struct("valid_from")
        return (
            records.withColumn("_hash", F.xxhash64(*partition_cols))
            .withColumn(
                "_outdone", time_struct.eqNullSafe(F.lead(time_struct).over(window))
            )
            .filter(~F.col("_outdone"))
            .withColumn(
                "_unchanged", F.col(value).eqNullSafe(F.lag(value).over(window))
            )
            .filter(~F.col("_unchanged"))
            .select(
                *partition_cols,
                F.row_number().over(window).cast("long").alias("period_no"),
                value,
                "valid_from",
                F.lead("valid_from").over(window).alias("valid_to"),
            )
        )

    def build_hot_periods(hot_df: DataFrame) -> DataFrame:
        latest = aggregate_by_id(
            hot_df, [key, "valid_from"], F.max(F.struct(version, value)).alias("_last")
        ).select(key, "valid_from", "_last.*")
        sliced = latest.withColumn(
            "_slice", F.coalesce(time_bucket("valid_from", SLICE_DURATION), F.lit(-1))
        )
        return _merge_slice_periods(build_periods(sliced, key, "_slice"), key, value)

    return HotKeys.of(df, key).apart(
        df, build_hot_periods, lambda non_hot_df: build_periods(non_hot_df, key)
    )


def _merge_slice_periods(slice_periods: DataFrame, key: str, value: str) -> DataFrame:
    """Merge per-slice periods across slice boundaries and renumber them for each key."""
    period_no = F.col("period_no")
    continuation_flag = F.col("_carried")
    window = Window.partitionBy(key).orderBy("_slice")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy(F.desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A slice's first period is a continuation only if the previous slice ended with the same value.
    is_continuation = F.col(f"_first.{value}").eqNullSafe(F.lag("_last").over(window))
    new_period_start = F.when(
        continuation_flag == 1, F.col("_first.valid_to")
    ).otherwise(F.col("_first.valid_from"))
    slice_summaries = (
        slice_periods.groupBy("_slice", key)
        .agg(
            F.count("*").alias("_pieces"),
            F.min_by(F.struct(value, "valid_from", "valid_to"), period_no).alias(
                "_first"
            ),
            F.max_by(value, period_no).alias("_last"),
        )
        .withColumn("_carried", is_continuation.cast("int"))
        .withColumns(
            {
                "_before": F.coalesce(
                    F.sum(F.col("_pieces") - continuation_flag).over(preceding),
                    F.lit(0),
                ),
                "_next": F.min(new_period_start).over(following),
            }
        )
    )
    return (
        slice_periods.join(slice_summaries, ["_slice", key])
        .filter(period_no > continuation_flag)
        .select(
            key,
            (F.col("_before") + period_no - continuation_flag).alias("period_no"),
            value,
            "valid_from",
            F.coalesce("valid_to", "_next").alias("valid_to"),
        )
    )
