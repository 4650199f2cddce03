"""As-of join on the nearest timestamp in either direction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.clock import interval, time_bucket
from tundish.operators.grouping import aggregate_by_id, union_all
from tundish.operators.skew import HotKeys


def nearest_join(
    df: DataFrame,
    candidates: DataFrame,
    key: str,
    row_time: str,
    candidate_time: str,
    tolerance: timedelta,
    n_rows: int | None = None,
) -> DataFrame:
    """Join each row to the candidate with the same key and the nearest earlier or later timestamp.

    Rows with no candidate within ``tolerance`` get nulls. Ties are broken by the candidates' other
    columns, from left to right. Keys and timestamps must not be null.

    To avoid generating row-candidate pairs, both sides are unioned and sorted within partitions of
    key and ``tolerance``-wide time bucket, which spreads a hot key across tasks. Hot (key,
    timestamp) combinations are matched only once; their detection is skipped if ``n_rows`` is small.
    """
    bucketed_candidates = _bucket_candidates(candidates, key, candidate_time, tolerance)
    is_left_row = F.isnull("_offer")

    def fill_candidate(sort_order: Column) -> Column:
        window = Window.partitionBy("_slot", key).orderBy(sort_order, is_left_row)
        return F.last("_offer", True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def score_candidate(side: str) -> Column:
        distance = F.abs(F.col(side)[candidate_time] - F.col("_at"))
        scored = F.struct(distance.alias("distance"), F.col(side).alias("offer"))
        return F.when(distance <= interval(tolerance), scored)

    def match_nearest(left_df: DataFrame) -> DataFrame:
        bucket_cols = {
            "_at": F.col(row_time),
            "_slot": time_bucket(row_time, tolerance),
        }
        return (
            union_all([left_df.withColumns(bucket_cols), bucketed_candidates])
            .withColumns(
                {
                    "_before": fill_candidate(F.asc("_at")),
                    "_after": fill_candidate(F.desc("_at")),
                }
            )
            .filter(is_left_row)
            .withColumn(
                "_offer",
                F.least(score_candidate("_before"), score_candidate("_after"))["offer"],
            )
            .select(*left_df.columns, "_offer.*")
        )

    def match_hot_keys(hot_df: DataFrame) -> DataFrame:
        matched = match_nearest(
            hot_df.select("_moment", key, row_time).distinct()
        ).drop(key, row_time)
        return hot_df.join(hot_keys.broadcast(matched), "_moment")

    df = df.withColumn("_moment", F.concat_ws("@", F.col(row_time).cast("string"), key))
    hot_keys = HotKeys.of(df, "_moment", n_rows)
    return hot_keys.apart(df, match_hot_keys, match_nearest).drop("_moment")


def _bucket_candidates(
    candidates: DataFrame, key: str, time_col: str, tolerance: timedelta
) -> DataFrame:
    """Deduplicate candidates by key and timestamp, and assign them to time buckets.

    Each bucket's first and last candidates are replicated to the previous and next bucket.
    """
    payload_cols = [name for name in candidates.columns if name not in (key, time_col)]
    bucket_window = Window.partitionBy("_slot", key).orderBy("_at")
    target_buckets = F.array(
        F.col("_slot"),
        F.when(F.lag("_at").over(bucket_window).isNull(), F.col("_slot") - 1),
        F.when(F.lead("_at").over(bucket_window).isNull(), F.col("_slot") + 1),
    )
    best_candidate = F.min(F.struct(*payload_cols, time_col)).alias("_offer")
    return (
        aggregate_by_id(
            candidates.withColumn("_at", F.col(time_col)), [key, "_at"], best_candidate
        )
        .withColumn("_slot", time_bucket("_at", tolerance))
        .withColumn("_slot", target_buckets)
        .withColumn("_slot", F.explode("_slot"))
        .filter(F.isnotnull("_slot"))
    )
