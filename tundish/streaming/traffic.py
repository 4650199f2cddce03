"""Streaming aggregations over hits: hourly step counts and each visitor's funnel stage."""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tundish.clickstream.hits import HIT_ORDER, is_hit_type, filter_valid_hits
from tundish.functions.clock import hour_start, interval, timestamp_ntz_literal
from tundish.functions.rates import is_true, sum_columns
from tundish.funnel import FUNNEL
from tundish.operators.concurrency import run_concurrently
from tundish.sources.lake import BatchLog, Lake, MergedTable
from tundish.streaming.running import latest_per_visitor, start_query

LATE_HITS_TABLE = "hits_set_aside"
_STEP_COUNTS = {
    "visits": "visit",
    "signups": "signup",
    "trials": "trial",
    "paid": "paid",
}


def hourly_steps(lake: Lake) -> MergedTable:
    """Return the table of hit and step counts per hour and channel."""
    return lake.merged_table(
        "hourly_steps",
        lambda df: df.groupBy("hour_start", "channel").agg(
            *sum_columns("n_hits", *_STEP_COUNTS)
        ),
    )


def start_hourly_steps(
    hits: DataFrame,
    lake: Lake,
    every: str | None = None,
    max_delay: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Count deduplicated hits by event hour, quarantining any that are late or lack a timestamp.

    A hit is late if it was received more than ``max_delay`` after its event time. Unlike a
    watermark, this is evaluated per hit, so clock skew on one device cannot make other hits late.
    """
    is_on_time = is_true(F.col("received_at") <= F.col("hit_at") + interval(max_delay))
    quarantine_only_columns = ("visitor_id", "partner_id", "device", "page_url")
    pruned_df = hits.withColumns(
        {name: F.when(~is_on_time, F.col(name)) for name in quarantine_only_columns}
    )
    step_counts = [
        F.count_if(is_hit_type(hit_type)).alias(name)
        for name, hit_type in _STEP_COUNTS.items()
    ]
    hour = hour_start("hit_at").alias("hour_start")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_hits_df = _record_new_hits(batch_df, batch_id, lake.batch_log("hits_seen"))
        grouped_hits = new_hits_df.filter(is_on_time).groupBy(hour, "channel")
        counts_df = grouped_hits.agg(F.count("*").alias("n_hits"), *step_counts)
        run_concurrently(
            lake.spark,
            partial(hourly_steps(lake).merge, counts_df, batch_id),
            partial(
                lake.batch_log(LATE_HITS_TABLE).append,
                new_hits_df.filter(~is_on_time),
                batch_id,
            ),
        )

    return start_query(pruned_df, lake, "hourly_steps", process_batch, every=every)


def _record_new_hits(
    batch_df: DataFrame, batch_id: int, seen_log: BatchLog
) -> DataFrame:
    """Deduplicate hits within and across batches, then store and return the new ones.

    Duplicates share the same ``received_at``, and each stored batch is labelled with that column's
    high-water mark. Only batches whose mark reaches this batch's time range are scanned: very few
    when files arrive in order, and as many as needed when they do not.
    """
    time_bounds = (
        F.coalesce(agg_fn("received_at").cast("string"), F.lit(""))
        for agg_fn in (F.min, F.max)
    )
    earliest, latest = batch_df.agg(*time_bounds).first()
    new_hits_df = batch_df.distinct()
    if overlapping_ids := list(
        takewhile(
            lambda prior_id: seen_log.label(prior_id) >= earliest, range(batch_id)[::-1]
        )
    ):
        seen_df = seen_log.read(overlapping_ids).filter(
            F.col("received_at") >= timestamp_ntz_literal(earliest or None)
        )
        new_hits_df = new_hits_df.join(seen_df, "hit_id", "anti")
    seen_log.append(
        new_hits_df,
        batch_id,
        label=max(latest, seen_log.label(batch_id - 1) if batch_id else ""),
    )
    return seen_log.read([batch_id])


def visitor_stages(lake: Lake) -> MergedTable:
    """Return the table of visitor stages, each with the ``batch_id`` that last updated it."""
    return lake.merged_table("visitor_stages", latest_per_visitor)


def start_visitor_stages(
    hits: DataFrame,
    lake: Lake,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the furthest funnel stage and latest channel for the visitors in each batch.

    State holds only min and max aggregates, so late and duplicate hits need no special handling.
    """
    first_step_times = [
        F.min(F.when(is_hit_type(step.name), F.col("hit_at"))) for step in FUNNEL.steps
    ]
    latest_hit = F.max(F.struct(*HIT_ORDER, "channel"))
    stages_df = (
        filter_valid_hits(hits, *FUNNEL.hit_types)
        .groupBy("visitor_id")
        .agg(
            FUNNEL.stage(F.max(FUNNEL.hit_depth())).alias("funnel_stage"),
            F.coalesce(*reversed(first_step_times)).alias("stage_since"),
            F.least(*first_step_times).alias("first_seen_at"),
            latest_hit["hit_at"].alias("last_seen_at"),
            latest_hit["channel"].alias("last_channel"),
        )
    )

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        visitor_stages(lake).merge(
            updates_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

    return start_query(
        stages_df,
        lake,
        "visitor_stages",
        process_batch,
        "update",
        every,
        state_partitions,
    )
