"""Streaming reconciliation of checkouts with billing payments.

Either side may arrive arbitrarily late, so a stream-stream join could never emit a checkout as
unbilled. It would also pair every checkout with every payment for a shared visitor ID. Instead, both
sides are persisted, and each micro-batch looks for closer matches only near its own events.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tundish.clickstream.hits import filter_valid_hits
from tundish.functions.clock import time_bucket
from tundish.operators.grouping import first_by, aggregate_by_id, union_all
from tundish.operators.nearest import nearest_join
from tundish.operators.skew import lookup
from tundish.sources.lake import Lake, MergedTable
from tundish.streaming.running import start_query

_CHECKOUT_COLUMNS = ("hit_id", "visitor_id", "hit_at")
_PAYMENT_COLUMNS = ("payment_id", "amount_cents", "visitor_id", "paid_at")


def checkout_matches(lake: Lake) -> MergedTable:
    """Return the table of checkouts with their nearest payment so far, or nulls if unbilled."""
    return lake.merged_table("checkout_matches", _select_nearest_matches)


def _select_nearest_matches(matches: DataFrame) -> DataFrame:
    sort_keys = [
        F.isnull("payment_id"),
        F.abs(F.col("paid_at") - F.col("hit_at")),
        "payment_id",
    ]
    best_match = first_by(
        sort_keys, [name for name in matches.columns if name != "hit_id"]
    )
    return aggregate_by_id(matches, ["hit_id"], best_match.alias("best")).select(
        "hit_id", "best.*"
    )


def _filter_to_nearby_buckets(
    stored_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Keep stored events whose visitor has a new event in the same or an adjacent time bucket."""
    join_key = F.concat_ws("@", F.col("slot").cast("string"), "visitor_id").alias(
        "place"
    )
    nearby_bucket = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    affected_keys = (
        new_events.withColumn("slot", nearby_bucket).select(join_key).distinct()
    )
    return lookup(stored_events.select("*", join_key), affected_keys, "place").drop(
        "place"
    )


def start_payment_matching(
    hits: DataFrame,
    payments: DataFrame,
    lake: Lake,
    every: str | None = None,
    tolerance: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Match each paid hit with its visitor's nearest positive payment within ``tolerance``.

    Ties are broken by the lowest ``payment_id``. One payment may match multiple hits.
    """
    checkouts = filter_valid_hits(hits, "paid").select(*_CHECKOUT_COLUMNS)
    charges = payments.filter(F.isnotnull("visitor_id") & (F.col("amount_cents") > 0))
    bucket = time_bucket(F.coalesce("hit_at", "paid_at"), tolerance)
    events = union_all([checkouts, charges.select(*_PAYMENT_COLUMNS)]).withColumn(
        "slot", bucket
    )
    event_log = lake.batch_log("checkouts_and_payments")
    staging_table = lake.table("near_last_batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_bucket, max_bucket = (
            batch_df.agg(F.min("slot") - 1, F.max("slot") + 1).fillna(0).first()
        )
        # Label each batch with the highest time bucket so far, so older batches can be skipped.
        high_water_mark = max(
            max_bucket, event_log.label(batch_id - 1) if batch_id else 0
        )
        event_log.append(batch_df.distinct(), batch_id, label=high_water_mark)
        prior_ids = takewhile(
            lambda i: max_bucket and event_log.label(i) >= min_bucket,
            range(batch_id)[::-1],
        )
        events_in_range = event_log.read([batch_id, *prior_ids]).filter(
            F.col("slot").between(min_bucket, max_bucket)
        )
        n_rows = staging_table.replace(
            _filter_to_nearby_buckets(events_in_range, event_log.read([batch_id]))
        )
        nearby_events = staging_table.read()
        matches = nearest_join(
            nearby_events.filter(F.isnotnull("hit_id")).select(*_CHECKOUT_COLUMNS),
            nearby_events.filter(F.isnotnull("payment_id")).select(*_PAYMENT_COLUMNS),
            key="visitor_id",
            row_time="hit_at",
            candidate_time="paid_at",
            tolerance=tolerance,
            n_rows=n_rows,
        )
        checkout_matches(lake).merge(matches, batch_id)

    return start_query(events, lake, "payment_matching", process_batch, every=every)
