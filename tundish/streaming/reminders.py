"""Reminders for visitors whose signup is not followed by a trial in time.

An arbitrarily late hit may still correct a reminder, so per-visitor state can never expire. It is
therefore stored in a table rather than the streaming state store. For each visitor and time bucket
(``slot``, one wait period long), the table holds only the first signup and the first and last
trial. That is enough, since a wait period spans just the end of one bucket and the start of the
next.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tundish.clickstream.hits import is_hit_type
from tundish.functions.clock import interval, timestamp_ntz_literal, time_bucket
from tundish.functions.rates import any_true
from tundish.operators.grouping import union_all
from tundish.sources.lake import Lake, MergedTable
from tundish.streaming.running import latest_per_visitor, start_query

REMINDER_DELAY = timedelta(days=7)
_DETAIL_COLUMNS = ("signup_at", "due_at", "recovered_at")


def get_notifications_table(lake: Lake) -> MergedTable:
    """Return the table of reminders raised, corrected or withdrawn by each batch."""
    return lake.merged_table("signup_reminders", latest_per_visitor)


def signup_activity(lake: Lake) -> MergedTable:
    """Return the table of first signup and first and last trial per visitor and time bucket."""
    return lake.merged_table("signup_activity", _aggregate_activity)


def get_active_reminders(lake: Lake, visitors: DataFrame | None = None) -> DataFrame:
    """Return reminders that have not been withdrawn, optionally filtered to ``visitors``."""
    notifications = get_notifications_table(lake).unfolded()
    if visitors is not None:
        notifications = notifications.join(visitors, "visitor_id", "semi")
    latest = latest_per_visitor(notifications)
    return latest.filter(F.col("action") != "withdrawn").select(
        "visitor_id", *_DETAIL_COLUMNS
    )


def start_signup_reminders(
    hits: DataFrame,
    lake: Lake,
    every: str | None = None,
    wait: timedelta = REMINDER_DELAY,
) -> StreamingQuery:
    """Start a query that raises a reminder when no trial follows a first signup within ``wait``.

    The current time is the maximum ``received_at`` seen so far. Each micro-batch evaluates the
    visitors with new activity and those whose wait period expired since the previous batch.
    """
    activity_table = signup_activity(lake)
    notifications_table = get_notifications_table(lake)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        max_received_at = F.max("received_at").cast("string").alias("latest")
        activity_table.merge(
            _aggregate_activity(_hits_to_activity(batch, wait)).observe(
                observation, max_received_at
            ),
            batch_id,
        )
        # Each notification batch is labelled with its received_at high-water mark.
        previous_time = (
            notifications_table.batches.label(batch_id - 1) if batch_id else None
        )
        current_time = max(
            filter(None, (previous_time, observation.get["latest"])), default=None
        )

        activity = activity_table.unfolded()
        active_reminders = None
        if previous_time:
            signup_bounds = (
                timestamp_ntz_literal(time) - interval(wait)
                for time in (previous_time, current_time)
            )
            newly_due = activity.filter(F.col("signup_at").between(*signup_bounds))
            affected_visitors = union_all(
                [activity_table.batches.read([batch_id]), newly_due]
            )
            activity = activity.join(affected_visitors, "visitor_id", "semi")
            active_reminders = get_active_reminders(lake, affected_visitors)
        changes = _diff_reminders(
            _evaluate_signups(activity, wait).filter(
                F.col("due_at") < timestamp_ntz_literal(current_time)
            ),
            active_reminders,
        )
        notifications_table.merge(
            changes.withColumn("batch_id", F.lit(batch_id)),
            batch_id,
            label=current_time,
        )

    return start_query(hits, lake, "signup_reminders", process_batch, every=every)


def _hits_to_activity(hits: DataFrame, wait: timedelta) -> DataFrame:
    """Map hits to signup and trial activity, keyed by visitor and time bucket.

    All other hits get null keys, so they aggregate into one row used only to track ``received_at``.
    """
    is_relevant = (
        is_hit_type("signup", "trial")
        & F.isnotnull("visitor_id")
        & F.isnotnull("hit_at")
    )
    return hits.select(
        F.when(is_relevant, F.col("visitor_id")).alias("visitor_id"),
        F.when(is_relevant, time_bucket("hit_at", wait)).alias("slot"),
        F.when(is_hit_type("signup"), F.col("hit_at")).alias("signup_at"),
        F.when(is_hit_type("trial"), F.col("hit_at")).alias("first_trial"),
        F.when(is_hit_type("trial"), F.col("hit_at")).alias("last_trial"),
        "received_at",
    )


def _aggregate_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy("visitor_id", "slot").agg(
        *(F.min(name).alias(name) for name in ("signup_at", "first_trial")),
        *(F.max(name).alias(name) for name in ("last_trial", "received_at")),
    )


def _evaluate_signups(activity: DataFrame, wait: timedelta) -> DataFrame:
    """Return each visitor's first signup, due time, on-time trial flag and first late trial."""
    signup_at = F.col("signup_at")
    due_at = F.col("due_at")
    first_trial = F.col("first_trial")
    last_trial = F.col("last_trial")
    return (
        activity.filter(F.isnotnull("visitor_id"))
        .withColumn(
            "signup_at", F.min(signup_at).over(Window.partitionBy("visitor_id"))
        )
        .withColumn("due_at", signup_at + interval(wait))
        .groupBy("visitor_id", "signup_at", "due_at")
        .agg(
            F.min(F.when(first_trial > due_at, first_trial)).alias("recovered_at"),
            any_true((last_trial >= signup_at) & (first_trial <= due_at)).alias(
                "in_time"
            ),
        )
    )


def _diff_reminders(
    evaluated_signups: DataFrame, active_reminders: DataFrame | None
) -> DataFrame:
    """Return the ``action`` for each evaluated visitor whose reminder differs from the active one."""
    details = F.struct(*_DETAIL_COLUMNS)
    if active_reminders is None:
        active_reminders = evaluated_signups.limit(0)
    has_active_reminder = F.isnotnull("told")
    action = (
        F.when(F.col("in_time"), F.when(has_active_reminder, "withdrawn"))
        .when(~has_active_reminder, "raised")
        .when(F.col("told") != details, "corrected")
    )
    return (
        evaluated_signups.join(
            active_reminders.select("visitor_id", details.alias("told")),
            "visitor_id",
            "left",
        )
        .select("visitor_id", *_DETAIL_COLUMNS, action.alias("action"))
        .filter(F.isnotnull("action"))
    )
