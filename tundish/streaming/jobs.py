"""Streaming jobs that replay historical data from a directory of input tables.

Each input is split into three or more chunks. The job starts once per chunk and stops after
processing all available data, like a scheduled job, so every run after the first resumes from the
checkpoint. Tables and checkpoints are written to ``out``, which defaults to a temporary directory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tundish.plans.changes import JourneyTable
from tundish.sources.inputs import read_input
from tundish.sources.lake import Lake, MergedTable
from tundish.sources.replay import Replay
from tundish.streaming import billing, journeys, monitor, reminders, traffic

QueryStarter = Callable[..., StreamingQuery]


def _run_replay(
    start_fn: QueryStarter,
    lake: Lake,
    *replays: Replay,
    kept: Sequence[MergedTable] = (),
) -> None:
    """Run the query once per input chunk, compacting the ``kept`` tables after each run if due."""
    while sum(replay.deliver_next() for replay in replays):
        start_fn(*(replay.stream for replay in replays), lake=lake).awaitTermination()
        for table in kept:
            table.compact_if_due()


def _run_stateful_replay(
    start_fn: QueryStarter, lake: Lake, replay: Replay, *kept: MergedTable
) -> None:
    """Run a replay with the number of state partitions scaled to the input size.

    Uses one partition per 128 KB up to the core count, or one per 128 MB if that gives more.
    """
    num_cores = lake.spark.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(replay.size // (128 << 10), num_cores), replay.size // (128 << 20)
    )
    _run_replay(
        partial(start_fn, state_partitions=num_partitions), lake, replay, kept=kept
    )


def _create_hits_replay(lake: Lake, data_dir: str) -> Replay:
    return Replay(lake, data_dir, "site_hits", arrival="received_at")


def stream_silver_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally ingest journey files into bronze and silver with exactly-once semantics."""
    lake = Lake(spark, out)
    _run_replay(
        journeys.start_silver_ingest, lake, Replay(lake, data_dir, "funnel_events")
    )
    return lake.batch_log(journeys.SILVER_BATCHES).read()


def stream_funnel_overview(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain funnel metrics per channel and partner, deduplicating redelivered journeys."""
    lake = Lake(spark, out)
    _run_stateful_replay(
        journeys.start_funnel_overview, lake, Replay(lake, data_dir, "funnel_events")
    )
    return lake.table(journeys.LIVE_OVERVIEW).read()


def stream_journey_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the CDC feed to the journey table, keeping deleted journeys as tombstones."""
    lake = Lake(spark, out)
    changes_replay = Replay(lake, data_dir, "funnel_changes", arrival="received_at")
    table = JourneyTable(lake)
    table.start(read_input(spark, data_dir, "funnel_events"))
    _run_replay(
        journeys.start_journey_changes, lake, changes_replay, kept=[table.versions]
    )
    return table.versions.read().select(
        "event_id", "change_id", "is_deleted", "visitor_id", "channel", "funnel_stage"
    )


def stream_experiment_monitor(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Monitor experiments as assignments arrive and log a warning for each harmful treatment."""
    lake = Lake(spark, out)
    experiments = read_input(spark, data_dir, "experiments")
    start_fn = partial(monitor.start_experiment_monitor, experiments=experiments)
    _run_replay(start_fn, lake, Replay(lake, data_dir, "ab_tests"))
    return lake.table(monitor.LIVE_EXPERIMENTS).read()


def stream_hourly_steps(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count hits and steps per hour and channel, quarantining hits over two hours late."""
    lake = Lake(spark, out)
    counts_table = traffic.hourly_steps(lake)
    _run_replay(
        traffic.start_hourly_steps,
        lake,
        _create_hits_replay(lake, data_dir),
        kept=[counts_table],
    )
    return counts_table.read()


def stream_visitor_stage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track each visitor's furthest funnel stage and latest channel."""
    lake = Lake(spark, out)
    stages_table = traffic.visitor_stages(lake)
    _run_stateful_replay(
        traffic.start_visitor_stages,
        lake,
        _create_hits_replay(lake, data_dir),
        stages_table,
    )
    return stages_table.read().drop("batch_id")


def stream_stalled_signup_alerts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Raise a reminder a week after a signup without a trial; late hits correct or withdraw it."""
    lake = Lake(spark, out)
    tables = [reminders.signup_activity(lake), reminders.get_notifications_table(lake)]
    _run_replay(
        reminders.start_signup_reminders,
        lake,
        _create_hits_replay(lake, data_dir),
        kept=tables,
    )
    return reminders.get_active_reminders(lake)


def stream_payment_matching(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Match checkouts to payments as both arrive, to identify unbilled checkouts."""
    lake = Lake(spark, out)
    payments_replay = Replay(lake, data_dir, "payments", arrival="paid_at")
    matches_table = billing.checkout_matches(lake)
    _run_replay(
        billing.start_payment_matching,
        lake,
        _create_hits_replay(lake, data_dir),
        payments_replay,
        kept=[matches_table],
    )
    return matches_table.read().drop("paid_at")
