"""Streaming monitor for running experiments."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tundish.experiments.arms import (
    ARM_COUNT_COLUMNS,
    ARM_SIZE_COLUMNS,
    aggregate_arm_counts,
)
from tundish.experiments.proportions import Z_95, pooled_z
from tundish.sources.lake import Lake
from tundish.streaming.running import start_query

log = logging.getLogger(__name__)

LIVE_EXPERIMENTS = "live_experiments"


def compute_experiment_status(
    arm_counts_df: DataFrame, experiments: DataFrame, min_arm_size: int = 100
) -> DataFrame:
    """Compute each experiment's z statistic and ``status`` from arm counts, and add its owner."""
    z = F.col("z")
    status = (
        F.when(F.least(*ARM_SIZE_COLUMNS) < min_arm_size, "underpowered")
        .when(z > Z_95, "winning")
        .when(z < -Z_95, "harmful")
        .otherwise("undecided")
    )
    return (
        arm_counts_df.join(experiments, "test_name", "left")
        .select("test_name", "owner_team", *ARM_COUNT_COLUMNS, pooled_z().alias("z"))
        .withColumn("status", status)
    )


def start_experiment_monitor(
    assignments: DataFrame, experiments: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Publish experiment statuses after each batch and log a warning for each harmful treatment."""

    def process_batch(arm_counts_df: DataFrame, _: int) -> None:
        status_df = lake.table(LIVE_EXPERIMENTS).store(
            compute_experiment_status(arm_counts_df, experiments)
        )
        for row in status_df.filter(F.col("status") == "harmful").toLocalIterator():
            team = row.owner_team or "unknown"
            log.warning("team %s: %s does harm (z = %.2f)", team, row.test_name, row.z)

    # Tasks pre-aggregate and the state is one row per experiment, so one partition is enough.
    return start_query(
        aggregate_arm_counts(assignments),
        lake,
        LIVE_EXPERIMENTS,
        process_batch,
        mode="complete",
        every=every,
        state_partitions=1,
    )
