"""Full refresh pipeline: build the layers, exports and headline findings from two CSV inputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.operators.concurrency import run_concurrently
from tundish.operators.grouping import union_all
from tundish.plans import layers
from tundish.plans.layers import BRONZE, GOLD, SILVER, INGESTED_AT_COLUMN
from tundish.reports.findings import best_experiment, faster_channel
from tundish.reports.quality import order_violations
from tundish.sources.files import fingerprint
from tundish.sources.lake import Lake

log = logging.getLogger(__name__)

TABLES = (*BRONZE.values(), SILVER, *(report.table for report in GOLD))


def refresh(
    spark: SparkSession,
    journeys_path: str,
    assignments_path: str,
    out: str,
    stamp: str | None = None,
    separator: str = ",",
    stop_after: str | None = None,
) -> DataFrame | None:
    """Rebuild all tables and exports under ``out`` and return the result of :func:`build_run_report`.

    ``stamp`` is the run's ingestion timestamp and defaults to the current time. Each table is
    replaced only once its new version is complete, and is labelled with the run ID. Restarting with
    the same timestamp and unchanged input files therefore resumes where the run stopped.

    If ``stop_after`` names one of ``TABLES``, stop after that table and skip the exports and report.
    """
    if stop_after not in (None, *TABLES):
        raise ValueError(f"{stop_after!r} is not one of {', '.join(TABLES)}")
    target_tables = TABLES[: TABLES.index(stop_after) + 1] if stop_after else TABLES
    lake = Lake(spark, out)
    stamp = stamp or layers.current_ingestion_timestamp()
    log.info("refreshing %s with stamp %s", out, stamp)
    input_paths = dict(zip(BRONZE, (journeys_path, assignments_path)))
    run_id = f"{stamp} {separator} {fingerprint(spark, *input_paths.values())}"

    stages = [
        {
            BRONZE[table]: partial(
                layers.load_bronze, lake, table, path, stamp, separator
            )
            for table, path in input_paths.items()
        },
        {SILVER: partial(layers.build_silver, lake)},
        {report.table: partial(report.build, lake) for report in GOLD},
    ]
    for stage in stages:
        pending_tables = [
            name
            for name in stage
            if name in target_tables and not _is_built_by_run(lake, name, run_id)
        ]
        run_concurrently(
            spark, *(partial(stage[name], label=run_id) for name in pending_tables)
        )
    if stop_after:
        return None
    export_reports(lake)
    return build_run_report(lake)


def _is_built_by_run(lake: Lake, table: str, run_id: str) -> bool:
    current_version = lake.table(table).publish()
    if current_version and current_version.label == run_id:
        log.info("%s: already built by this run", table)
        return True
    return False


def export_reports(lake: Lake) -> dict[str, int]:
    """Export every stored gold table and return the number of rows in each file."""
    counts = run_concurrently(
        lake.spark, *(partial(report.export, lake) for report in GOLD)
    )
    return {report.table: count for report, count in zip(GOLD, counts)}


def build_run_report(lake: Lake) -> DataFrame:
    """Return one row per ``item``: table row counts, the order violation count and the six findings."""
    counts = F.create_map(
        *(
            F.lit(part)
            for name in TABLES
            for part in (name, lake.table(name).current().n_rows)
        ),
        F.lit("order_violations"),
        "order_violations",
    )
    audit_df = order_violations(lake.table(SILVER).read()).select(
        F.explode(counts.cast("map<string, double>")).alias("item", "value")
    )
    findings_df = layers.load_headline_findings(lake).withColumnRenamed("kpi", "item")
    return findings_df.unionByName(audit_df, allowMissingColumns=True)


def log_findings(lake: Lake) -> None:
    """Log the six findings, plus supporting metrics for the best experiment and faster channel."""
    findings, best_tests, channel_timings = run_concurrently(
        lake.spark,
        layers.load_headline_findings(lake).collect,
        best_experiment(layers.EXPERIMENTS.read(lake)).drop("lift_pp").collect,
        faster_channel(layers.TIMING.read(lake)).collect,
    )
    for kpi, subject, detail, value in findings:
        log.info(
            "%s: %s (%s)", kpi, f"{subject} on {detail}" if detail else subject, value
        )
    for test in best_tests:
        log.info("%s converts %s%% in control and %s%% in treatment", *test)
    for row in channel_timings:
        days = row.referral_days, row.paid_social_days
        log.info("paying takes %s days from referral and %s from paid_social", *days)


def audit_tables(lake: Lake, tables: Sequence[str] = TABLES) -> DataFrame:
    """Compute the row count and ingestion timestamp range of each stored table."""
    audits = []
    for name in tables:
        df = lake.table(name).read()
        stamp = (
            F.col(INGESTED_AT_COLUMN)
            if INGESTED_AT_COLUMN in df.columns
            else F.lit(None).cast("string")
        )
        audits.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("n_rows"),
                F.min(stamp).alias("min_stamp"),
                F.max(stamp).alias("max_stamp"),
            )
        )
    return union_all(audits)
