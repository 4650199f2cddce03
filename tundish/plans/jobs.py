"""Jobs that build the lake layers from a directory of input tables.

Each job writes its tables under ``out`` (a scratch directory by default) and returns results read
back from that location.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.funnel import EXPORT_DATE
from tundish.journeys import read_journeys
from tundish.operators.concurrency import run_concurrently
from tundish.operators.grouping import union_all
from tundish.plans import (
    change_record,
    changes,
    erasure,
    extracts,
    layers,
    partitions,
    publishing,
    star,
    uploads,
)
from tundish.plans.layers import (
    BRONZE,
    GOLD,
    SILVER,
    INGESTED_AT_COLUMN,
    GoldReport,
    add_ingestion_timestamp,
)
from tundish.plans.refresh import audit_tables, export_reports, log_findings, refresh
from tundish.sources.inputs import INPUT_COLUMNS, read_input
from tundish.sources.lake import Lake
from tundish.sources.replay import split_by_arrival, write_inputs_as_csv
from tundish.sources.scratch import materialized

# Ingestion timestamps of the nightly runs that follow the export.
FIRST_RUN_TIMESTAMP = "2026-01-01T00:00:00"
SECOND_RUN_TIMESTAMP = "2026-01-02T00:00:00"


def full_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None, stamp: str | None = None
) -> DataFrame:
    """Stage both inputs as CSV, rebuild all layers and exports, and return the run report."""
    lake = Lake(spark, out)
    return refresh(
        spark, *write_inputs_as_csv(lake, data_dir, *BRONZE), lake.root, stamp
    )


def refresh_restart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Simulate recovery: stop the second refresh partway through gold, resume it, and audit."""
    lake = Lake(spark, out)
    run_refresh = partial(
        refresh, spark, *write_inputs_as_csv(lake, data_dir, *BRONZE), lake.root
    )
    run_refresh(FIRST_RUN_TIMESTAMP)
    run_refresh(SECOND_RUN_TIMESTAMP, stop_after=layers.DROPOFF.table)
    run_refresh(SECOND_RUN_TIMESTAMP)
    return audit_tables(lake)


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh and publish without, then with, optional columns; describe the tables after each run.

    Tables are registered in ``database``, which defaults to ``funnel``, or to a unique name when
    writing to a scratch directory.
    """
    lake = Lake(spark, out)
    database = database or ("funnel" if out else f"funnel_{uuid.uuid4().hex}")
    snapshots = []
    runs = [
        (FIRST_RUN_TIMESTAMP, layers.OPTIONAL_COLUMNS["funnel_events"]),
        (SECOND_RUN_TIMESTAMP, ()),
    ]
    for run_no, (stamp, excluded_columns) in enumerate(runs, 1):
        refresh(
            spark,
            *write_inputs_as_csv(lake, data_dir, *BRONZE, without=excluded_columns),
            lake.root,
            stamp,
        )
        publishing.register_tables(lake, database)
        log_findings(lake)
        columns_df = publishing.describe_published(lake, database)
        snapshots.append(
            materialized(columns_df.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_all(snapshots)


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    stamp: str | None = FIRST_RUN_TIMESTAMP,
) -> DataFrame:
    """Stage both inputs as CSV and load them unchanged into bronze with one ingestion timestamp."""
    lake = Lake(spark, out)
    csv_paths = write_inputs_as_csv(lake, data_dir, *BRONZE)
    refresh(spark, *csv_paths, lake.root, stamp, stop_after=BRONZE["ab_tests"])
    bronze_df = union_all(
        lake.table(name).read().withColumn("source_table", F.lit(name))
        for name in BRONZE.values()
    )
    columns = INPUT_COLUMNS["funnel_events"] | INPUT_COLUMNS["ab_tests"]
    return bronze_df.select("source_table", *columns, INGESTED_AT_COLUMN)


def silver_journeys(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    stamp: str = FIRST_RUN_TIMESTAMP,
) -> DataFrame:
    """Load journeys into bronze, then build silver with typed columns, step durations and stages."""
    lake = Lake(spark, out)
    raw_df = read_input(spark, data_dir, "funnel_events")
    lake.table(BRONZE["funnel_events"]).replace(add_ingestion_timestamp(raw_df, stamp))
    layers.build_silver(lake)
    return lake.table(SILVER).read()


def _publish_report(
    report: GoldReport, source_df: DataFrame, out: str | None
) -> DataFrame:
    lake = Lake(source_df.sparkSession, out)
    report.build(lake, source_df)
    return report.read(lake).orderBy(*report.order())


def funnel_overview(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report volume and conversion rate per step by channel and partner, highest conversion first."""
    return _publish_report(
        layers.OVERVIEW, read_input(spark, data_dir, "funnel_events"), out
    )


def dropoff_analysis(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report visitor drop-off by step, channel and device, largest first."""
    return _publish_report(layers.DROPOFF, read_journeys(spark, data_dir), out)


def time_to_convert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report days to convert by channel, per step and overall, fastest first."""
    return _publish_report(layers.TIMING, read_journeys(spark, data_dir), out)


def experiment_results(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare control and treatment for each A/B test, highest lift first."""
    return _publish_report(
        layers.EXPERIMENTS, read_input(spark, data_dir, "ab_tests"), out
    )


def _build_silver_and_gold(spark: SparkSession, data_dir: str, out: str | None) -> Lake:
    lake = Lake(spark, out)
    raw_df = read_input(spark, data_dir, "funnel_events")
    layers.build_silver(lake, add_ingestion_timestamp(raw_df, FIRST_RUN_TIMESTAMP))
    sources = {
        SILVER: lake.table(SILVER).read(),
        BRONZE["ab_tests"]: read_input(spark, data_dir, "ab_tests"),
    }
    run_concurrently(
        spark, *(partial(report.build, lake, sources[report.source]) for report in GOLD)
    )
    return lake


def gold_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the four gold reports as sorted CSV files, and list the exported records."""
    lake = _build_silver_and_gold(spark, data_dir, out)
    export_reports(lake)
    return union_all(layers.read_exported_lines(lake, report) for report in GOLD)


def kpi_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the best channel, experiment, device and pair, largest drop-off and faster channel."""
    return layers.load_headline_findings(_build_silver_and_gold(spark, data_dir, out))


def _write_partitioned_silver(
    spark: SparkSession, data_dir: str, out: str | None
) -> str:
    path = Lake(spark, out).path("silver_by_partner")
    partitions.write_partitioned(
        add_ingestion_timestamp(read_journeys(spark, data_dir), FIRST_RUN_TIMESTAMP),
        path,
    )
    return path


def partitioned_silver(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write silver partitioned by partner, year and month, and summarize each partition."""
    return partitions.summarize_partitions(
        spark,
        _write_partitioned_silver(spark, data_dir, out),
        F.count_if("converted_paid").alias("n_paid"),
        F.min("landing_date").alias("first_landing"),
        F.max("landing_date").alias("last_landing"),
    )


def month_backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    month: date = EXPORT_DATE,
) -> DataFrame:
    """Write partitioned silver and backfill one month, by default the last month of the export."""
    path = _write_partitioned_silver(spark, data_dir, out)
    corrected_df = changes.apply_changes(*_read_export_and_changes(spark, data_dir))
    partitions.overwrite_month(
        add_ingestion_timestamp(corrected_df.drop("change_id"), SECOND_RUN_TIMESTAMP),
        path,
        month,
    )
    return partitions.summarize_partitions(
        spark,
        path,
        F.count_if("started_trial").alias("n_trials"),
        F.count_if("converted_paid").alias("n_paid"),
    )


def _read_partner_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "partner_uploads")


def upload_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load valid records from all partner files and quarantine the invalid ones."""
    lake = Lake(spark, out)
    uploads.load_with_quarantine(_read_partner_uploads(spark, data_dir), lake)
    output_dfs = (
        lake.table(name).read()
        for name in (uploads.LOADED_TABLE, uploads.QUARANTINE_TABLE)
    )
    return union_all(output_dfs).drop("raw_line")


def upload_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load or reject each partner file as a whole, and return the results with rejection reasons."""
    lake = Lake(spark, out)
    uploads.load_accepted_files(_read_partner_uploads(spark, data_dir), lake)
    return lake.table(uploads.VALIDATION_RESULTS_TABLE).read()


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each partner file and flag unknown columns."""
    return uploads.infer_column_types(_read_partner_uploads(spark, data_dir))


def upload_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each partner's uploaded journeys that are missing from the export or differ from it."""
    uploads_df = _read_partner_uploads(spark, data_dir)
    return uploads.reconcile_with_export(uploads_df, read_journeys(spark, data_dir))


def _read_export_and_changes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, table)
        for table in ("funnel_events", "funnel_changes")
    ]


def bronze_batch_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the change feed in batches, replay one batch, and report daily data quality."""
    raw_df, changes_df = _read_export_and_changes(spark, data_dir)
    change_log = change_record.ChangeLog(Lake(spark, out))
    first_batch_df, second_batch_df = split_by_arrival(
        changes_df, change_record.arrival_day(), count=2
    )
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        change_log.load(batch_df)
    return change_record.compute_batch_quality(change_log.read(), raw_df)


def _build_batches_with_replay(changes_df: DataFrame) -> list[tuple[str, DataFrame]]:
    batches = split_by_arrival(changes_df, F.col("received_at"))
    named_batches = [
        (f"delivery {index}", batch_df) for index, batch_df in enumerate(batches)
    ]
    return [*named_batches, named_batches[0]]


def journey_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the change feed into the journey table batch by batch, and replay the first batch."""
    raw_df, changes_df = _read_export_and_changes(spark, data_dir)
    table = changes.JourneyTable(Lake(spark, out))
    table.start(raw_df)
    for name, batch_df in _build_batches_with_replay(changes_df):
        table.merge(batch_df, name)
    return table.read()


def incremental_overview(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the stored channel and partner totals, and replay the first batch."""
    raw_df, changes_df = _read_export_and_changes(spark, data_dir)
    totals = changes.OverviewTotals(Lake(spark, out))
    totals.start(raw_df)
    for name, batch_df in _build_batches_with_replay(changes_df):
        totals.apply(batch_df, name)
    return totals.read()


def visitor_erasure(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the tables that contain visitor IDs, then purge erased journeys and their visitors."""
    lake = Lake(spark, out)
    inputs = {
        lake.table(name): read_input(spark, data_dir, name) for name in erasure.TABLES
    }
    run_concurrently(
        spark, *(partial(table.replace, df) for table, df in inputs.items())
    )
    return erasure.purge(lake)


def journey_stage_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the validity interval of each journey's stages, for point-in-time funnel queries."""
    history_df = changes.build_stage_history(*_read_export_and_changes(spark, data_dir))
    return Lake(spark, out).table("journey_stage_history").store(history_df)


def daily_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day funnel stage counts and transitions for each day since the export."""
    return changes.count_stages_by_day(
        changes.build_stage_history(*_read_export_and_changes(spark, data_dir))
    )


def star_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish facts and dimensions for BI tools, validate their keys, and list dimension members."""
    lake = Lake(spark, out)
    assignments_df, partners_df = (
        read_input(spark, data_dir, name) for name in ("ab_tests", "partners")
    )
    star.publish_star_schema(
        read_journeys(spark, data_dir), assignments_df, partners_df, lake
    )
    return star.validate_star_schema(lake)


def partner_extracts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write each known partner's journeys to its own partition, with pseudonymized visitor IDs.

    Pseudonymization requires a secret, passed as ``secret`` or set in ``spark.tundish.extract.secret``.
    """
    secret = secret or spark.conf.get("spark.tundish.extract.secret", None)
    path = Lake(spark, out).path("partner_extracts")
    partners_df = read_input(spark, data_dir, "partners")
    extracts.write_extracts(read_journeys(spark, data_dir), partners_df, path, secret)
    return extracts.read_extracts(spark, path)
