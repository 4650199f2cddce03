"""Medallion layers: raw data in bronze, typed and enriched data in silver, and reports in gold."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tundish.experiments.arms import lift_report
from tundish.journeys import enrich_journeys
from tundish.reports import conversion
from tundish.reports.findings import compute_headline_findings
from tundish.reports.quality import skips_step
from tundish.sources.csv_files import read_csv, write_sorted_csv
from tundish.sources.inputs import INPUT_COLUMNS, JOURNEY_COLUMNS
from tundish.sources.lake import Lake

log = logging.getLogger(__name__)

INGESTED_AT_COLUMN = "_ingested_at"
BRONZE = {"funnel_events": "bronze_funnel_events", "ab_tests": "bronze_ab_tests"}
SILVER = "silver_funnel"

# Neither silver nor gold uses these columns, so input files may omit them.
OPTIONAL_COLUMNS = {
    "funnel_events": INPUT_COLUMNS["funnel_events"].keys() - JOURNEY_COLUMNS.keys(),
    "ab_tests": {"visitor_id"},
}


def current_ingestion_timestamp() -> str:
    """Return the current UTC time in ISO 8601 format, with second precision and no offset."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")


def add_ingestion_timestamp(df: DataFrame, stamp: str) -> DataFrame:
    """Add the ingestion timestamp so data issues can be traced to the run that loaded the rows."""
    return df.withColumn(INGESTED_AT_COLUMN, F.lit(stamp))


def load_bronze(
    lake: Lake,
    table: str,
    path: str,
    stamp: str,
    separator: str = ",",
    label: str | None = None,
) -> int:
    """Overwrite a bronze table from its CSV input, preserving any extra columns."""
    raw_df = read_csv(
        lake.spark, path, INPUT_COLUMNS[table], separator, OPTIONAL_COLUMNS[table]
    )
    return lake.table(BRONZE[table]).replace(
        add_ingestion_timestamp(raw_df, stamp), label
    )


def write_silver(
    bronze: DataFrame, table_name: str, write_fn: Callable[[DataFrame], object]
) -> int:
    """Enrich bronze journeys, write them with ``write_fn``, and log row and order violation counts."""
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.count_if(skips_step()).alias("violations")
    write_fn(enrich_journeys(bronze, INGESTED_AT_COLUMN).observe(observation, *metrics))
    n_rows = observation.get["rows"]
    n_violations = observation.get["violations"]
    log.info(
        "%s: %d rows, %d trials without a signup", table_name, n_rows, n_violations
    )
    return n_rows


def build_silver(
    lake: Lake, bronze: DataFrame | None = None, label: str | None = None
) -> int:
    """Overwrite silver with enriched journeys from ``bronze``, by default the bronze table."""
    if bronze is None:
        bronze = lake.table(BRONZE["funnel_events"]).read()
    return write_silver(
        bronze, SILVER, partial(lake.table(SILVER).replace, label=label)
    )


@dataclass(frozen=True)
class GoldReport:
    """Definition of a gold table: its source, transformation and sort order."""

    name: str
    table: str
    source: str
    compute: Callable[[DataFrame], DataFrame]
    sort_by: str
    keys: tuple[str, ...]
    descending: bool = True

    def order(self) -> list[Column]:
        """Return the sort order, with nulls last and keys as tiebreakers for deterministic exports."""
        direction = F.desc_nulls_last if self.descending else F.asc_nulls_last
        return [direction(self.sort_by), *map(F.asc_nulls_last, self.keys)]

    def build(
        self, lake: Lake, source_df: DataFrame | None = None, label: str | None = None
    ) -> int:
        """Rebuild the gold table from ``source_df``, by default the report's source table."""
        if source_df is None:
            source_df = lake.table(self.source).read()
        return lake.table(self.table).replace(self.compute(source_df), label)

    def read(self, lake: Lake) -> DataFrame:
        return lake.table(self.table).read()

    def export_folder(self, lake: Lake) -> str:
        return lake.path(f"exports/{self.table}")

    def export(self, lake: Lake) -> int:
        """Overwrite the report's sorted CSV file, ``exports/<table>/<table>.csv``."""
        file_name = f"{self.table}.csv"
        return write_sorted_csv(
            self.read(lake), self.order(), self.export_folder(lake), file_name
        )


OVERVIEW = GoldReport(
    name="funnel_overview",
    table="gold_funnel_overview",
    source=SILVER,
    compute=conversion.overview,
    sort_by="pct_overall_conversion",
    keys=conversion.OVERVIEW_KEYS,
)
DROPOFF = GoldReport(
    name="dropoff_analysis",
    table="gold_dropoff_analysis",
    source=SILVER,
    compute=conversion.dropoff,
    sort_by="visitors_dropped",
    keys=("dropped_at", *conversion.SEGMENT_KEYS),
)
TIMING = GoldReport(
    name="time_to_convert",
    table="gold_time_to_convert",
    source=SILVER,
    compute=conversion.step_timing,
    sort_by="avg_days_full_journey",
    keys=("channel",),
    descending=False,
)
EXPERIMENTS = GoldReport(
    name="experiment_results",
    table="gold_ab_test_results",
    source=BRONZE["ab_tests"],
    compute=lift_report,
    sort_by="lift_pp",
    keys=("test_name",),
)
GOLD = (OVERVIEW, DROPOFF, TIMING, EXPERIMENTS)


def load_headline_findings(lake: Lake) -> DataFrame:
    """Compute the headline findings from the stored silver and gold tables."""
    return compute_headline_findings(
        lake.table(SILVER).read(), *(report.read(lake) for report in GOLD)
    )


def read_exported_lines(lake: Lake, report: GoldReport) -> DataFrame:
    """Return the position, keys and sort value of each record in a report's CSV export."""
    report_df = report.read(lake)
    exported_df = lake.spark.read.csv(
        report.export_folder(lake),
        report_df.schema,
        header=True,
        escape='"',
        multiLine=True,
    )
    max_keys = max(len(gold_report.keys) for gold_report in GOLD)
    padded_keys = [*map(F.col, report.keys), *[F.lit(None).cast("string")] * max_keys][
        :max_keys
    ]
    return exported_df.select(
        F.lit(report.name).alias("report"),
        # A single multiLine CSV file is read as one partition, so the IDs are consecutive from 0.
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        *(key.alias(f"key_{position}") for position, key in enumerate(padded_keys, 1)),
        F.col(report.sort_by).cast("double").alias("sort_value"),
    )
