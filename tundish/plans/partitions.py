"""Silver partitioned by partner, landing year and month to enable partition pruning."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.functions.clock import month_start
from tundish.journeys import enrich_journeys
from tundish.plans.layers import INGESTED_AT_COLUMN
from tundish.sources.files import FileSystemClient
from tundish.sources.inputs import get_schema_ddl

PARTITION_COLUMNS = ("partner_id", "year", "month")


def _add_partition_columns(silver_df: DataFrame) -> DataFrame:
    return silver_df.withColumns(
        {"year": F.year("landing_date"), "month": F.month("landing_date")}
    )


def _write(silver_df: DataFrame, path: str, overwrite_mode: str) -> None:
    # Rebalance so a small partition is written as one file and a large one is split across tasks.
    rebalanced_df = _add_partition_columns(silver_df).hint(
        "rebalance", *PARTITION_COLUMNS
    )
    writer = rebalanced_df.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode="overwrite", partitionBy=list(PARTITION_COLUMNS))


def write_partitioned(silver_df: DataFrame, path: str) -> None:
    """Overwrite the dataset. Journeys with a null partner or landing date go to default partitions."""
    _write(silver_df, path, "static")


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset with an explicit schema, so an ID like ``007`` is not inferred as a number."""
    bronze_df = spark.createDataFrame(
        [], f"{get_schema_ddl('funnel_events')}, {INGESTED_AT_COLUMN} string"
    )
    return spark.read.schema(
        _add_partition_columns(enrich_journeys(bronze_df, INGESTED_AT_COLUMN)).schema
    ).parquet(path)


def overwrite_month(silver_df: DataFrame, path: str, month: date) -> None:
    """Overwrite one landing month for all partners with the matching rows from ``silver_df``.

    The operation is idempotent and leaves the files of other months untouched.
    """
    spark = silver_df.sparkSession
    fs = FileSystemClient(spark, path)
    month_glob = f"{path}/partner_id=*/year={month.year}/month={month.month}/*.parquet"
    stale_files = set(fs.glob(month_glob))
    _write(
        silver_df.filter(month_start("landing_date") == month.replace(day=1)),
        path,
        "dynamic",
    )

    # Dynamic overwrite only replaces partitions that receive rows, so empty the month's other ones.
    empty_df = silver_df.drop(*PARTITION_COLUMNS).limit(0)
    for partition_dir in {
        posixpath.dirname(file) for file in stale_files & set(fs.glob(month_glob))
    }:
        empty_df.write.parquet(partition_dir, mode="overwrite")


def summarize_partitions(
    spark: SparkSession, path: str, *aggregations: Column
) -> DataFrame:
    """Return the row count and additional ``aggregations`` for each non-empty partition."""
    silver_df = read_partitioned(spark, path)
    return silver_df.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("n_rows"), *aggregations
    )
