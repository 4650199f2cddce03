"""Register lake tables in the Spark catalog for SQL and BI tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.operators.grouping import union_all
from tundish.plans.layers import INGESTED_AT_COLUMN
from tundish.plans.refresh import TABLES
from tundish.sources.lake import Lake


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def register_tables(lake: Lake, database: str, tables: Sequence[str] = TABLES) -> None:
    """Register each table in ``database`` with its location and current schema.

    The tables are external, so recreating one does not affect its data files. Raises ``ValueError``
    if a name already belongs to a view or a managed table.
    """
    spark, catalog = lake.spark, lake.spark.catalog
    root = lake.files.qualified(lake.root)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{root}}",
        root=root,
    )
    for table in map(lake.table, tables):
        qualified_name = f"{_quote_identifier(database)}.{table.name}"
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} exists and is not an external table"
                )
            spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(
            qualified_name,
            lake.files.qualified(table.path),
            "parquet",
            table.read().schema,
        )


def describe_published(
    lake: Lake, database: str, tables: Sequence[str] = TABLES
) -> DataFrame:
    """Profile each catalog table's columns, with row counts read via the catalog and by path."""
    profiles = []
    for name in tables:
        catalog_df = lake.spark.table(f"{_quote_identifier(database)}.{name}")
        null_counts = [
            F.count_if(F.isnull(_quote_identifier(column)))
            for column in catalog_df.columns
        ]
        stamp = (
            F.min(INGESTED_AT_COLUMN)
            if INGESTED_AT_COLUMN in catalog_df.columns
            else F.lit(None).cast("string")
        )
        column_stats = F.arrays_zip(
            F.lit(catalog_df.columns).alias("column_name"),
            F.lit(list(range(1, len(null_counts) + 1))).alias("position"),
            F.lit([data_type for _, data_type in catalog_df.dtypes]).alias("data_type"),
            F.col("n_nulls"),
        )
        path_df = lake.spark.read.parquet(
            lake.table(name).path, recursiveFileLookup=True
        )
        totals_df = catalog_df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(path_df.count()).cast("long").alias("path_rows"),
            stamp.alias("stamp"),
            F.array(*null_counts).alias("n_nulls"),
        )
        profiles.append(
            totals_df.select(*totals_df.columns[:-1], F.inline(column_stats))
        )
    metadata_columns = ("table_name", "column_name", "position", "data_type")
    return union_all(profiles).select(
        *metadata_columns, "n_rows", "n_nulls", "path_rows", "stamp"
    )
