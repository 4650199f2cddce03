"""Read corpus tables and normalise, deduplicate and filter documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.sources.inputs import input_path
from tundish.sources.scratch import materialize_and_count

# Maximum number of numeric keys to broadcast. Larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = 4_000_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(input_path(data_dir, table))


def materialise_filter_keys(keys_df: DataFrame) -> DataFrame:
    """Materialise a column of numeric filter keys, broadcasting small sets to avoid shuffling text."""
    materialised_df, n_keys = materialize_and_count(keys_df)
    if n_keys == 0:
        return materialised_df.limit(0)
    return (
        F.broadcast(materialised_df)
        if n_keys <= MAX_BROADCAST_KEYS
        else materialised_df
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, with all columns. Only IDs and duplicates are shuffled."""
    df = df.filter(F.col("doc_id").isNotNull())
    id_counts_df = df.groupBy(F.col("doc_id").alias("id")).count()
    duplicate_ids_df = materialise_filter_keys(
        id_counts_df.filter("count > 1").select("id")
    )
    struct_df = df.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.col("row").cast("string"))).alias(
        "row"
    )
    deduplicated_df = (
        struct_df.join(duplicate_ids_df, "id", "left_semi").groupBy("id").agg(max_row)
    )
    return _exclude_ids(df, duplicate_ids_df).union(deduplicated_df.select("row.*"))


def documents(df: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by ID."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_id(
        df.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    )


def without(df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate documents and drop those whose ID is in ``rejected_df``, keeping all columns."""
    return _exclude_ids(
        deduplicate_by_id(df),
        materialise_filter_keys(rejected_df.select(F.col("doc_id").alias("id"))),
    )


def _exclude_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    return df.join(ids_df, F.col("doc_id") == ids_df["id"], "left_anti")
