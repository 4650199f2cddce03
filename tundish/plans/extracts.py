"""Per-partner journey extracts with pseudonymized visitor IDs."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.functions.hashing import hmac_sha256
from tundish.operators.concurrency import run_concurrently
from tundish.operators.grouping import deduplicate_by_key

log = logging.getLogger(__name__)

_SHARED_COLUMNS = {
    "channel": "string",
    "device": "string",
    "landing_date": "date",
    "funnel_stage": "string",
}


def visitor_token(secret: str) -> Column:
    """Return a partner-specific pseudonym, so visitors cannot be linked across partners.

    The partner ID is length-prefixed so distinct ID pairs never produce the same HMAC message.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    length_prefix = F.octet_length("partner_id").cast("string")
    return hmac_sha256(
        F.concat(length_prefix, F.lit(":"), "partner_id", "visitor_id"), secret
    )


def write_extracts(
    journeys_df: DataFrame, partners_df: DataFrame, path: str, secret: str
) -> int:
    """Overwrite the ``partner=<id>`` partitions; return the count of journeys with no known partner."""
    partner_ids_df = partners_df.select("partner_id")
    extracts_df = deduplicate_by_key(
        journeys_df.join(partner_ids_df, "partner_id", "semi"),
        "event_id",
        "partner_id",
        "visitor_id",
        *_SHARED_COLUMNS,
    ).select(
        "event_id",
        "partner_id",
        visitor_token(secret).alias("visitor_token"),
        *_SHARED_COLUMNS,
        F.col("partner_id").alias("partner"),
    )
    writer = extracts_df.hint("rebalance", "partner").write.partitionBy("partner")
    writer = writer.option("partitionOverwriteMode", "static")
    unmatched_df = (
        journeys_df.join(partner_ids_df, "partner_id", "anti")
        .select("event_id")
        .distinct()
    )
    _, n_unmatched = run_concurrently(
        journeys_df.sparkSession,
        lambda: writer.parquet(path, mode="overwrite"),
        unmatched_df.count,
    )
    log.info("%s: %d journeys have no listed partner", path, n_unmatched)
    return n_unmatched


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read all extracts, or a single partner's partition."""
    shared_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _SHARED_COLUMNS.items()
    )
    schema = f"event_id string, partner_id string, visitor_token string, {shared_ddl}"
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
