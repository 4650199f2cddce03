"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Journey columns, in export order. Dates arrive as strings.
JOURNEY_COLUMNS = {
    "event_id": "string",
    "visitor_id": "string",
    "partner_id": "string",
    "channel": "string",
    "country": "string",
    "device": "string",
    "landing_date": "string",
    "visited": "boolean",
    "signed_up": "boolean",
    "signup_date": "string",
    "started_trial": "boolean",
    "trial_date": "string",
    "converted_paid": "boolean",
    "paid_date": "string",
}

INPUT_COLUMNS = {
    "funnel_events": {
        **JOURNEY_COLUMNS,
        "visit_to_signup": "boolean",
        "signup_to_trial": "boolean",
        "trial_to_paid": "boolean",
    },
    "ab_tests": {
        "visitor_id": "string",
        "test_name": "string",
        "variant": "string",
        "converted": "boolean",
    },
    "funnel_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **JOURNEY_COLUMNS,
    },
    "partner_uploads": {
        "upload_id": "bigint",
        "partner_id": "string",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "file_text": "string",
    },
    "site_hits": {
        "hit_id": "bigint",
        "visitor_id": "string",
        "hit_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "hit_type": "string",
        "partner_id": "string",
        "channel": "string",
        "device": "string",
        "page_url": "string",
    },
    "payments": {
        "payment_id": "bigint",
        "visitor_id": "string",
        "paid_at": "timestamp_ntz",
        "plan_name": "string",
        "amount_cents": "bigint",
    },
    "channel_spend": {
        "spend_id": "bigint",
        "spend_date": "date",
        "partner_id": "string",
        "channel": "string",
        "campaign": "string",
        "cost_cents": "bigint",
    },
    "referrals": {
        "referral_id": "bigint",
        "referrer_id": "string",
        "visitor_id": "string",
        "invited_at": "timestamp_ntz",
    },
    "identity_links": {
        "visitor_id": "string",
        "other_visitor_id": "string",
        "linked_at": "timestamp_ntz",
        "evidence": "string",
    },
    "regional_spend": {
        "spend_id": "bigint",
        "region_id": "bigint",
        "channel": "string",
        "spend_date": "date",
        "cost_cents": "bigint",
    },
    "regional_payers": {
        "payer_id": "bigint",
        "region_id": "bigint",
        "channel": "string",
        "paid_date": "date",
    },
    "partners": {
        "partner_id": "string",
        "partner_name": "string",
        "tier": "string",
        "commission_bps": "int",
    },
    "experiments": {
        "test_name": "string",
        "treatment_pct": "int",
        "owner_team": "string",
        "hypothesis": "string",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in INPUT_COLUMNS[table].items())


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(get_schema_ddl(table)).parquet(input_path(data_dir, table))


def stream_input(
    spark: SparkSession,
    inbox_dir: str,
    table: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an input table from Parquet files arriving in ``inbox_dir`` or its subdirectories.

    Set ``max_bytes_per_trigger`` to process a backlog in micro-batches of that size, oldest first.
    """
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "recursiveFileLookup", True
    )
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(inbox_dir)
