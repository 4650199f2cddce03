"""Streaming queries for journeys and their change data capture (CDC) feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tundish.funnel import FUNNEL
from tundish.plans.changes import JourneyTable
from tundish.plans.layers import (
    current_ingestion_timestamp,
    add_ingestion_timestamp,
    write_silver,
)
from tundish.reports.conversion import (
    OVERVIEW_KEYS,
    add_up,
    compute_step_totals,
    with_step_rates,
)
from tundish.sources.lake import Lake
from tundish.streaming.running import deduplicate_stream, start_query

BRONZE_BATCHES = "bronze_journey_batches"
SILVER_BATCHES = "silver_journey_batches"
LIVE_OVERVIEW = "live_funnel_overview"


def start_silver_ingest(
    raw: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append raw journeys to bronze with an ingestion timestamp, then typed rows to silver."""
    bronze = lake.batch_log(BRONZE_BATCHES)
    silver = lake.batch_log(SILVER_BATCHES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze.append(
            add_ingestion_timestamp(batch_df, current_ingestion_timestamp()), batch_id
        )
        # Build silver from the stored bronze batch so their timestamps still match after a retry.
        append_to_silver = partial(silver.append, batch_id=batch_id)
        write_silver(bronze.read([batch_id]), f"batch {batch_id}", append_to_silver)

    return start_query(raw, lake, "silver_ingest", process_batch, every=every)


def start_funnel_overview(
    raw: DataFrame,
    lake: Lake,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate journeys and publish funnel metrics per channel and partner after each batch.

    Duplicates can arrive arbitrarily late, so one state entry per journey is kept indefinitely.
    """
    totals_table = lake.merged_table(
        "live_funnel_totals", partial(add_up, by=OVERVIEW_KEYS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.merge(compute_step_totals(batch_df, OVERVIEW_KEYS), batch_id)
        # The totals have one row per channel and partner, so compaction is as cheap as a read.
        totals_table.compact_if_due()
        lake.table(LIVE_OVERVIEW).replace(with_step_rates(totals_table.read()))

    journeys_df = raw.select(
        "event_id", *OVERVIEW_KEYS, *(step.flag for step in FUNNEL.later_steps)
    )
    deduplicated_df = deduplicate_stream(journeys_df)
    return start_query(
        deduplicated_df,
        lake,
        LIVE_OVERVIEW,
        process_batch,
        "update",
        every,
        state_partitions,
    )


def start_journey_changes(
    changes: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of changes into the lake's journey table. Retries are idempotent."""
    table = JourneyTable(lake)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, f"micro-batch {batch_id}")

    return start_query(changes, lake, "journey_changes", process_batch, every=every)
