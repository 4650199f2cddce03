"""Propagate journey erasures to every stored table that contains visitor IDs.

A journey is erased if its latest version is a tombstone. A visitor is forgotten if any version of
an erased journey references them and no active journey does. Erased journeys and the behavioural
data of forgotten visitors are deleted. Rows that the business must retain, such as payments, only
have the ID set to null. Tombstones are retained so a late-arriving change cannot restore a journey.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tundish.functions.rates import any_of
from tundish.operators.concurrency import run_concurrently
from tundish.operators.grouping import union_all
from tundish.operators.skew import HotKeys
from tundish.plans.changes import CDC_METADATA_COLUMNS, newest
from tundish.sources.lake import Lake, Table
from tundish.sources.scratch import materialized

JOURNEY_TABLES = ("funnel_events", "funnel_changes")
BEHAVIOUR_TABLES = ("ab_tests", "site_hits", "identity_links")
TABLES = (*JOURNEY_TABLES, *BEHAVIOUR_TABLES, "payments", "referrals")
_ID_COLUMNS = ("visitor_id", "other_visitor_id", "referrer_id")


def purge(lake: Lake) -> DataFrame:
    """Purge erased data from ``TABLES``, including previous versions, and return per-table counts.

    The purge is idempotent. The visitors to forget can only be derived from the journeys, so their
    IDs are persisted until all tables are purged. This makes an interrupted purge safe to retry.
    """
    tables = [lake.table(name) for name in TABLES]
    pending_table = lake.table("visitors_to_forget")
    for table in (*tables, pending_table):
        table.publish()
    erased, forgotten = _find_ids_to_erase(
        *(lake.table(name).read() for name in JOURNEY_TABLES)
    )
    pending_dfs = [pending_table.read()] if pending_table.current() else []
    forgotten = pending_table.store(union_all([forgotten, *pending_dfs]).distinct())
    reports = run_concurrently(
        lake.spark, *(partial(_purge, table, erased, forgotten) for table in tables)
    )
    pending_table.replace_for_good(forgotten.limit(0))
    return union_all(reports)


def _find_ids_to_erase(
    raw_df: DataFrame, changes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    snapshot_df = raw_df.select(
        "event_id", "visitor_id", F.lit(False).alias("is_deleted")
    )
    versions_df = union_all(
        [snapshot_df, changes_df.select(*CDC_METADATA_COLUMNS, "visitor_id")]
    )
    latest_df = materialized(
        newest(versions_df).select("event_id", "visitor_id", "is_deleted")
    )
    erased = materialized(latest_df.filter("is_deleted").select("event_id"))
    affected_visitors_df = (
        versions_df.join(erased, "event_id", "semi")
        .select("visitor_id")
        .dropna()
        .distinct()
    )
    active_visitors_df = (
        latest_df.filter("NOT is_deleted").select("visitor_id").distinct()
    )
    return erased, affected_visitors_df.join(active_visitors_df, "visitor_id", "anti")


def _purge(table: Table, erased: DataFrame, forgotten: DataFrame) -> DataFrame:
    df = source_df = table.read()
    id_columns = [name for name in _ID_COLUMNS if name in source_df.columns]
    erasure_ids_by_column = dict.fromkeys(id_columns, forgotten)
    if table.name in JOURNEY_TABLES:
        erasure_ids_by_column["event_id"] = erased
    for name, ids_df in erasure_ids_by_column.items():
        flags_df = ids_df.toDF(name).withColumn(f"_{name}_listed", F.lit(True))
        df = HotKeys.of(source_df, name, table.current().n_rows).lookup(
            df, flags_df, "left"
        )
    is_flagged = {
        name: F.isnotnull(f"_{name}_listed") for name in erasure_ids_by_column
    }

    has_forgotten_visitor = any_of(is_flagged[name] for name in id_columns)
    should_delete = (
        has_forgotten_visitor if table.name in BEHAVIOUR_TABLES else F.lit(False)
    )
    if table.name in JOURNEY_TABLES:
        is_tombstone = (
            F.col("is_deleted") if "is_deleted" in source_df.columns else F.lit(False)
        )
        should_delete = is_flagged["event_id"] & ~is_tombstone
    observation = Observation()
    df = df.observe(
        observation,
        F.count("*").alias("rows_before"),
        F.count_if(should_delete).alias("rows_removed"),
        F.count_if(has_forgotten_visitor & ~should_delete).alias("rows_masked"),
    )
    masked_columns = {
        name: F.when(~is_flagged[name], F.col(name)) for name in id_columns
    }
    table.replace_for_good(
        df.filter(~should_delete).withColumns(masked_columns).select(*source_df.columns)
    )
    return table.read().agg(
        F.lit(table.name).alias("table_name"),
        *(
            F.lit(count).cast("long").alias(name)
            for name, count in observation.get.items()
        ),
        F.count("*").alias("rows_after"),
        F.count_distinct("visitor_id").alias("visitors_after"),
    )
