"""Shared streaming utilities for starting queries and deduplicating rows."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tundish.operators.grouping import get_latest_per_id
from tundish.session import applied
from tundish.sources.lake import Lake

# Values set on the session take precedence over these defaults.
STREAM_DEFAULTS = {
    # Use RocksDB because per-journey or per-visitor state outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


def start_query(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its ID.

    Spark never coalesces state partitions, and each one writes files in every batch, so
    ``state_partitions`` can be set independently of the session's shuffle partitions. It cannot be
    changed after the first run.
    """
    spark = stream_df.sparkSession
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in STREAM_DEFAULTS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", lake.path(f"checkpoints/{name}"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, applied(spark, settings):
        return writer.start()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. An aggregation combines
    them before the shuffle. A row is new if it has been seen at only one batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def latest_per_visitor(published: DataFrame) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each visitor."""
    return get_latest_per_id(published, "visitor_id", ["batch_id"])
