"""Replay stored tables as incoming batches, to run ingestion and streaming jobs on historical data.

Every row is delivered exactly once and unchanged.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Collection
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.functions.clock import timestamp_ntz_literal
from tundish.functions.hashing import hash_to_uniform
from tundish.operators.concurrency import run_concurrently
from tundish.session import applied
from tundish.sources.csv_files import write_csv
from tundish.sources.files import FileSystemClient
from tundish.sources.inputs import input_path, read_input, stream_input
from tundish.sources.lake import Lake

DELIVERIES = 3
DELIVERY_BYTES = 128 << 30

# With a single writer, a task must buffer all its rows to sort them by output partition. Concurrent
# writers skip that sort, falling back to it for the remaining rows once this many files are open.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def write_inputs_as_csv(
    lake: Lake, data_dir: str, *tables: str, without: Collection[str] = ()
) -> list[str]:
    """Export input tables as CSV to simulate upstream deliveries, and return their paths."""
    paths = [lake.path(f"deliveries/{table}") for table in tables]
    input_dfs = (
        read_input(lake.spark, data_dir, table).drop(*without) for table in tables
    )
    run_concurrently(
        lake.spark, *(partial(write_csv, *args) for args in zip(input_dfs, paths))
    )
    return paths


def split_by_arrival(
    df: DataFrame, arrival: Column, count: int = DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into ``count`` roughly equal batches, ordered by a non-null arrival timestamp."""
    boundaries = _compute_batch_boundaries(df, arrival, count)
    boundary_conditions = [
        F.lit(True),
        *(arrival > boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(boundary_conditions)
    ]


def _compute_batch_boundaries(
    df: DataFrame, arrival: Column, count: int
) -> list[Column]:
    """Return the inclusive upper timestamp bound of every batch except the last."""
    quantiles = [i / count for i in range(1, count)]
    (boundaries,) = df.agg(
        F.percentile_approx(arrival, quantiles, accuracy=50 * count)
    ).first()
    return [
        timestamp_ntz_literal(boundary)
        for boundary in boundaries or [None] * len(quantiles)
    ]


def _batch_index(arrival: Column, boundaries: list[Column], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted boundaries before ``arrival``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    right_index = _batch_index(arrival, boundaries[mid + 1 :], offset + mid + 1)
    left_index = _batch_index(arrival, boundaries[:mid], offset)
    return F.when(arrival > boundaries[mid], right_index).otherwise(left_index)


class Replay:
    """Stages an input table as batches and moves them into an inbox directory one at a time.

    Rows are batched in order of the ``arrival`` column, or by hash if none is given. The number of
    batches scales with the table size, which keeps the micro-batch size bounded.
    """

    def __init__(
        self, lake: Lake, data_dir: str, table: str, arrival: str | None = None
    ) -> None:
        self._files = lake.files
        self._inbox = lake.path(f"inbox/{table}")
        if self._files.glob(self._inbox):
            raise FileExistsError(f"{table} has already been replayed into {lake.root}")

        df = read_input(lake.spark, data_dir, table)
        self.size = FileSystemClient(lake.spark, data_dir).size(
            input_path(data_dir, table)
        )
        count = max(DELIVERIES, math.ceil(self.size / DELIVERY_BYTES))
        if arrival is None:
            batch_index = F.floor(hash_to_uniform(df.columns[0], 0, "delivery") * count)
        else:
            batch_index = _batch_index(
                F.col(arrival), _compute_batch_boundaries(df, F.col(arrival), count)
            )
        staging_dir = lake.path(f"waiting/{table}")
        with applied(lake.spark, _CONCURRENT_WRITER_SETTINGS):
            df.withColumn("delivery", batch_index).write.partitionBy(
                "delivery"
            ).parquet(staging_dir)
        partition_dirs = self._files.glob(f"{staging_dir}/delivery=*")
        if not partition_dirs:
            # An empty table writes no partitions, so deliver it as a single file with no rows.
            partition_dirs = [f"{staging_dir}/delivery=0"]
            df.write.parquet(partition_dirs[0])
        self._waiting = deque(
            sorted((int(path.rpartition("=")[2]), path) for path in partition_dirs)
        )
        self._files.make_folder(self._inbox)
        self.stream = stream_input(lake.spark, self._inbox, table)

    def deliver_next(self) -> bool:
        """Move the next staged batch into the inbox. Return False if none remain."""
        if not self._waiting:
            return False
        batch_index, partition_dir = self._waiting.popleft()
        self._files.move(partition_dir, f"{self._inbox}/delivery-{batch_index}")
        return True
