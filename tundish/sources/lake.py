"""Lake tables stored as plain Parquet directories with commit markers.

A directory is committed only once it contains a ``_COMMIT`` file, which is written after the data.
Partial writes are therefore invisible to readers, and a failed job can safely be rerun. Each table
supports a single writer at a time.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tundish.operators import Transform
from tundish.operators.grouping import union_all
from tundish.sources.files import FileSystemClient
from tundish.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

NO_BATCH = -1
_COMMIT_MARKER = "_COMMIT"
_PREVIOUS, _LEAVING = "_previous", "_leaving"

# Compact once there are this many pending batches and they total this fraction of the base's rows.
COMPACT_BATCHES = 16
COMPACT_SHARE = 0.25


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed directory. ``label`` is a provenance tag set by the writer."""

    version: int
    n_rows: int
    schema: dict
    label: str | int | None
    buckets: int | None = None


class Lake:
    """A collection of tables under a root directory, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = create_scratch_dir(spark) if root is None else str(root)
        self.files = FileSystemClient(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self, name)

    def batch_log(self, name: str) -> BatchLog:
        return BatchLog(self, name)

    def merged_table(self, name: str, merge_fn: Transform) -> MergedTable:
        return MergedTable(self, name, merge_fn)


class _TableStorage:
    """Base class for reading and writing a table's committed directories.

    With ``bucket_by``, files are bucketed and sorted by that column, so joins on it do not shuffle
    the stored rows. The input should be partitioned by the same column to avoid many small files.
    """

    def __init__(self, lake: Lake, name: str, bucket_by: str | None = None) -> None:
        self.name = name
        self.path = lake.path(name)
        self._lake = lake
        self._bucket_by = bucket_by

    def _commit(self, directory: str) -> Commit:
        return Commit(
            **json.loads(self._lake.files.read_text(f"{directory}/{_COMMIT_MARKER}"))
        )

    def _write(
        self, df: DataFrame, directory: str, version: int, label: str | int | None
    ) -> int:
        spark, n_buckets = self._lake.spark, None
        if self._bucket_by:
            n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer = df.write.bucketBy(n_buckets, self._bucket_by).sortBy(
                self._bucket_by
            )
            with _temp_table_name(spark) as name:
                writer.saveAsTable(
                    name, "parquet", "overwrite", path=self._qualified(directory)
                )
                n_rows = spark.table(name).count()
        else:
            observation = Observation()
            df.observe(observation, F.count("*").alias("rows")).write.parquet(
                directory, "overwrite"
            )
            n_rows = observation.get["rows"]
        commit = Commit(version, n_rows, df.schema.jsonValue(), label, n_buckets)
        self._lake.files.write_text(
            f"{directory}/{_COMMIT_MARKER}", json.dumps(asdict(commit))
        )
        log.info("%s: stored %d rows", self.name, n_rows)
        return n_rows

    def _read(self, commit: Commit, *directories: str) -> DataFrame:
        spark = self._lake.spark
        schema = StructType.fromJson(commit.schema).toNullable()
        if not (self._bucket_by and commit.buckets):
            return spark.read.schema(schema).parquet(*directories)
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self._bucket_by}) INTO {commit.buckets} BUCKETS LOCATION {{path}}",
                path=self._qualified(*directories),
            )
            return spark.table(name)

    def _qualified(self, directory: str) -> str:
        return self._lake.files.qualified(directory)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table; Spark bucketing requires the catalog."""
    name = f"tundish_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class Table(_TableStorage):
    """A table updated by full overwrite. Any Parquet reader can read its current rows at ``path``.

    Each new version is staged in the previous version's directory, then swapped with the current one
    once committed. A failed write therefore loses no data, and a table can be rebuilt from itself.
    """

    def current(self) -> Commit | None:
        """Return the latest commit, or None if there is none."""
        return self._newest()[0]

    def replace(self, df: DataFrame, label: str | int | None = None) -> int:
        """Write ``df`` as the next version and return the row count."""
        current = self.publish()
        n_rows = self._write(
            df, self._aside(), current.version + 1 if current else 0, label
        )
        self.publish()
        return n_rows

    def replace_for_good(self, df: DataFrame, label: str | int | None = None) -> None:
        """Overwrite both the current and previous versions with ``df``, so no old data remains."""
        self.replace(df, label)
        self.replace(self.read(), label)

    def publish(self) -> Commit | None:
        """Move the latest committed version to ``path``, completing any interrupted swap."""
        fs, (commit, latest_dir) = self._lake.files, self._newest()

        def move_if_exists(source: str, target: str) -> None:
            if fs.exists(source):
                fs.make_folder(posixpath.dirname(target))
                fs.move(source, target)

        if latest_dir != self.path:
            if fs.exists(self.path) and not fs.exists(f"{self.path}/{_COMMIT_MARKER}"):
                raise FileExistsError(
                    f"{self.path} is in the way, and is not a stored table"
                )
            move_if_exists(self.path, self._aside(_LEAVING))
            move_if_exists(latest_dir, self.path)
        move_if_exists(self._aside(_LEAVING), self._aside())
        return commit

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid only until the table is next replaced."""
        commit, latest_dir = self._newest()
        if commit is None:
            raise FileNotFoundError(f"{self.path} holds no complete table")
        return self._read(commit, latest_dir)

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.replace(df)
        return self.read()

    def _aside(self, subdir: str = _PREVIOUS) -> str:
        return self._lake.path(f"{subdir}/{self.name}")

    def _newest(self) -> tuple[Commit | None, str]:
        versions = [
            (self._commit(directory), directory)
            for directory in (self.path, self._aside())
            if self._lake.files.exists(f"{directory}/{_COMMIT_MARKER}")
        ]
        return max(
            versions, key=lambda entry: entry[0].version, default=(None, self.path)
        )


class BatchLog(_TableStorage):
    """An append-only table with one directory per batch ID."""

    def batch_ids(self) -> list[int]:
        markers = self._lake.files.glob(f"{self._folder('*')}/{_COMMIT_MARKER}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers
        )

    def last_batch(self) -> int:
        return max(self.batch_ids(), default=NO_BATCH)

    def label(self, batch_id: int) -> str | int | None:
        return self._commit(self._folder(batch_id)).label

    def n_rows(self, batch_id: int) -> int:
        return self._commit(self._folder(batch_id)).n_rows

    def append(
        self, df: DataFrame, batch_id: int | None = None, label: str | int | None = None
    ) -> int:
        """Append a batch and return its ID, which defaults to the next in sequence.

        An already committed batch ID is not rewritten, which makes streaming retries idempotent.
        """
        committed_ids = self.batch_ids()
        next_id = max(committed_ids, default=NO_BATCH) + 1
        batch_id = next_id if batch_id is None else batch_id
        if batch_id in committed_ids:
            # Force evaluation: a streaming query commits its state only if the batch is computed.
            df.write.save(format="noop", mode="append")
        elif batch_id < next_id:
            raise ValueError(f"{self.name}: batch {batch_id} arrives after a later one")
        else:
            self._write(df, self._folder(batch_id), batch_id, label)
        return batch_id

    def empty(self) -> None:
        """Truncate every batch for data erasure, preserving batch IDs and labels."""
        for batch_id in filter(self.n_rows, self.batch_ids()):
            empty_df = self._lake.spark.createDataFrame(
                [], self.read([batch_id]).schema
            )
            self._write(
                empty_df.limit(0),
                self._folder(batch_id),
                batch_id,
                self.label(batch_id),
            )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not selected_ids:
            raise FileNotFoundError(f"{self.path} holds no complete batch")
        directories = [self._folder(batch_id) for batch_id in selected_ids]
        return self._read(self._commit(directories[-1]), *directories)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch-{batch_id}"


class MergedTable:
    """A keyed merge-on-read table made up of a base table and a batch log.

    ``merge_fn`` reduces rows to one per key and must accept its own output. A merge only appends the
    batch, so its cost scales with the batch size, not the table size. Reads merge the base with the
    pending batches until compaction writes the result as the new base. For a large base,
    ``overlay(base, batches)`` can produce the same result by joining on the ``bucket_by`` column.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        merge_fn: Transform,
        overlay: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        bucket_by: str | None = None,
    ) -> None:
        self.base = Table(lake, f"{name}/base", bucket_by)
        self.batches = lake.batch_log(f"{name}/batches")
        self._fold = merge_fn
        self._overlay = overlay

    def start(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which must have one row per key."""
        self.base.replace(df, label=self.batches.last_batch())

    def merge(
        self, df: DataFrame, batch_id: int | None = None, label: str | None = None
    ) -> int:
        """Append a batch to be merged on read and return its ID. See :meth:`BatchLog.append`."""
        return self.batches.append(df, batch_id, label)

    def compact(self) -> None:
        """Merge all pending batches into the base, so reads are a plain scan again."""
        self.base.publish()
        self.start(self.read())

    def compact_if_due(self) -> None:
        """Compact if there are enough pending batches and rows to justify rewriting the base."""
        base_commit = self.base.current()
        pending_ids = self.pending()
        min_rows = COMPACT_SHARE * (base_commit.n_rows if base_commit else 0)
        if (
            len(pending_ids) >= COMPACT_BATCHES
            and sum(map(self.batches.n_rows, pending_ids)) >= min_rows
        ):
            self.compact()

    def purge(self) -> None:
        """Compact the table and physically delete all superseded rows from its files."""
        self.base.publish()
        self.base.replace_for_good(self.read(), label=self.batches.last_batch())
        self.batches.empty()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        pending_ids = self.pending()
        if not pending_ids:
            return self.base.read()
        if self._overlay and self.base.current():
            return self._overlay(self.base.read(), self.batches.read(pending_ids))
        return self._fold(self.unfolded())

    def unfolded(self, through: int | None = None) -> DataFrame:
        """Return unmerged rows up to batch ``through``, for callers that filter before merging."""
        pending_ids = [
            batch_id
            for batch_id in self.pending()
            if through is None or batch_id <= through
        ]
        dfs = [self.base.read()] if self.base.current() or not pending_ids else []
        if pending_ids:
            dfs.append(self.batches.read(pending_ids))
        return union_all(dfs)

    def pending(self) -> list[int]:
        """Return the IDs of batches not yet compacted into the base."""
        base_commit = self.base.current()
        last_compacted_id = base_commit.label if base_commit else NO_BATCH
        return [
            batch_id
            for batch_id in self.batches.batch_ids()
            if batch_id > last_compacted_id
        ]
