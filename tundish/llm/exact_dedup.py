"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. An oversized
bucket is split on the next bit, and the directory doubles when a local depth exceeds the global
depth. Duplicates share a hash and cannot be split, so a bucket skewed by duplicates gets overflow
pages instead. Each page is processed by one task, which resolves hash collisions by chaining and
byte comparison. A second pass deduplicates the few distinct texts across overflow pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.llm.batches import map_texts, sizes_to_offsets
from tundish.llm.corpus import documents
from tundish.llm.words import hashes_of
from tundish.sources.scratch import materialized, create_scratch_dir

BUCKET_BYTES = 64 << 20

# Cap the directory at 2**20 slots to bound the data collected and broadcast. A bucket that is
# still oversized at this depth uses overflow pages.
MAX_DEPTH = 20

_PAGE_SCHEMA = (
    "bucket int, overflows boolean, key long, doc_id long, entry_id long, text string"
)


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored as a ``directory`` table and a ``pages`` table partitioned by bucket."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> HashIndex:
        """Build the index in a new ``folder``, which defaults to a scratch directory.

        Texts are compared byte for byte after ASCII lowercasing. Null and empty texts form one
        group; the package's other rules for malformed rows also apply.
        """
        spark = docs_df.sparkSession
        index = cls(spark, folder or create_scratch_dir(spark))
        hashed_df = _normalise_and_hash(documents(docs_df))
        row_bytes = F.octet_length("text") + 32
        key_sizes_df = hashed_df.groupBy("key").agg(
            F.max(row_bytes).alias("once"), F.sum(row_bytes).alias("all")
        )
        slots = _build_directory(materialized(key_sizes_df), bucket_bytes)
        spark.createDataFrame(slots).write.parquet(f"{index.folder}/directory")

        n_pages = slots["first_page"][-1].as_py() + slots["n_pages"][-1].as_py()
        page_id = F.col("first_page") + F.pmod(F.xxhash64("doc_id"), "n_pages")
        partitioned_df = index._addressed(hashed_df).repartitionById(
            n_pages, page_id.cast("int")
        )
        _assign_entry_ids(
            partitioned_df.withColumn("overflows", F.col("n_pages") > 1)
        ).write.parquet(
            f"{index.folder}/pages", partitionBy="bucket", compression="zstd"
        )
        return index

    def directory(self) -> DataFrame:
        """Return each ``slot`` with its ``bucket``, ``local_depth`` and page range."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def entries(self) -> DataFrame:
        """Return ``keep_id`` and ``group_size`` per ``entry_id`` (a distinct text in a page)."""
        pages_df = self._pages()
        entries_df = pages_df.filter(F.col("doc_id") == F.col("entry_id"))
        overflow_df = _assign_entry_ids(
            entries_df.filter("overflows").repartition("bucket")
        )
        keep_ids_df = overflow_df.select(
            F.col("doc_id").alias("entry_id"), F.col("entry_id").alias("keep")
        )
        groups_df = materialized(
            pages_df.groupBy("entry_id")
            .count()
            .join(keep_ids_df, "entry_id", "left")
            .select(
                "entry_id", F.coalesce("keep", "entry_id").alias("keep_id"), "count"
            )
        )
        group_sizes_df = groups_df.groupBy("keep_id").agg(
            F.sum("count").alias("group_size")
        )
        return groups_df.drop("count").join(group_sizes_df, "keep_id")

    def texts(self) -> DataFrame:
        """Return the normalised ``text``, ``bucket`` and ``key`` of each ``entry_id``."""
        entries_df = self._pages().filter(F.col("doc_id") == F.col("entry_id"))
        return entries_df.select("bucket", "key", "entry_id", "text")

    def groups(self) -> DataFrame:
        """Return each document's ``keep_id`` (the largest id with the same text) and group size."""
        members_df = (
            self._pages().select("doc_id", "entry_id").join(self.entries(), "entry_id")
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return members_df.select("doc_id", "keep_id", "group_size", is_kept, "entry_id")

    def lookup(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``keep_id`` for each document's text, or null if the text is not indexed."""
        join_keys = ["bucket", "key", "text"]
        indexed_df = (
            self.texts().groupBy(*join_keys).agg(F.max("entry_id").alias("keep_id"))
        )
        query_df = self._addressed(_normalise_and_hash(documents(docs_df)))
        return query_df.join(materialized(indexed_df), join_keys, "left").select(
            "doc_id", "keep_id"
        )

    def _pages(self) -> DataFrame:
        return self.spark.read.schema(_PAGE_SCHEMA).parquet(f"{self.folder}/pages")

    def _addressed(self, hashed_df: DataFrame) -> DataFrame:
        directory_df = self.directory()
        depth = directory_df.count().bit_length() - 1
        return hashed_df.withColumn("slot", _key_prefix(depth)).join(
            F.broadcast(directory_df), "slot"
        )


def _normalise_and_hash(docs_df: DataFrame) -> DataFrame:
    def normalise(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = pc.ascii_lower(batch["text"])
        keys = hashes_of(texts.cast(pa.large_binary())) >> 1
        yield {"doc_id": batch["doc_id"], "key": keys, "text": texts}

    return map_texts(docs_df, normalise, "doc_id long, key long, text string")


def _key_prefix(n_bits: int) -> Column:
    return F.shiftright("key", 63 - n_bits)


def _build_directory(key_sizes_df: DataFrame, bucket_bytes: int) -> pa.Table:
    """Split buckets until each fits or holds a single key, starting with a bucket per core."""
    depth = min(
        (key_sizes_df.sparkSession.sparkContext.defaultParallelism - 1).bit_length(),
        MAX_DEPTH,
    )
    local_depth = np.full(1 << depth, depth)
    histogram = np.zeros((3, 0))
    while True:
        if histogram.shape[1] < len(local_depth):
            histogram = _build_prefix_histogram(key_sizes_df, min(depth + 4, MAX_DEPTH))
        unused_bits = depth - local_depth
        bucket = np.arange(1 << depth) >> unused_bits << unused_bits
        slot_stats = histogram.reshape(3, 1 << depth, -1).sum(axis=2)
        n_keys, distinct_bytes, total_bytes = (
            np.bincount(bucket, stat)[bucket] for stat in slot_stats
        )
        needs_split = (
            (distinct_bytes > bucket_bytes) & (n_keys > 1) & (local_depth < MAX_DEPTH)
        )
        if not needs_split.any():
            break
        local_depth = local_depth + needs_split
        if local_depth.max() > depth:
            local_depth = np.repeat(local_depth, 2)
            depth = depth + 1

    slot = np.arange(1 << depth)
    n_pages = np.maximum(np.round(total_bytes / bucket_bytes), 1).astype(np.int64)
    return pa.table(
        {
            "slot": slot,
            "bucket": bucket.astype(np.int32),
            "local_depth": local_depth,
            "first_page": sizes_to_offsets(n_pages * (slot == bucket))[bucket],
            "n_pages": n_pages,
        }
    )


def _build_prefix_histogram(key_sizes_df: DataFrame, n_bits: int) -> np.ndarray:
    """Return the key count, distinct bytes and total bytes for each hash prefix of ``n_bits``."""
    totals_df = key_sizes_df.groupBy(_key_prefix(n_bits)).agg(
        F.count("*"), F.sum("once"), F.sum("all")
    )
    prefixes, *columns = (column.to_numpy() for column in totals_df.toArrow().columns)
    histogram = np.zeros((3, 1 << n_bits))
    histogram[:, prefixes] = columns
    return histogram


def _assign_entry_ids(partitioned_df: DataFrame) -> DataFrame:
    """Set each row's ``entry_id`` to the largest ``doc_id`` with the same text in its partition.

    Only the row with that id retains the text. Rows are streamed in key order, so only one
    collision chain is in memory at a time.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, chain = None, []
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            entry_ids = []
            texts = batch["text"].cast(pa.large_binary())
            for key, doc_id, text in zip(batch["key"].to_pylist(), doc_ids, texts):
                if key != current_key:
                    current_key, chain = key, []
                entry_id = next(
                    (seen_id for seen_text, seen_id in chain if seen_text == text),
                    doc_id,
                )
                if entry_id == doc_id:
                    chain.append((text, doc_id))
                entry_ids.append(entry_id)
            entry_id_array = pa.array(entry_ids, pa.int64())
            stored_texts = pc.if_else(
                pc.equal(entry_id_array, batch["doc_id"]), batch["text"], None
            )
            yield batch.set_column(4, "entry_id", entry_id_array).append_column(
                "text", stored_texts
            )

    sorted_df = partitioned_df.sortWithinPartitions("key", F.desc("doc_id"))
    return sorted_df.select("bucket", "overflows", "key", "doc_id", "text").mapInArrow(
        deduplicate_partition, _PAGE_SCHEMA
    )
