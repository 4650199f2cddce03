"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.functions.arrays import label_connected_components
from tundish.llm.batches import group_start_mask, map_groups, map_texts, concat_ranges
from tundish.llm.corpus import documents
from tundish.llm.pigeonhole import (
    bucket_key,
    choose_key_block_count,
    explode_block_masks,
)
from tundish.llm.words import TokenizedTexts
from tundish.operators.graphs import connected_components
from tundish.operators.skew import lookup
from tundish.sources.scratch import materialized, materialize_and_count

SHINGLE_SEED = 42
TILE_SIZE = 1_024


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_blocks: int | None = None,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest id in its cluster.

    Clusters are connected components of documents whose fingerprints differ in at most
    ``max_distance`` bits. No match is missed for any ``key_blocks``; by default it scales with the
    corpus to keep buckets small. Texts with no words, including nulls, get fingerprint 0 and are
    clustered normally; the package's other rules for edge-case rows also apply.
    """
    fingerprints = materialized(compute_fingerprints(docs, shingle_words))
    groups = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups, n_groups = materialize_and_count(groups)
    if key_blocks is None:
        key_blocks = choose_key_block_count(n_groups, max_distance)
    edges = materialized(
        find_spanning_edges(groups.select("fingerprint"), max_distance, key_blocks)
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    clustered = materialized(groups.join(components, "fingerprint"))
    min_ids = clustered.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    relabelled = lookup(clustered, min_ids, "component").select(
        "fingerprint", "linked_id"
    )
    labels = groups.join(relabelled, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
    )
    labelled_docs = lookup(fingerprints, materialized(labels), "fingerprint")
    return labelled_docs.select("doc_id", "fingerprint", "component_id")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's SimHash: the bits set in over half of its XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a shingle
    is counted, and a text with fewer than ``shingle_words`` words is a single shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        lengths = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
        rows = np.repeat(np.arange(len(batch)), n_shingles)
        starts = concat_ranges(words.bounds[:-1], n_shingles)
        shingles = words.phrases(starts, starts + lengths[rows])
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
        hashes = np.fromiter(hashes, "<u8", len(starts))
        yield {
            "doc_id": batch["doc_id"],
            "fingerprint": _majority_vote_bits(hashes, rows, n_shingles),
        }

    return map_texts(
        documents(docs), fingerprint_batch, "doc_id long, fingerprint long"
    )


def _majority_vote_bits(
    hashes: np.ndarray, rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the bitwise majority of each row's hashes, counting bits via per-byte histograms."""
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(rows * 256 + values, minlength=256 * len(sizes)).reshape(-1, 256)
        @ bit_table
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_majority = 2 * np.hstack(bit_counts) > sizes[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int = 2,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` that span the near-duplicate graph of distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    Fingerprints are bucketed by pigeonhole key. Buckets larger than ``tile_side`` are split into
    parts by hash, and each pair of parts forms a tile that any task can process. Pairs are verified
    locally, and the task emits only a spanning forest of the matches.
    """
    bucketed = fingerprints.withColumn(
        "mask", explode_block_masks(max_distance, key_blocks)
    ).select(
        "fingerprint", bucket_key(F.col("fingerprint"), F.col("mask")).alias("bucket")
    )
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_side).alias("n_parts")
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), n_parts)
    other_part = F.col("other")
    tiles = (
        bucketed.join(materialized(part_counts.filter("n_parts > 1")), "bucket", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .filter((part != other_part) | (n_parts == 1))
        .select(
            F.xxhash64(
                "bucket", F.least(part, other_part), F.greatest(part, other_part)
            ).alias("tile"),
            "fingerprint",
        )
    )

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[dict]:
        values = batch["fingerprint"].to_numpy()
        unsigned = values.view(np.uint64)
        is_tile_start = np.append(group_start_mask(batch["tile"].to_numpy()), True)
        roots = left = np.arange(len(values))
        for gap in count(1):
            left = left[~is_tile_start[left + gap]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count(unsigned[left] ^ unsigned[left + gap]) <= max_distance
            ]
            matches = matches[roots[matches] != roots[matches + gap]]
            if len(matches):
                roots = label_connected_components(
                    len(values), roots[matches], roots[matches + gap]
                )[roots]
        non_roots = np.flatnonzero(values[roots] != values)
        yield {"a": values[non_roots], "b": values[roots[non_roots]]}

    return map_groups(tiles, "tile", verify_pairs, "a long, b long")
