"""Cross-document passage deduplication with a sparse suffix array.

Only suffixes that start at a minimiser are indexed; two copies of a long enough passage always have
one at the same offset. Suffixes are bucketed by their leading words, and buckets with only one
document are skipped. The remaining suffixes are sorted along with their surrounding words. The
longest common prefix (LCP) of adjacent suffixes gives how far a match extends to the right, and
sorting the reversed left contexts gives how far it extends to the left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tundish.llm.batches import (
    group_start_mask,
    map_groups,
    map_texts,
    flatten_list_array,
)
from tundish.llm.corpus import documents
from tundish.llm.passages import (
    TRIMMED_SCHEMA,
    merge_spans,
    compute_minimiser_runs,
    remove_word_spans,
)
from tundish.llm.words import TokenizedTexts
from tundish.operators.skew import HotKeys
from tundish.sources.scratch import materialized, materialize_and_count

SUFFIXES_PER_SLICE = 2_048
_SUFFIXES_PER_BATCH = 10_000

# ``context`` starts at word index ``first``, and the suffix starts ``lead`` words into it.
_SUFFIXES_SCHEMA = (
    "slice long, is_split boolean, doc_id long, first int, lead int, context binary"
)
_MATCHES_SCHEMA = "doc_id long, start int, end int, digest binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 16,
    slice_suffixes: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalisation. Repeats within a single
    document are kept. Minimisers are n-grams of ``seed_words`` words, and buckets larger than
    ``slice_suffixes`` are salted into slices sorted in parallel; neither setting affects the result.

    Returns each document's remaining ``text``, ``n_words``, ``n_removed`` and the removed
    ``spans``. Nothing is removed from null, empty or short texts; the package's other rules for
    edge-case rows also apply.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    docs = documents(docs)
    seeds = _find_shared_seeds(docs, min_words, seed_words, slice_suffixes)
    docs_with_seeds = docs.join(seeds, "doc_id", "left")
    suffixes = map_texts(
        docs_with_seeds,
        lambda batch: _extract_suffixes(batch, min_words),
        _SUFFIXES_SCHEMA,
    )
    matches = map_groups(
        suffixes,
        "slice",
        lambda batch: _find_duplicate_spans(batch, min_words),
        _MATCHES_SCHEMA,
    )

    # Deduplicate across slices: each slice contributes only its earliest document per digest.
    is_duplicate = F.col("digest").isNull()
    digest_window = Window.partitionBy("digest", F.when(is_duplicate, F.col("doc_id")))
    spans = (
        matches.withColumn("earliest", F.min("doc_id").over(digest_window))
        .filter(is_duplicate | (F.col("doc_id") > F.col("earliest")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )

    def remove_duplicates(batch: pa.RecordBatch) -> Iterator[dict]:
        words = TokenizedTexts(batch["text"])
        rows, starts, ends = flatten_list_array(batch["spans"])
        yield remove_word_spans(
            batch, words, words.bounds[rows] + starts, words.bounds[rows] + ends
        )

    return map_texts(
        docs.join(spans, "doc_id", "left"), remove_duplicates, TRIMMED_SCHEMA
    )


def _find_shared_seeds(
    docs: DataFrame, min_words: int, seed_words: int, slice_suffixes: int
) -> DataFrame:
    """Collect the minimisers each document shares with another, and assign each to a slice."""
    runs, n_runs = materialize_and_count(
        compute_minimiser_runs(docs, min_words, seed_words)
    )
    buckets = runs.groupBy("anchor").agg(
        F.ceil(F.count("*") / slice_suffixes).alias("n_slices"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    shared_buckets = materialized(buckets.filter("is_shared").drop("is_shared"))
    seed = F.struct(
        F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id", "first"), "n_slices")).alias(
            "slice"
        ),
        *("n_slices", "first", "n_windows", "position"),
    )
    seeds = HotKeys.of(runs, "anchor", n_runs).lookup(runs, shared_buckets)
    return materialized(
        seeds.groupBy("doc_id").agg(F.collect_list(seed).alias("seeds"))
    )


def _extract_suffixes(batch: pa.RecordBatch, min_words: int) -> Iterator[dict]:
    """Emit one row per seed, with context covering all windows that have it as their minimiser."""
    batch = batch.filter(batch["seeds"].is_valid())
    words = TokenizedTexts(batch["text"])
    rows, slices, n_slices, run_starts, n_windows, positions = flatten_list_array(
        batch["seeds"]
    )
    starts = words.bounds[rows] + run_starts
    contexts = words.phrases(starts, starts + n_windows + min_words - 1)
    for offset in range(0, len(rows), _SUFFIXES_PER_BATCH):
        chunk = slice(offset, offset + _SUFFIXES_PER_BATCH)
        yield {
            "slice": slices[chunk],
            "is_split": n_slices[chunk] > 1,
            "doc_id": batch["doc_id"].take(rows[chunk]),
            "first": run_starts[chunk],
            "lead": positions[chunk] - run_starts[chunk],
            "context": list(islice(contexts, _SUFFIXES_PER_BATCH)),
        }


class _SortedSuffixes:
    """A sparse suffix array over word sequences, with its LCP array."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ) -> None:
        depths = np.arange(lengths.max() + 1)
        positions = np.clip(starts[:, None] + step * depths, 0, len(codes) - 1)
        symbols = np.where(depths < lengths[:, None], codes[positions] + 1, 0).astype(
            ">u4"
        )
        self.order = np.argsort(symbols.view(f"S{4 * len(depths)}").ravel())
        sorted_symbols = symbols[self.order]
        is_mismatch = (sorted_symbols[1:] != sorted_symbols[:-1]) | (
            sorted_symbols[1:] == 0
        )
        self.common = np.concatenate([[0], is_mismatch.argmax(axis=1)])

    def classes(self, depth: int) -> np.ndarray:
        """Return an equivalence class id for each sequence, based on its first ``depth`` words."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < depth)
        return class_ids


def _find_duplicate_spans(batch: pa.RecordBatch, min_words: int) -> Iterator[dict]:
    """Yield spans that duplicate an earlier document, then candidates to check across slices.

    Only the candidates have a digest; it is null for confirmed duplicates.
    """
    words = TokenizedTexts(batch["context"])
    codes, _ = words.coded()
    doc_ids, context_starts, n_left = (
        batch[name].to_numpy() for name in ("doc_id", "first", "lead")
    )
    seeds = words.bounds[:-1] + n_left
    n_right = words.counts - n_left
    forward = _SortedSuffixes(codes, seeds, n_right, 1)
    backward = _SortedSuffixes(codes, seeds - 1, n_left, -1)

    duplicates, originals = [], []
    for n_before in range(n_left.max() + 1):
        n_after = min_words - n_before
        eligible = np.flatnonzero((n_left >= n_before) & (n_right >= n_after))
        keys = (
            forward.classes(n_after) * (len(n_left) + 1) + backward.classes(n_before)
        )[eligible]
        order = np.lexsort([doc_ids[eligible], keys])
        eligible = eligible[order]
        is_first = group_start_mask(keys[order])
        is_duplicate = (
            doc_ids[eligible] > doc_ids[eligible[is_first]][np.cumsum(is_first) - 1]
        )
        duplicates.append(seeds[eligible[is_duplicate]] - n_before)
        originals.append(seeds[eligible[~is_duplicate]] - n_before)

    def to_document_spans(
        starts: np.ndarray, ends: np.ndarray, digests: list | pa.Array
    ) -> dict:
        rows = words.rows(starts)
        shift = context_starts[rows] - words.bounds[rows]
        spans = {"start": starts + shift, "end": ends + shift}
        return {"doc_id": doc_ids[rows], **spans, "digest": digests}

    duplicates = np.concatenate(duplicates)
    originals = np.concatenate(originals)
    starts, ends = merge_spans(duplicates, duplicates + 1)
    yield to_document_spans(
        starts, ends + min_words - 1, pa.nulls(len(starts), pa.binary())
    )
    starts = originals[
        batch["is_split"].to_numpy(zero_copy_only=False)[words.rows(originals)]
    ]
    if len(starts):
        digests = map(xxhash.xxh3_128_digest, words.phrases(starts, starts + min_words))
        yield to_document_spans(starts, starts + min_words, list(digests))
