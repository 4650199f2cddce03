"""Shared helpers for passage operators: minimisers for matching and word spans for removal."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tundish.llm.batches import (
    group_start_mask,
    buffers_to_strings,
    map_texts,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from tundish.llm.words import TokenizedTexts

# Zero-based word ranges within a document; ``end`` is exclusive.
SPANS_TYPE = "array<struct<start: int, end: int>>"
TRIMMED_SCHEMA = (
    f"doc_id long, text string, n_words long, n_removed long, spans {SPANS_TYPE}"
)


def compute_minimiser_runs(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Group sliding windows of ``window`` words into consecutive runs that share a minimiser.

    A window's minimiser is its n-gram of ``anchor`` words with the smallest hash, taking the
    leftmost on ties. It depends only on the window's words, so identical windows have identical
    minimisers. Each run covers ``n_windows`` windows starting at word ``first``; its minimiser
    starts at word ``position`` and has the hash ``anchor``.
    """
    if not 1 <= anchor <= window:
        raise ValueError("an anchor must have at least one word and fit in the window")

    def compute_batch_runs(batch: pa.RecordBatch) -> Iterator[dict]:
        words = TokenizedTexts(batch["text"])
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
        )
        if not len(window_starts):
            return
        ngram_hashes = _sliding_reduce(
            words.hashes(), anchor, lambda left, right: mix64(left) + right
        )
        indexed_hashes = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_positions = _sliding_reduce(
            indexed_hashes, window - anchor + 1, np.minimum
        )[window_starts].astype(np.uint32)
        run_starts = np.flatnonzero(group_start_mask(min_positions))
        rows = words.rows(window_starts[run_starts])
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "first": window_starts[run_starts] - words.bounds[rows],
            "n_windows": np.diff(run_starts, append=len(window_starts)),
            "position": min_positions[run_starts] - words.bounds[rows],
            "anchor": ngram_hashes[min_positions[run_starts]].view(np.int64),
        }

    return map_texts(
        docs,
        compute_batch_runs,
        "doc_id long, first int, n_windows int, position int, anchor long",
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the last two halves may overlap."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = combine(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def group_spans_by_text(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Convert batch-level word spans to a ``SPANS_TYPE`` column, merging them within each text."""
    # Pad by one word between texts so that spans from adjacent texts are not merged.
    padding = words.rows(starts)
    starts, ends = merge_spans(starts + padding, ends + padding)
    bounds = words.bounds + np.arange(len(words.bounds))
    rows = np.searchsorted(bounds, starts, "right") - 1
    fields = [
        (positions - bounds[rows]).astype(np.int32) for positions in (starts, ends)
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), rows, len(words.counts)
    )


def remove_word_spans(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> dict:
    """Remove the word spans and their trailing whitespace, returning the ``TRIMMED_SCHEMA`` columns."""
    spans = group_spans_by_text(words, starts, ends)
    rows = spans.value_parent_indices().to_numpy()
    starts, ends = (
        positions.to_numpy() + words.bounds[rows]
        for positions in spans.values.flatten()
    )
    start_offsets = words.starts[starts]
    next_word_offsets = np.append(words.starts, len(words.data))[ends]
    sizes = np.minimum(next_word_offsets, words.offsets[rows + 1]) - start_offsets
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(start_offsets, sizes)] = False
    span_offsets = spans.offsets.to_numpy()
    texts = buffers_to_strings(
        words.data[keep_mask], words.offsets - sizes_to_offsets(sizes)[span_offsets]
    )
    return {
        "doc_id": batch["doc_id"],
        "text": texts.view(pa.large_string()),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
        "spans": spans,
    }
