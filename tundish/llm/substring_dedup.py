"""Cross-document substring deduplication with a count-min sketch prefilter.

The first pass sketches the corpus. Counters are keyed by each window's minimiser, so a run of about
twenty windows costs one update and one lookup. Identical windows have the same minimiser, so any
window shared by two documents has an estimated count of at least 2. The second pass hashes only
those candidate windows and groups them by digest to find the earliest document containing each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundish.llm.batches import (
    group_start_mask,
    map_texts,
    concat_ranges,
    flatten_list_array,
)
from tundish.llm.corpus import documents
from tundish.llm.count_min import CountMinSketch
from tundish.llm.passages import (
    TRIMMED_SCHEMA,
    compute_minimiser_runs,
    remove_word_spans,
)
from tundish.llm.words import TokenizedTexts
from tundish.sources.scratch import materialized, materialize_and_count


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, counters_per_run: float = 16, depth: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalisation; windows are grouped by
    a 128-bit digest of their words. Duplicates are detected on the original input, and repeats
    within a single document are kept. The sketch has ``depth`` rows and its width scales with the
    corpus by ``counters_per_run``; both affect the cost of the second pass but never the result.

    Returns each document's remaining ``text``, ``n_words``, ``n_removed`` and the removed
    ``spans``. Nothing is removed from null, empty or short texts, which have no windows; the
    package's other rules for edge-case rows also apply.
    """
    docs = documents(docs)
    runs = compute_minimiser_runs(docs, window, anchor=(window + 2) // 3).drop(
        "position"
    )
    runs, n_runs = materialize_and_count(runs)
    sketch = CountMinSketch(max(int(n_runs * counters_per_run), 1), depth)
    candidates = sketch.repeated(runs, "anchor", n_runs).groupBy("doc_id")
    candidates = candidates.agg(
        F.collect_list(F.struct("first", "n_windows")).alias("suspects")
    )
    docs_with_candidates = docs.join(materialized(candidates), "doc_id", "left")

    def find_first_occurrences(batch: pa.RecordBatch) -> Iterator[dict]:
        """Yield the first occurrence of each distinct candidate window in the batch."""
        batch = batch.filter(batch["suspects"].is_valid())
        words = TokenizedTexts(batch["text"])
        high, low, doc_ids, windows = _hash_candidate_windows(batch, words, window)
        is_first = group_start_mask(high, low)
        yield {
            "high": high[is_first],
            "low": low[is_first],
            "doc_id": doc_ids[is_first],
            "start": windows[is_first] - words.bounds[words.rows(windows[is_first])],
        }

    def remove_duplicates(batch: pa.RecordBatch) -> Iterator[dict]:
        """Remove each candidate unless its document is the earliest to contain it at any position."""
        words = TokenizedTexts(batch["text"])
        *group_keys, windows = _hash_candidate_windows(batch, words, window)
        rows, starts = flatten_list_array(batch["originals"])
        is_original = np.zeros(len(words), bool)
        is_original[words.bounds[rows] + starts] = True
        group_ids = np.cumsum(group_start_mask(*group_keys))
        duplicate_starts = windows[
            np.bincount(group_ids, is_original[windows])[group_ids] == 0
        ]
        yield remove_word_spans(
            batch, words, duplicate_starts, duplicate_starts + window
        )

    originals = (
        map_texts(
            docs_with_candidates,
            find_first_occurrences,
            "high long, low long, doc_id long, start int",
        )
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start")
        )
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("originals"))
    )
    return map_texts(
        docs_with_candidates.join(originals, "doc_id", "left"),
        remove_duplicates,
        TRIMMED_SCHEMA,
    )


def _hash_candidate_windows(
    batch: pa.RecordBatch, words: TokenizedTexts, window: int
) -> list[np.ndarray]:
    """Return the candidates' high and low digest halves, document ids and start word indices.

    The arrays are sorted by digest, then by document id.
    """
    rows, run_starts, run_lengths = flatten_list_array(batch["suspects"])
    windows = concat_ranges(words.bounds[rows] + run_starts, run_lengths)
    digests = map(xxhash.xxh3_128_digest, words.phrases(windows, windows + window))
    high, low = (
        np.fromiter(digests, "V16", len(windows)).view(np.int64).reshape(-1, 2).T
    )
    doc_ids = np.repeat(batch["doc_id"].to_numpy()[rows], run_lengths)
    order = np.lexsort([doc_ids, low, high])
    return [column[order] for column in (high, low, doc_ids, windows)]
