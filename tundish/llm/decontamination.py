"""Detect and remove benchmark contamination in training documents.

An FM-index is built for each corpus shard in the task that reads it, so the text is never shuffled.
Instead, the benchmark is sent to the executors in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.llm.batches import (
    map_texts,
    to_list_array,
    iter_chunk_slices,
    concat_ranges,
    flatten_list_array,
)
from tundish.llm.corpus import documents
from tundish.llm.fm_index import FmIndex
from tundish.llm.passages import (
    SPANS_TYPE,
    TRIMMED_SCHEMA,
    group_spans_by_text,
    remove_word_spans,
)
from tundish.llm.words import ALPHANUMERIC, TokenizedTexts
from tundish.operators.grouping import union_all
from tundish.sources.scratch import materialized

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20
SAMPLE_INTERVAL = 16
PORTION_PAIRS = 1 << 20

# Symbol 0 terminates a shard and symbol 1 a document, so matches cannot cross either boundary.
_BOUNDARY, _FIRST_WORD = 1, 2
_HITS_SCHEMA = f"doc_id long, n_words long, spans {SPANS_TYPE}, item_ids array<string>"


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    max_hit_pct: float = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with only A-Z lowercased. Each item
    yields n-grams of ``window`` words, or a single n-gram if it is shorter. The result has
    ``n_words``, ``n_hit``, the merged ``spans`` of matched words, the distinct ``item_ids`` as sorted
    strings, and ``contaminated``: at least one word and at least ``max_hit_pct`` percent matched.

    Null or empty text has no words in either input. Items with a null ID still match but are not
    listed, and an empty benchmark matches nothing. The package's other edge-case rules also apply.
    """
    docs_df = documents(docs_df)

    def search_block(items: pa.Table) -> DataFrame:
        return materialized(
            map_texts(
                docs_df,
                _BenchmarkPhrases(items, window).hits_in,
                _HITS_SCHEMA,
                shard_bytes,
            )
        )

    hits_df = union_all(
        map(search_block, _iter_benchmark_blocks(benchmark_df, block_bytes))
    )
    merged_hits_df = hits_df.groupBy("doc_id", "n_words").agg(
        _merge_span_column(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= max_hit_pct * F.col("n_words")
    )
    return merged_hits_df.withColumn("n_hit", n_hit).withColumn(
        "contaminated", is_contaminated
    )


def remove_contaminated_spans(docs_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Remove the spans reported by :func:`detect_contamination`, keeping the remaining text."""

    def remove_spans(batch: pa.RecordBatch) -> Iterator[dict]:
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        rows, starts, ends = flatten_list_array(batch["spans"])
        yield remove_word_spans(
            batch, words, words.bounds[rows] + starts, words.bounds[rows] + ends
        )

    spans_df = report_df.filter("n_hit > 0").select("doc_id", "spans")
    return map_texts(
        documents(docs_df).join(spans_df, "doc_id", "left"),
        remove_spans,
        TRIMMED_SCHEMA,
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Read items one partition at a time and yield one or more blocks of about ``block_bytes``."""
    schema = pa.schema({"item_id": pa.string(), "text": pa.binary()})
    items_df = benchmark_df.filter(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    )
    block, n_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        if block and n_bytes + len(text) > block_bytes:
            yield pa.Table.from_pylist(block, schema)
            block, n_bytes = [], 0
        block.append({"item_id": item_id, "text": bytes(text).lower()})
        n_bytes += len(text) + len(item_id or "") + 1
    yield pa.Table.from_pylist(block, schema)


class _BenchmarkPhrases:
    """The n-grams in a block of benchmark items, stored as ranges over dictionary-encoded words."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.item_ids = items["item_id"].combine_chunks()
        self.codes, self.vocabulary = words.coded()
        self.items = np.repeat(np.arange(len(items)), ngram_counts)
        self.starts = concat_ranges(words.bounds[:-1], ngram_counts)
        self.lengths = lengths[self.items]

    def hits_in(self, shard: pa.RecordBatch) -> Iterator[dict]:
        words = TokenizedTexts(pc.ascii_lower(shard["text"]), ALPHANUMERIC)
        codes, vocabulary = words.coded()
        encoded_text = np.insert(codes + _FIRST_WORD, words.bounds[1:], _BOUNDARY)
        index = FmIndex(
            encoded_text, len(vocabulary) + _FIRST_WORD + 1, SAMPLE_INTERVAL
        )

        # Map words missing from the shard to an out-of-vocabulary symbol that never matches.
        symbols = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        symbols = symbols[self.codes] + _FIRST_WORD
        lo, hi = index.search(symbols, self.starts, self.starts + self.lengths)

        # Identical n-grams share an index range, so deduplicate to locate each range only once.
        is_match = lo < hi
        (lo, hi, lengths), range_indices = np.unique(
            [lo[is_match], hi[is_match], self.lengths[is_match]],
            axis=1,
            return_inverse=True,
        )
        positions = index.locate(lo, hi)
        rows = (
            np.searchsorted(
                words.bounds + np.arange(len(shard) + 1), positions, "right"
            )
            - 1
        )
        starts, match_counts = positions - rows, hi - lo
        row_ngram_pairs = _distinct_pairs(
            rows, np.repeat(np.arange(len(match_counts)), match_counts)
        )
        ngram_item_pairs = _distinct_pairs(range_indices, self.items[is_match])
        yield {
            "doc_id": shard["doc_id"],
            "n_words": words.counts,
            "spans": group_spans_by_text(
                words, starts, starts + np.repeat(lengths, match_counts)
            ),
            "item_ids": self._named(row_ngram_pairs, ngram_item_pairs, len(shard)),
        }

    def _named(
        self, row_ngram_pairs: np.ndarray, ngram_item_pairs: np.ndarray, n_rows: int
    ) -> pa.ListArray:
        """Return each row's matched item IDs by joining (row, n-gram) and (n-gram, item) pairs.

        Text shared by many items causes join fan-out, matching each item to a row once per n-gram,
        so the pairs are joined and deduplicated in chunks.
        """
        has_id = self.item_ids.is_valid().to_numpy(zero_copy_only=False)
        (rows, ngrams), (item_ngrams, items) = (
            row_ngram_pairs,
            ngram_item_pairs[:, has_id[ngram_item_pairs[1]]],
        )
        lo, hi = np.searchsorted(item_ngrams, [ngrams, ngrams + 1])
        item_counts = hi - lo
        pair_chunks = [np.empty((2, 0), np.int64)]
        for chunk in iter_chunk_slices(item_counts, PORTION_PAIRS):
            matched_items = items[concat_ranges(lo[chunk], item_counts[chunk])]
            pair_chunks.append(
                _distinct_pairs(
                    np.repeat(rows[chunk], item_counts[chunk]), matched_items
                )
            )
        rows, items = _distinct_pairs(*np.hstack(pair_chunks))
        return to_list_array(self.item_ids.take(items), rows, n_rows)


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sorted distinct pairs from two integer arrays whose values fit in 32 bits."""
    return np.stack(np.divmod(np.unique(left << 32 | right), 1 << 32))


def _merge_span_column(spans: Column) -> Column:
    """Merge spans by sorting starts and ends separately. A start after the previous end marks a gap."""

    def merge_spans(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = (
        F.sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end")
    )
    return F.transform(F.array(F.struct(*bounds)), merge_spans)[0]
