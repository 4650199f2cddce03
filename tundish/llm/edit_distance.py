"""Exact Levenshtein threshold check, optimised for long texts with few differences."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chunks must be long enough to anchor an alignment; q-grams short enough to prune dissimilar pairs.
PIECE_CHARACTERS = 12
_QGRAM_LENGTH = 4

# Each chunk match copies the remaining text, so very long texts use larger chunks.
_MAX_PIECES = 16_384


def within_edits(
    df: DataFrame, left_col: str, right_col: str, max_edits: Column
) -> DataFrame:
    """Add ``is_within``: whether the edit distance between two texts is at most ``max_edits``.

    The full comparison is quadratic, so cheaper bounds are checked first. A pair is accepted if an
    upper bound is within the threshold, computed word by word or over the gaps between matching
    chunks. It is rejected if more than ``max_edits`` q-grams of one text are missing from the other.
    """
    a = F.col(left_col)
    b = F.col(right_col)
    gaps = F.col("_gaps")

    def sum_gaps(cost_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            gaps, F.lit(0).cast("long"), lambda acc, gap: acc + cost_fn(gap)
        )

    def replace_cost(gap: Column) -> Column:
        return F.greatest(gap["n_a"], gap["n_b"])

    def edit_cost(gap: Column) -> Column:
        return _edits(
            a.substr(gap["a"], gap["n_a"]), b.substr(gap["b"], gap["n_b"]), max_edits
        )

    is_dissimilar = (sum_gaps(replace_cost) > _QGRAM_LENGTH * max_edits) & (
        _count_missing_qgrams(a, b) > max_edits
    )
    is_within = (
        F.when(gaps.isNull() | (sum_gaps(replace_cost) <= max_edits), True)
        .when((F.size(gaps) > 1) & (sum_gaps(edit_cost) <= max_edits), True)
        .when(is_dissimilar, False)
        .otherwise(_edits(*_trim_common_affixes(a, b, gaps), max_edits) <= max_edits)
    )
    aligned_df = df.withColumn(
        "_gaps", F.when(_wordwise_upper_bound(a, b) > max_edits, _gaps(a, b))
    )
    return aligned_df.select(*df.columns, is_within.alias("is_within"))


def _trim_common_affixes(a: Column, b: Column, gaps: Column) -> tuple[Column, Column]:
    """Trim both texts to the span from first to last gap, reversing them if the last gap is wider.

    Neither trimming a common prefix and suffix nor reversing changes the distance. Putting the
    wider gap first helps because the comparison exits as soon as it exceeds the threshold.
    """
    first_gap = F.element_at(gaps, 1)
    last_gap = F.element_at(gaps, -1)
    should_reverse = (
        last_gap["n_a"] + last_gap["n_b"] > first_gap["n_a"] + first_gap["n_b"]
    )

    def trim(text: Column, side: str) -> Column:
        span = text.substr(
            first_gap[side], last_gap[side] + last_gap[f"n_{side}"] - first_gap[side]
        )
        return F.when(should_reverse, F.reverse(span)).otherwise(span)

    return trim(a, "a"), trim(b, "b")


def _wordwise_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance by replacing words that differ at the same position."""

    def replace_cost(word_a: Column, word_b: Column) -> Column:
        max_length = F.greatest(F.length(word_a), F.length(word_b))
        return F.when(word_a.eqNullSafe(word_b), 0).otherwise(max_length + 1)

    return F.aggregate(
        F.zip_with(F.split(a, " "), F.split(b, " "), replace_cost),
        F.lit(0),
        operator.add,
    )


def _edits(a: Column, b: Column, max_edits: Column) -> Column:
    """Return the Levenshtein distance, capped at ``max_edits + 1``."""
    return F.pmod(
        F.call_function("levenshtein", a, b, max_edits), max_edits.cast("long") + 2
    )


def _pieces(text: Column, chunk_size: Column) -> Column:
    pattern = F.concat(F.lit("(?s).{"), chunk_size.cast("string"), F.lit("}"))
    return F.regexp_extract_all(text, pattern, 0)


def _count_missing_qgrams(a: Column, b: Column) -> Column:
    """Count the non-overlapping q-grams of ``a`` absent from ``b``. Each needs a separate edit."""
    qgrams = _pieces(a, F.lit(_QGRAM_LENGTH))
    return F.size(F.filter(qgrams, lambda qgram: ~b.contains(qgram)))


def _gaps(a: Column, b: Column) -> Column:
    """Return the gaps between matching chunks, as start positions and lengths in both texts.

    Each chunk of ``a`` is searched for after the previous match. The search window grows with the
    unmatched length, which skips over insertions while avoiding spurious distant matches.
    """

    def make_state(*values: Column) -> Column:
        """Pack the positions after the last match, ``a``'s skip count, ``b``'s suffix and gaps."""
        return _named(("a", "b", "n_passed", "rest", "gaps"), values)

    def append_gap(acc: Column, n_a: Column, n_b: Column) -> Column:
        gap = _named(("a", "b", "n_a", "n_b"), (acc["a"], acc["b"], n_a, n_b))
        return F.when(n_a + n_b > 0, F.array_append(acc["gaps"], gap)).otherwise(
            acc["gaps"]
        )

    def align_chunk(acc: Column, chunk: Column) -> Column:
        length = F.length(chunk)
        n_skipped = acc["n_passed"]
        suffix_b = acc["rest"]
        search_window = F.left(suffix_b, 2 * n_skipped + 3 * length)
        offset = F.position(chunk, suffix_b) - 1

        def advance(n_a: Column, n_b: Column, gaps: Column) -> Column:
            return make_state(
                acc["a"] + n_a,
                acc["b"] + n_b,
                F.lit(0),
                F.substr(suffix_b, n_b + 1),
                gaps,
            )

        realigned = advance(
            n_skipped + length, offset + length, append_gap(acc, n_skipped, offset)
        )
        return (
            F.when(
                (n_skipped == 0) & suffix_b.startswith(chunk),
                advance(length, length, acc["gaps"]),
            )
            .when(search_window.contains(chunk), realigned)
            .otherwise(
                make_state(
                    acc["a"], acc["b"], n_skipped + length, suffix_b, acc["gaps"]
                )
            )
        )

    def finalise_gaps(acc: Column) -> Column:
        suffix_a = F.substr(a, acc["a"])
        suffix_b = acc["rest"]
        with_trailing_gap = append_gap(acc, F.length(suffix_a), F.length(suffix_b))
        return F.when(suffix_a == suffix_b, acc["gaps"]).otherwise(with_trailing_gap)

    chunk_size = F.greatest(
        F.lit(PIECE_CHARACTERS), F.ceil(F.octet_length(a) / _MAX_PIECES)
    )
    empty_gaps = F.array().cast("array<struct<a: int, b: int, n_a: int, n_b: int>>")
    return F.aggregate(
        _pieces(a, chunk_size),
        make_state(F.lit(1), F.lit(1), F.lit(0), b, empty_gaps),
        align_chunk,
        finalise_gaps,
    )


def _named(names: Iterable[str], values: Iterable[Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in zip(names, values)))
