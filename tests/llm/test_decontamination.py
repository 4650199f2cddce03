from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    ascii_lower,
    collect_sorted_by_id,
    create_corpus_df,
    random_words,
)
from tests.support import create_df
from tundish.llm.decontamination import detect_contamination, remove_contaminated_spans
from tundish.llm.fm_index import FmIndex

SYMBOLS = st.integers(1, 5)
PHRASES = st.lists(SYMBOLS, min_size=1, max_size=3)


def items(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def brute_force_contamination(
    text: str | None, benchmark: list[tuple], window: int
) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = tokenize(item)
        size = min(window, len(item))
        ngrams = [item[pos : pos + size] for pos in range(len(item) - size + 1) if item]
        for pos in range(len(words)):
            if words[pos : pos + size] in ngrams:
                hit_positions.update(range(pos, pos + size))
                matched_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
    )


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=150), PHRASES, st.integers(1, 9))
def test_fm_index_locates_all_occurrences(text, phrase, sample_every):
    index = FmIndex(np.array(text * 2, int), 6, sample_every)
    actual = index.locate(
        *index.search(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    )
    starts = range(2 * len(text))
    assert sorted(actual) == [
        pos for pos in starts if (text * 2)[pos : pos + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 90}])
def test_matches_brute_force_regardless_of_shard_and_block_size(
    spark, sizes, monkeypatch
):
    if sizes:
        monkeypatch.setattr("tundish.llm.decontamination.PORTION_PAIRS", 3)
    rng = random.Random(7)

    def random_text(word_limit: int) -> str:
        return "".join(
            rng.choices(["a ", "B, ", "c-", "É ", "é\n"], k=rng.randrange(word_limit))
        )

    texts = [random_text(60) for _ in range(80)] + [
        None,
        "",
        "?!",
        "x",
        "y z",
        "x y z",
        "solo " * 99,
    ]
    benchmark = [(item_id, "a b " + random_text(9)) for item_id in range(12)]
    benchmark += [(12, None), (13, "..."), (None, "x Y z")]
    benchmark += [(14, "solo"), (14, "solo"), (15, "Solo")]
    report = detect_contamination(
        create_corpus_df(spark, texts), items(spark, benchmark), window=5, **sizes
    )
    for row, text in zip(collect_sorted_by_id(report), texts, strict=True):
        hit_positions = [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ]
        actual = (
            row["n_words"],
            row["n_hit"],
            hit_positions,
            row["item_ids"],
            row["contaminated"],
        )
        assert actual == brute_force_contamination(text, benchmark, 5)


def test_flags_five_percent_overlap_and_removes_contaminated_spans(spark):
    rng = random.Random(8)
    item = random_words(rng, 20)
    filler = random_words(rng, 248)
    texts = [
        item[:13] + filler[:247],
        item[7:] + filler,
        item[:12],
        ["Q:", *item, "Yes."],
    ]
    docs = create_corpus_df(spark, map(" ".join, texts))
    report = detect_contamination(docs, items(spark, [(1, " ".join(item))]))
    actual = [
        (row["n_hit"], row["contaminated"]) for row in collect_sorted_by_id(report)
    ]
    assert actual == [(13, True), (13, False), (0, False), (20, True)]
    assert (
        collect_sorted_by_id(remove_contaminated_spans(docs, report))[3]["text"]
        == "Q: Yes."
    )


def test_ngram_repeated_in_corpus_and_benchmark_avoids_pair_explosion(spark):
    benchmark = items(spark, [(item_id, "0 " * 50_000) for item_id in range(3)])
    [row] = collect_sorted_by_id(
        detect_contamination(create_corpus_df(spark, ["0, " * 400_000]), benchmark)
    )
    assert (row["n_hit"], row["item_ids"]) == (400_000, ["0", "1", "2"])


def test_empty_benchmark_reports_no_contamination(spark):
    [row] = collect_sorted_by_id(
        detect_contamination(create_corpus_df(spark, ["two words"]), items(spark, []))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )
