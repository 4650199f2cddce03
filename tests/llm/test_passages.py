"""Check substring and suffix deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest

from tests.llm.support import (
    collect_sorted_by_id,
    create_corpus_df,
    random_words,
    split_words,
)
from tests.support import create_df
from tundish.llm.count_min import CountMinSketch
from tundish.llm.passages import compute_minimiser_runs
from tundish.llm.substring_dedup import remove_repeated_windows
from tundish.llm.suffix_dedup import remove_repeated_passages


def assert_matches_brute_force(result_df, texts: list[str | None], window: int) -> None:
    first_seen: dict[tuple, int] = {}
    for doc_id, (row, text) in enumerate(
        zip(collect_sorted_by_id(result_df), texts, strict=True)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        span_positions = [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ]
        assert span_positions == sorted(removed_positions)
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert split_words(row["text"]) == [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_passages])
def test_removes_only_duplicate_passages_of_at_least_50_words(spark, remove):
    rng = random.Random(2)
    shared = random_words(rng, 120)
    passages = [
        shared,
        shared[:49],
        shared[5:55],
        shared[60:],
        shared[:30],
        shared + shared,
    ]
    texts = [
        " ".join(random_words(rng, 9) + passage + random_words(rng, 7))
        for passage in passages
    ]
    unshared = random_words(rng, 60)
    texts += [
        " ".join(unshared + unshared),
        "\t\n".join(shared),
        " ".join(shared).upper(),
        None,
        "",
    ]
    texts += ["a " * 400, "a " * 50, "a " * 49]
    assert_matches_brute_force(remove(create_corpus_df(spark, texts)), texts, 50)


@pytest.mark.parametrize(
    "remove",
    [
        partial(remove_repeated_windows, window=9),
        partial(remove_repeated_windows, window=9, counters_per_run=0.01, depth=3),
        partial(remove_repeated_passages, min_words=9, seed_words=3),
        partial(remove_repeated_passages, min_words=9, seed_words=2, slice_suffixes=7),
        partial(remove_repeated_passages, min_words=9, seed_words=9),
    ],
)
def test_removes_overlapping_repeats_with_small_vocabulary_and_skew(
    spark, like_a_cluster, remove
):
    rng = random.Random(3)
    hot_passage = random_words(rng, 14)

    def generate_filler() -> list[str]:
        return rng.choices(["a", "b", "ab"], [5, 4, 1], k=rng.randrange(30))

    texts = [
        " ".join(generate_filler() + hot_passage * (i % 3 == 1) + generate_filler())
        for i in range(150)
    ]
    assert_matches_brute_force(
        remove(create_corpus_df(spark, texts, partitions=5)), texts, 9
    )


def test_preserves_whitespace_between_retained_words(spark):
    texts = ["p q r", " one\ttwo\np  q r three \n", "x p q r "]
    actual = [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_windows(create_corpus_df(spark, texts), window=3)
        )
    ]
    assert actual == ["p q r", " one\ttwo\nthree \n", "x "]


def test_minimisers_are_sparse_and_cover_every_window(spark):
    text = " ".join(random_words(random.Random(4), 5_000))
    runs = compute_minimiser_runs(create_corpus_df(spark, [text]), 50, 16).collect()
    assert len(runs) < 5_000 / 12
    assert [run.first + i for run in runs for i in range(run.n_windows)] == list(
        range(4_951)
    )
    assert all(
        run.first + run.n_windows - 1 <= run.position <= run.first + 34 for run in runs
    )


def test_count_min_sketch_keeps_all_duplicate_keys_with_few_false_positives(spark):
    keys = [*range(2_000), *range(0, 100), *[7] * 300]
    keys_df = create_df(spark, "key bigint", zip(keys)).repartition(5)
    candidate_counts = Counter(
        row.key
        for row in CountMinSketch(16 * len(keys)).repeated(keys_df, "key").collect()
    )
    assert all(candidate_counts[key] == keys.count(key) for key in range(100))
    assert len(candidate_counts) < 130
