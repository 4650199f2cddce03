from __future__ import annotations

import random

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    ascii_lower,
    collect_sorted_by_id,
    create_corpus_df,
    query_corpus,
    random_words,
    brute_force_components,
    split_words,
)
from tests.support import as_tuples, create_df
from tundish.llm import jobs, simhash
from tundish.llm.pigeonhole import block_masks, choose_key_block_count


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_simhash_groups(texts: list[str | None]) -> list[tuple[int, int]]:
    fingerprints = list(map(fingerprint, texts))
    doc_ids = range(len(texts))
    components = brute_force_components(
        doc_ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return list(zip(fingerprints, components.values()))


def test_groups_chained_near_duplicates_exact_duplicates_and_short_texts(spark):
    rng = random.Random(5)
    words, texts = random_words(rng, 1_500), []
    for _ in range(40):
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["one two"] * 30 + ["ONE\ttwo ", "É a b c d", "é a b c d", "", None, " \n"]
    rng.shuffle(texts)
    rows = collect_sorted_by_id(simhash.near_duplicates(create_corpus_df(spark, texts)))
    assert [
        (row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    ] == brute_force_simhash_groups(texts)


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample):
    texts = query_corpus(sample, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    rows = collect_sorted_by_id(jobs.near_duplicates(spark, sample))
    actual = [(row["fingerprint"], row["component_id"]) for row in rows]
    assert actual == [
        (f"{bits:016x}", component_id)
        for bits, component_id in brute_force_simhash_groups(texts)
    ]


@pytest.mark.parametrize("tile_side", [16, 1_024])
def test_spanning_edges_connect_dense_cluster_without_emitting_all_pairs(
    spark, tile_side
):
    rng = random.Random(6)
    fingerprints = sorted(
        {sum(1 << bit for bit in rng.sample(range(0, 63, 3), 5)) for _ in range(400)}
    )
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = as_tuples(
        simhash.find_spanning_edges(fingerprints_df, 4, tile_side=tile_side)
    )
    undirected_edges = set(map(frozenset, edges))
    components = brute_force_components(
        fingerprints, lambda a, b: frozenset([a, b]) in undirected_edges
    )
    assert components == brute_force_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert len(edges) < 30 * len(fingerprints)


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(1, 3))
def test_at_least_one_mask_matches_within_hamming_distance_four(
    flipped_bits, key_blocks
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(mask & difference == 0 for mask in block_masks(4, key_blocks))


def test_key_width_grows_with_corpus_size_to_limit_collisions():
    corpus_sizes = [0, *(10**power for power in range(3, 13))]
    block_counts = [choose_key_block_count(size, 4) for size in corpus_sizes]
    assert (
        block_counts == sorted(block_counts) and block_counts[0] == 2 < block_counts[-1]
    )
    for size, key_blocks in zip(corpus_sizes, block_counts):
        bucket_sizes = [
            size / 2 ** (mask % 2**64).bit_count()
            for mask in block_masks(4, key_blocks)
        ]
        assert sum(bucket_sizes) / len(bucket_sizes) < 500


def test_components_are_independent_of_key_width(spark):
    rng = random.Random(5)
    originals = [random_words(rng, 400) for _ in range(6)]
    texts = [
        " ".join(words[offset:]) for words in originals for offset in range(0, 30, 5)
    ]
    actual = collect_sorted_by_id(
        simhash.near_duplicates(create_corpus_df(spark, texts), key_blocks=4)
    )
    assert actual == collect_sorted_by_id(
        simhash.near_duplicates(create_corpus_df(spark, texts))
    )
    assert len(originals) <= len({row["component_id"] for row in actual}) < len(texts)
