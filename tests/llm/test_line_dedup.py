from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_sorted_by_id,
    create_corpus_df,
    edit_distance,
    random_words,
    brute_force_components,
)
from tests.support import create_df, get_physical_plan
from tundish.llm import line_dedup, neighbours
from tundish.llm.edit_distance import _edits, within_edits
from tundish.llm.line_dedup import (
    LineMatchConfig,
    get_distinct_lines,
    remove_repeated_lines,
)
from tundish.llm.neighbours import find_fingerprints_with_neighbours
from tundish.llm.pigeonhole import covering_masks


def normalised(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def fingerprint(line: str) -> int:
    hashes = {xxhash.xxh64_intdigest(word.encode(), 42) for word in line.split()}
    bit_columns = zip(*(f"{word_hash:064b}" for word_hash in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns), 2
    )


def brute_force_line_dedup(texts: list[str], config: LineMatchConfig) -> list[str]:
    lines = {normalised(line) for text in texts for line in text.split("\n")} - {""}
    fingerprints = {line: fingerprint(line) for line in lines}

    def is_near_duplicate(a: str, b: str) -> bool:
        diff_bits = fingerprints[a] ^ fingerprints[b]
        return (
            diff_bits.bit_count() <= config.max_bits
            and 1 - edit_distance(a, b) / max(len(a), len(b))
            >= config.min_similarity - 1e-12
        )

    components = brute_force_components(sorted(lines), is_near_duplicate)
    seen = set()
    kept_lines = []
    for text in texts:
        kept_lines.append([])
        for line in text.split("\n"):
            label = components.get(normalised(line), object())
            kept_lines[-1] += [line] * (label not in seen)
            seen.add(label)
    return list(map("\n".join, kept_lines))


def test_removes_exact_and_near_duplicates_but_keeps_reordered_line(spark):
    words = random_words(random.Random(10), 120)
    line = " ".join(words)
    variant = " ".join([*words[:60], "typo", *words[61:]])
    reversed_line = " ".join(reversed(words))
    texts = [
        f"Accept cookies!\n\n{line}\n---",
        f"{variant}\n\n---\naccept  COOKIES\n{reversed_line}",
    ]
    first, second = collect_sorted_by_id(
        remove_repeated_lines(create_corpus_df(spark, texts))
    )
    assert (first["text"], first["n_removed"]) == (texts[0], 0)
    assert (second["text"], second["n_lines"], second["n_removed"]) == (
        f"\n---\n{reversed_line}",
        5,
        2,
    )


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(11)
    lines = ["the same footer"] * 60 + [""] * 10
    words = [word[:3] for word in random_words(rng, 15)]
    for _ in range(4):
        # Every permutation has the same fingerprint but its own cluster of near-duplicates.
        rng.shuffle(words)
        for _ in range(25):
            variant = list(words)
            for _ in range(rng.randrange(3)):
                variant.insert(
                    rng.randrange(15), rng.choice([*words, *random_words(rng, 9)])
                )
            lines.append(" ".join(variant))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    config = LineMatchConfig(min_similarity=0.9, part_lines=8)
    actual = [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_lines(create_corpus_df(spark, texts), config)
        )
    ]
    assert actual == brute_force_line_dedup(texts, config)


def test_finds_near_duplicates_at_every_allowed_hamming_distance(spark):
    rng = random.Random(18)
    config = LineMatchConfig()
    texts = []
    for distance in [*range(config.max_bits + 1)] * 6:
        while True:
            words = random_words(rng, 30)
            pair = " ".join(words), " ".join(
                [*words[:-1], rng.choice([words[0], "typo"])]
            )
            pair = pair if distance else (pair[0], f"{pair[0]} {words[0]}")
            if (fingerprint(pair[0]) ^ fingerprint(pair[1])).bit_count() == distance:
                texts += pair
                break
    actual = collect_sorted_by_id(remove_repeated_lines(create_corpus_df(spark, texts)))
    assert [row["n_removed"] for row in actual] == [0, 1] * (len(texts) // 2)
    assert [row["text"] for row in actual] == brute_force_line_dedup(texts, config)


def test_at_least_one_mask_excludes_differing_bits_for_any_section_count():
    rng = random.Random(19)
    for distance in (0, 3, 8):
        bit_positions = [rng.sample(range(64), distance) for _ in range(20_000)]
        bit_positions += combinations(range(24, 40), distance)
        diff_bits = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
        )
        for n_sections in range(1, distance + 2):
            masks = np.array(covering_masks(distance, n_sections), np.int64).view(
                np.uint64
            )
            assert (diff_bits[:, None] & masks == 0).any(axis=1).all()


def test_masks_for_largest_corpora_are_selective():
    assert min((mask % 2**64).bit_count() for mask in covering_masks(8, 1)) >= 15


def test_large_group_with_dissimilar_leader_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []

    def spy_within_edits(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return within_edits(pairs_df, *args)

    monkeypatch.setattr("tundish.llm.line_dedup.within_edits", spy_within_edits)
    words = random_words(random.Random(16), 40)
    # All lines use the same set of words, so they share every bucket with the reversed line.
    variants = [" ".join([*words, *suffix]) for suffix in product(words, repeat=2)]
    texts = [" ".join(reversed(words)), *variants]
    actual = collect_sorted_by_id(
        remove_repeated_lines(
            create_corpus_df(spark, texts), LineMatchConfig(part_lines=64)
        )
    )
    assert [row["text"] for row in actual] == texts[:2] + [""] * (len(variants) - 1)
    assert sum(pair_counts) <= 3 * len(texts)


def test_lines_matching_under_multiple_masks_share_a_single_bucket(spark):
    lines_df = create_df(
        spark, "place int, fingerprint bigint", enumerate([0, 1, -1, -2, 0xFFFF_FFFF])
    )
    members_df = line_dedup._bucket_members(lines_df, LineMatchConfig())
    buckets = (
        members_df.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("place")))
        .collect()
    )
    assert sorted(positions for _, positions in buckets) == [[0, 1], [2, 3]]


def test_keys_are_shuffled_in_batches_with_shuffle_file_cleanup(spark, monkeypatch):
    original_materialized = line_dedup.materialized
    mask_counts = []
    cleanup_conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def spy_materialized(df):
        assert spark.conf.get(cleanup_conf_key) == "true"
        if masks_match := re.search(r"explode\(\[([-\d,]+)", get_physical_plan(df)):
            mask_counts.append(len(masks_match[1].split(",")))
        return original_materialized(df)

    monkeypatch.setattr(line_dedup, "materialized", spy_materialized)
    monkeypatch.setattr(line_dedup, "cheapest_sections", lambda *_: 2)
    rng, texts = random.Random(20), []
    for words in (random_words(rng, 30) for _ in range(60)):
        texts += " ".join(words), " ".join([*words[:-1], "typo"])
    actual = [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_lines(create_corpus_df(spark, texts))
        )
    ]
    assert actual == brute_force_line_dedup(texts, LineMatchConfig())
    assert mask_counts == [16, 15, 15]
    assert spark.conf.get(cleanup_conf_key) == "false"


def test_only_lines_with_fingerprint_neighbours_are_bucketed(spark, monkeypatch):
    original_bucket_members = line_dedup._bucket_members
    line_counts = []

    def spy_bucket_members(lines_df, *args):
        line_counts.append(lines_df.count())
        return original_bucket_members(lines_df, *args)

    monkeypatch.setattr(line_dedup, "_bucket_members", spy_bucket_members)
    monkeypatch.setattr(line_dedup, "cheapest_sections", lambda *_: 3)
    texts = [" ".join(f"w{line}x{word}" for word in range(99)) for line in range(200)]
    duplicates = [f"{texts[0]} typo", f"{texts[1]} w1x0", texts[2].upper()]
    actual = collect_sorted_by_id(
        remove_repeated_lines(create_corpus_df(spark, texts + duplicates))
    )
    assert [row["text"] for row in actual] == texts + [""] * 3
    assert line_counts == [4]


def test_neighbour_search_is_consistent_with_brute_force(spark):
    rng = random.Random(21)
    for distance in (5, 8):
        # Small values share their high-order blocks, so those buckets span several packs.
        values = [rng.getrandbits(rng.choice([36, 64])) for _ in range(400)]
        bit_flips = (rng.sample(range(64), distance + rng.randrange(2)) for _ in values)
        values += [
            value ^ sum(1 << bit for bit in bits)
            for value, bits in zip(values, bit_flips)
        ]
        lengths = {value: rng.choice([79, 80, 100]) for value in values}
        rows = [
            (value - (value >> 63 << 64), n - 20, n) for value, n in lengths.items()
        ]
        fingerprints_df = create_df(
            spark, "fingerprint bigint, shortest int, longest int", rows
        )
        actual = {
            row.fingerprint % 2**64
            for row in find_fingerprints_with_neighbours(
                fingerprints_df, distance
            ).collect()
        }
        neighbour_pairs = [
            (a, b)
            for a, b in combinations(lengths, 2)
            if (a ^ b).bit_count() <= distance
        ]
        similar_length_pairs = [
            (a, b) for a, b in neighbour_pairs if abs(lengths[a] - lengths[b]) <= 20
        ]
        assert (
            set().union(*similar_length_pairs)
            <= actual
            <= set().union(*neighbour_pairs)
        )


def test_finds_border_points_of_dense_cluster_without_pair_explosion(spark):
    centre = 0x0123_4567_89AB_CDEF
    cluster = [
        centre ^ (1 << a | 1 << b) for a, b in combinations(range(12, 50), 2)
    ] + [centre]
    # Each border point differs from the centre in every block and has a unique first block.
    border_points = [
        centre ^ sum(1 << offset + n for offset in (0, 12, 25, 38, 51))
        for n in range(12)
    ]
    rows = [(value, 80, 100) for value in (*cluster, *border_points, ~centre)]
    fingerprints_df = create_df(
        spark, "fingerprint bigint, shortest int, longest int", rows
    )
    actual = [
        row.fingerprint
        for row in find_fingerprints_with_neighbours(fingerprints_df, 8).collect()
    ]
    assert set(actual) == {*cluster, *border_points}
    assert len(actual) <= len(cluster) + 4 * len(border_points)


def test_blocks_after_the_first_reuse_their_shuffle_exchange(
    spark, monkeypatch, like_a_cluster
):
    original_materialized = neighbours.materialized
    plans = []

    def spy_materialized(df):
        df.collect()
        plans.append(get_physical_plan(df))
        return original_materialized(df)

    monkeypatch.setattr(neighbours, "materialized", spy_materialized)
    rows = [(value, 80, 100) for value in (0, 1, 3, 1 << 40)]
    find_fingerprints_with_neighbours(
        create_df(spark, "fingerprint bigint, shortest int, longest int", rows), 8
    )
    assert ["ReusedExchange" in plan for plan in plans[1:]] == [True] * 4


def test_leader_pairing_avoids_sort_aggregate(spark):
    rows = [
        (7, 2, 0, 50),
        (7, 1, 1, 50),
        (7, 3, -1, 50),
        (8, 3, -1, 50),
        (8, 4, -2, 45),
    ]
    members_df = create_df(
        spark, "bucket bigint, place bigint, fingerprint bigint, length int", rows
    )
    pairs_df = line_dedup._pair_with_leaders(members_df, LineMatchConfig())
    assert sorted((row.a, row.b) for row in pairs_df.collect()) == [(1, 2), (3, 4)]
    assert "SortAggregate" not in get_physical_plan(pairs_df)


def test_only_large_buckets_get_additional_passes(spark, monkeypatch):
    original_mixed = line_dedup._mixed
    line_counts = []

    def spy_mixed(labelled_df, *args, **kwargs):
        line_counts.append(labelled_df.count())
        return original_mixed(labelled_df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "_mixed", spy_mixed)
    rng, texts, expected = random.Random(23), [], []
    for n_variants in (40, 3, 3):
        words = [f"{word}{i}" for i, word in enumerate(random_words(rng, 40))]
        lines = [
            " ".join(reversed(words)),
            *(" ".join([*words, suffix]) for suffix in words),
        ]
        texts += lines[: n_variants + 1]
        expected += lines[:2] + [""] * (n_variants - 1)
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_lines(create_corpus_df(spark, texts))
        )
    ] == expected
    assert line_counts == [49, 40]


def test_common_prefix_and_suffix_are_trimmed_before_full_edit_distance(
    spark, monkeypatch
):
    def edits_with_length_guard(a, b, max_edits):
        return F.when(F.length(a) < 500, _edits(a, b, max_edits)).otherwise(
            F.raise_error("too long")
        )

    monkeypatch.setattr("tundish.llm.edit_distance._edits", edits_with_length_guard)
    rng, rows = random.Random(24), []
    prefix, middle, suffix = (" ".join(random_words(rng, n)) for n in (400, 12, 400))
    for n_before, n_after in ((5, 20), (20, 5)):
        a, b = (
            f"{prefix}{char * n_before}{middle}{char * n_after}{suffix}"
            for char in "é𝒜"
        )
        rows += [(a, b, 24), (a, b, 25)]
    pairs_df = create_df(spark, "a string, b string, allowed int", rows)
    for row in within_edits(pairs_df, "a", "b", F.col("allowed")).collect():
        assert row.is_within == (row.allowed == 25)


def test_unchanged_documents_are_not_shuffled(spark, like_a_cluster):
    texts = ["one\n\ntwo\n", "three\nONE", "two", "---", ""]
    deduped_df = remove_repeated_lines(create_corpus_df(spark, texts))
    actual = [
        (row["text"], row["n_lines"], row["n_removed"])
        for row in collect_sorted_by_id(deduped_df)
    ]
    assert actual == [
        (texts[0], 4, 0),
        ("three", 2, 1),
        ("", 1, 1),
        ("---", 1, 0),
        ("", 1, 0),
    ]
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(deduped_df))


def test_fingerprints_match_reference_at_boundary_word_counts(spark):
    word_counts = (1, 2, 3, 254, 255, 256, 32_767, 32_768, 65_535, 65_536)
    lines = [" ".join(f"w{i}" for i in range(n_words)) for n_words in word_counts]
    actual = (
        get_distinct_lines(create_corpus_df(spark, lines)).orderBy("place").collect()
    )
    assert [row.fingerprint % 2**64 for row in actual] == list(map(fingerprint, lines))


def test_normalises_mixed_letters_whitespace_and_punctuation(spark):
    rng = random.Random(17)
    lines = [
        "".join(rng.choices("aB é7𝒜 ,\t—", k=rng.randrange(12))) for _ in range(500)
    ]
    lines.append("aé" * 200_000)
    distinct_lines = [line for line in dict.fromkeys(map(normalised, lines)) if line]
    actual = (
        get_distinct_lines(create_corpus_df(spark, lines)).orderBy("place").collect()
    )
    expected = [(fingerprint(line), len(line)) for line in distinct_lines]
    assert [(row.fingerprint % 2**64, row.length) for row in actual] == expected


def test_within_edits_fast_paths_match_reference_edit_distance(spark, monkeypatch):
    monkeypatch.setattr("tundish.llm.edit_distance.PIECE_CHARACTERS", 4)
    rng, rows = random.Random(15), []
    for _ in range(3_000):
        a, b, prefix, suffix = (
            "".join(rng.choices("aé ", k=rng.randrange(9))) for _ in range(4)
        )
        rows.append((prefix + a + suffix, prefix + b + suffix, rng.randrange(7)))
    pairs_df = create_df(spark, "a string, b string, allowed int", rows)
    for row in within_edits(pairs_df, "a", "b", F.col("allowed")).collect():
        assert row.is_within == (edit_distance(row.a, row.b) <= row.allowed), row


def test_within_edits_distinguishes_words_at_boundary_vocabulary_sizes(spark):
    rows = []
    for vocab_size in (255, 256, 257, 258):
        words = [f"w{i}" for i in range(vocab_size - 2)]
        a = " ".join(["aaaa", *words, "zzzz"])
        b = " ".join(["zzzz", *words, "aaaa"])
        rows += [(a, b, 7), (a, b, 8)]
    pairs_df = create_df(spark, "a string, b string, allowed int", rows)
    for row in within_edits(pairs_df, "a", "b", F.col("allowed")).collect():
        assert row.is_within == (row.allowed == 8)


def test_within_edits_is_exact_at_threshold_for_shifted_words(spark):
    rng, rows = random.Random(22), []
    for _ in range(150):
        words = random_words(rng, 20)
        edited_words = list(words)
        for pos in rng.sample(range(20), rng.randrange(8)):
            edited_words[pos : pos + rng.randrange(4)] = rng.choices(
                [*words, "é𝒜"], k=rng.randrange(4)
            )
        a, b = " ".join(words), " ".join(edited_words)
        distance = edit_distance(a, b)
        rows += [(a, b, n, n == distance) for n in (distance - 1, distance) if n >= 0]
    long_text = " ".join(random_words(rng, 100_000))
    rows.append((f"{long_text} end", f"start {long_text}", 10, True))
    pairs_df = create_df(
        spark, "a string, b string, allowed int, expected boolean", rows
    )
    result_df = within_edits(pairs_df, "a", "b", F.col("allowed")).select(
        "is_within", "expected"
    )
    assert all(row.is_within == row.expected for row in result_df.collect())
