from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from tests.llm.support import (
    ascii_lower,
    collect_sorted_by_id,
    create_corpus_df,
    random_words,
)
from tundish.llm import exact_dedup
from tundish.llm.exact_dedup import HashIndex


def make_texts_with_duplicates() -> list[str | None]:
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 20)) for _ in range(200)]
    texts += (
        [texts[0]] * 120
        + texts[1:20]
        + ["Ärger", "ärger", "ÄRGER", "a b", "a  b", "", None]
    )
    rng.shuffle(texts)
    return texts


def assert_duplicate_groups(index: HashIndex, texts: list[str | None]) -> None:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[ascii_lower(text)].append(doc_id)
    expected = [groups[ascii_lower(text)] for text in texts]
    actual = [
        (row["keep_id"], row["group_size"], row["kept"])
        for row in collect_sorted_by_id(index.groups())
    ]
    assert actual == [
        (max(ids), len(ids), doc_id == max(ids)) for doc_id, ids in enumerate(expected)
    ]


def test_directory_doubles_and_duplicates_use_overflow_pages(spark, tmp_path):
    texts = make_texts_with_duplicates()
    index = HashIndex.build(
        create_corpus_df(spark, texts), str(tmp_path / "index"), bucket_bytes=2_500
    )
    assert_duplicate_groups(index, texts)

    slots = index.directory().collect()
    depths = {slot.local_depth for slot in slots}
    assert len(slots) == 2 ** max(depths) and len(depths) > 1
    assert max(slot.n_pages for slot in slots) >= 5
    texts_by_bucket = defaultdict(set)
    for entry in index.texts().collect():
        texts_by_bucket[entry.bucket].add(entry.text.encode())
    assert max(sum(map(len, bucket)) for bucket in texts_by_bucket.values()) <= 2_500


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "hashes_of", lambda texts: np.zeros(len(texts), np.uint64)
    )
    texts = make_texts_with_duplicates()
    assert_duplicate_groups(
        HashIndex.build(create_corpus_df(spark, texts), bucket_bytes=20_000), texts
    )


def test_persisted_index_looks_up_new_documents(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    HashIndex.build(create_corpus_df(spark, ["one", "Two", "two"]), index_dir)
    result_df = HashIndex(spark, index_dir).lookup(
        create_corpus_df(spark, ["TWO", "three", "one"])
    )
    assert [row["keep_id"] for row in collect_sorted_by_id(result_df)] == [2, None, 0]
