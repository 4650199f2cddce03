from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece

from tests.llm.support import collect_sorted_by_id, create_corpus_df
from tundish.llm.lattice import Vocabulary
from tundish.llm.segmentation import MODEL_NAME, decode, sample_segmentations

TEXTS = ["Hello  wörld,\n\tand 😀 ﬁ ", "  x", " ", "a▁b", "\x00𓀀", "<s> <0x41>"]
TEXTS += ["梦" * 40, "a" * 3_000]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def enumerate_segmentations(
    model_file: str, text: str, alpha: float
) -> dict[tuple, float]:
    """Brute-force every segmentation and its probability. All characters must be in the vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)

    def segment(suffix: str) -> list[tuple]:
        splits = [
            (model.piece_to_id(suffix[:n]), suffix[n:])
            for n in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *ids)
                for piece_id, tail in splits
                if piece_id
                for ids in segment(tail)
            ]
            if suffix
            else [()]
        )

    log_probs = Vocabulary(model_file).log_probs
    segmentations = segment("▁" + text.replace(" ", "▁"))
    weights = {
        piece_ids: math.exp(alpha * log_probs[list(piece_ids)].sum())
        for piece_ids in segmentations
    }
    return {
        piece_ids: weight / sum(weights.values())
        for piece_ids, weight in weights.items()
    }


def test_samples_are_distinct_and_decode_to_original_text(spark, model_file):
    samples_df = sample_segmentations(create_corpus_df(spark, [*TEXTS, "", None]))
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    samples_by_doc = defaultdict(set)
    for row in collect_sorted_by_id(decode(samples_df)):
        assert row["round_trips"]
        assert (
            row["text"]
            == model.decode(row["piece_ids"])
            == [*TEXTS, "", ""][row["doc_id"]]
        )
        samples_by_doc[row["doc_id"]].add(tuple(row["piece_ids"]))
    assert [len(samples) for samples in samples_by_doc.values()] == [
        3,
        3,
        2,
        2,
        1,
        3,
        1,
        3,
        1,
        1,
    ]


def test_sampling_depends_on_seed_and_row_key_not_partitioning(spark):
    def collect_samples(partitions: int, seed: int) -> list:
        docs = create_corpus_df(
            spark, ["the same sentence in every row of this table"] * 12, partitions
        )
        return sorted(map(tuple, sample_segmentations(docs, seed=seed).collect()))

    baseline = collect_samples(1, seed=0)
    assert baseline == collect_samples(5, seed=0) != collect_samples(1, seed=1)
    assert len({tuple(row[2]) for row in baseline}) > 30


def test_returns_all_segmentations_when_n_samples_exceeds_total(spark, model_file):
    expected = enumerate_segmentations(model_file, "the cat", 0.5)
    rows = collect_sorted_by_id(
        sample_segmentations(
            create_corpus_df(spark, ["the cat"]), n_samples=99, alpha=0.5
        )
    )
    assert len(rows) == len(expected) < 99
    actual = {tuple(row["piece_ids"]): math.exp(row["log_prob"]) for row in rows}
    assert actual == pytest.approx(expected)
    assert {row["log_inclusion"] for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, model_file):
    probs = enumerate_segmentations(model_file, "to be", 0.2)
    n_docs = 40_000
    rows = collect_sorted_by_id(
        sample_segmentations(create_corpus_df(spark, ["to be"] * n_docs))
    )
    rank_frequencies, estimates = Counter(), Counter()
    for row in rows:
        piece_ids = tuple(row["piece_ids"])
        rank_frequencies[row["rank"], piece_ids] += 1 / n_docs
        estimates[piece_ids] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / n_docs
        )
    for piece_ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for other_ids, p in probs.items()
            if other_ids != piece_ids
        )
        actual = (
            rank_frequencies[1, piece_ids],
            rank_frequencies[2, piece_ids],
            estimates[piece_ids],
        )
        assert actual == pytest.approx((prob, second_draw_prob, prob), abs=0.015)
