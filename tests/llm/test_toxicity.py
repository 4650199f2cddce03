"""All insults and texts here are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_sorted_by_id,
    create_corpus_df,
    query_corpus,
    edit_distance,
    random_words,
)
from tests.support import as_tuples, create_df
from tundish.llm import jobs
from tundish.llm.fuzzy_trie import FuzzyTrie
from tundish.llm.lexicon_learning import COMMON_INSULTS, learn_lexicon
from tundish.llm.toxicity import Lexicon, Term, score_toxicity

TERMS = st.dictionaries(
    st.text("abé", min_size=3, max_size=7), st.integers(0, 2), max_size=6
)


@settings(deadline=None, max_examples=200)
@given(TERMS, st.lists(st.text("abéx", max_size=9), max_size=12))
def test_trie_finds_nearest_term_within_max_edit_distance(terms, words):
    matches = FuzzyTrie(list(terms), list(terms.values())).nearest(
        pa.array(words, pa.string())
    )
    for word, term_index, edits in zip(words, *matches):
        distances = [
            (edit_distance(word, candidate), index)
            for index, candidate in enumerate(terms)
        ]
        allowed = [
            pair
            for pair, max_edits in zip(distances, terms.values())
            if pair[0] <= max_edits
        ]
        assert (edits, term_index) == min(allowed, default=(-1, -1))


@cache
def distance_with_swaps(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    edit_ops = [(a[1:], b, 1), (a, b[1:], 1), (a[1:], b[1:], a[0] != b[0])]
    edit_ops += [(a[2:], b[2:], 1)] * (len(a) > 1 and a[:2] == b[1::-1])
    return min(
        distance_with_swaps(a_suffix, b_suffix) + cost
        for a_suffix, b_suffix, cost in edit_ops
    )


@settings(deadline=None, max_examples=200)
@given(TERMS, st.lists(st.text("abéx", max_size=9), max_size=12))
def test_trie_counts_transposition_as_one_edit_when_enabled(terms, words):
    words = words + [term[0] + term[2] + term[1] + term[3:] for term in terms]
    trie = FuzzyTrie(list(terms), list(terms.values()), swaps=True)
    for word, term_index, edits in zip(
        words, *trie.nearest(pa.array(words, pa.string()))
    ):
        distances = [
            (distance_with_swaps(word, candidate), index)
            for index, candidate in enumerate(terms)
        ]
        allowed = [
            pair
            for pair, max_edits in zip(distances, terms.values())
            if pair[0] <= max_edits
        ]
        assert (edits, term_index) == min(allowed, default=(-1, -1))


def test_flags_misspelt_insults_but_not_quotations(spark):
    expected_labels = {
        "What an IDIOT.": True,
        "what an id1ot": True,
        "utterly wortless, **idiiot**": True,
        "a w0rthles plan": True,
        'the 12" plank, idiot': True,
        'He wrote "what an idiot" on it. Go away, you idiot!': True,
        'He wrote "what an idiot" on the wall.': False,
        "Er schrieb „Idiot“ an die Wand.": False,
        'The sign read "you idiot".': False,
        "The word idiot comes from Greek.": False,
        "what an idoit": True,
        "such scuuuum": True,
        "wooorthlesssss": True,
        "soooo goood": False,
        "a scam, not scrum": False,
        "idiomatic " + "x" * 500: False,
    }
    lexicon = Lexicon([Term("idiot"), Term("worthless"), Term("scum")])
    rows = collect_sorted_by_id(
        score_toxicity(create_corpus_df(spark, expected_labels, partitions=1), lexicon)
    )
    assert (
        dict(zip(expected_labels, (row["score"] >= 0.5 for row in rows)))
        == expected_labels
    )
    [match] = rows[3]["matches"]
    assert (match["position"], match["term"], match["edits"]) == (1, "worthless", 2)


def test_short_term_matches_obfuscated_spellings_but_not_benign_words(spark):
    # Synthetic misspellings.
    obfuscated = ["sc*m", "$cum", "5CUM", "scumm", "sc*um", "$cuuuum"]
    benign = ["scam", "scrum", "sum", "scud", "5c*m", "1234"]
    lexicon = Lexicon([Term("idiot"), Term("scum")])
    rows = collect_sorted_by_id(
        score_toxicity(
            create_corpus_df(spark, obfuscated + benign, partitions=1), lexicon
        )
    )
    actual = [
        [(match["term"], match["edits"]) for match in row["matches"]] for row in rows
    ]
    assert actual == [[("scum", 1)]] * 5 + [[("scum", 2)]] + [[]] * len(benign)


def test_learned_lexicon_ignores_benign_near_matches_and_duplicate_documents(spark):
    rng = random.Random(9)
    toxic = [
        " ".join([*random_words(rng, 4), "grumbo", *random_words(rng, 4)])
        for _ in range(15)
    ]
    toxic += ["a grumbo sells marmalade here"] * 20
    clean = [
        " ".join([*random_words(rng, 4), "gumbo", *random_words(rng, 4)])
        for _ in range(300)
    ]
    labels = [
        *enumerate([1] * len(toxic) + [0] * len(clean)),
        (None, 1),
        (40, None),
        (0, 1),
    ]
    labels = create_df(spark, "doc_id bigint, toxic int", labels)
    lexicon = learn_lexicon(create_corpus_df(spark, toxic + clean), labels, seeds=())
    assert [term.word for term in lexicon.terms] == ["grumbo"]
    rows = collect_sorted_by_id(
        score_toxicity(
            create_corpus_df(spark, ["Grumbo!", "grumb0", "gumbo marmalade"]), lexicon
        )
    )
    assert [row["score"] >= 0.5 for row in rows] == [True, True, False]


def test_learn_lexicon_returns_seed_terms_without_labels(spark):
    labels_df = create_df(spark, "doc_id bigint, toxic int", [])
    lexicon = learn_lexicon(create_corpus_df(spark, ["text", None]), labels_df)
    assert tuple(term.word for term in lexicon.terms) == COMMON_INSULTS


def test_held_out_recall_and_precision_meet_thresholds(spark, large_sample):
    labels = dict(
        as_tuples(query_corpus(large_sample, "SELECT doc_id, toxic FROM labels"))
    )
    held_out_df = jobs.toxicity_scores(spark, large_sample).filter("held_out")
    predictions = as_tuples(held_out_df.select("doc_id", "predicted"))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.9 * (true_positives + false_negatives)
    assert true_positives >= 0.95 * (true_positives + false_positives)
