"""Train a toxicity lexicon from labelled documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tundish.llm.batches import map_texts, mix64
from tundish.llm.corpus import documents
from tundish.llm.fuzzy_trie import MAX_TERM_LETTERS
from tundish.llm.toxicity import (
    Lexicon,
    Term,
    tokenize_normalized,
    log_length,
    find_nearest_terms,
    sanitize_utf8,
    score_toxicity,
)
from tundish.llm.words import hashes_of
from tundish.sources.scratch import materialized

MAX_LABELLED_DOCS = 200_000

# Common English insults, treated as toxic unless the labels show otherwise.
COMMON_INSULTS = tuple(
    "asshole bastard cretin dumbass idiot imbecile moron scumbag".split()
)

# Cap weights below 1 so that context can still override any single word.
_MAX_WEIGHT = 0.9
_STEM_LENGTH = 5


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    seeds: Sequence[str] = COMMON_INSULTS,
    max_labelled: int = MAX_LABELLED_DOCS,
) -> Lexicon:
    """Learn the words that predict a positive label in ``labels_df`` (``doc_id``, ``toxic``).

    A word becomes a term if it, or its stem group, is significantly associated with toxic documents
    after correcting for vocabulary size. Only distinct contexts (pairs of neighbouring words) count
    as evidence, so duplicates of one toxic text do not make all of its words significant.
    Fuzzy matches of a term are then weighted by their own labels, and the rare ones are used to
    estimate the weight of unseen misspellings. Finally, scores are calibrated for document length.

    At most ``max_labelled`` labelled documents are used, sampled by id hash, which also bounds the
    lexicon size. Null labels are ignored, and multiple labels for a document resolve to the maximum.
    If either toxic or clean examples are missing, the lexicon contains only the ``seeds``.
    """
    sample_df = (
        labels_df.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    sample_df = F.broadcast(materialized(sample_df))
    train_df = sanitize_utf8(documents(docs_df).join(sample_df, "doc_id"))
    metrics = Observation()
    totals = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    n_tested = F.count_if(F.col("toxic") + F.col("clean") > 2).alias("tested")
    counts_df = materialized(
        _compute_word_counts(train_df).observe(metrics, *totals, n_tested)
    )
    terms = {word: Term(word) for word in seeds}
    if not (metrics.get["toxic"] and metrics.get["clean"]):
        return Lexicon(list(terms.values()))

    base_rate = metrics.get["toxic"] / (metrics.get["toxic"] + metrics.get["clean"])
    significant_words = _filter_significant_words(
        counts_df, base_rate, metrics.get["tested"]
    ).collect()
    terms |= {row.text: Term(row.text) for row in significant_words}
    lexicon = _fit_weights(
        Lexicon([terms[word] for word in sorted(terms)]), counts_df, base_rate
    )
    return _calibrate_lexicon(
        lexicon, score_toxicity(train_df, lexicon).join(sample_df, "doc_id")
    )


def _compute_word_counts(train_df: DataFrame) -> DataFrame:
    """Compute ``toxic`` and ``clean`` document counts and ``support`` for each word (``text``).

    Support is the smaller of the toxic document count and the number of distinct contexts in those
    documents. Contexts are estimated with a 64-bit sketch and stop limiting it once half full.
    """

    def count_words(batch: pa.RecordBatch) -> Iterator[dict]:
        words = tokenize_normalized(batch["text"])
        codes, vocabulary = words.coded()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(batch)), words.counts)
        doc_word_pairs = pc.unique(rows << 32 | codes).to_numpy()
        in_toxic_doc = is_toxic[doc_word_pairs >> 32]
        word_ids = doc_word_pairs & 0xFFFFFFFF

        positions = np.flatnonzero(is_toxic[rows])
        padded_hashes = np.insert(hashes_of(vocabulary)[codes], words.bounds, 0)
        context_hashes = mix64(
            mix64(padded_hashes[positions + rows[positions]])
            + padded_hashes[positions + rows[positions] + 2]
        )
        sketches = np.zeros(len(vocabulary), np.uint64)
        np.bitwise_or.at(
            sketches, codes[positions], np.uint64(1) << (context_hashes & 63)
        )
        yield {
            "text": vocabulary,
            "toxic": np.bincount(word_ids[in_toxic_doc], minlength=len(vocabulary)),
            "clean": np.bincount(word_ids[~in_toxic_doc], minlength=len(vocabulary)),
            "neighbours": sketches.view(np.int64),
        }

    partial_counts_df = map_texts(
        train_df, count_words, "text string, toxic long, clean long, neighbours long"
    )
    n_contexts = F.bit_count(F.bit_or("neighbours"))
    n_toxic = F.sum("toxic")
    support = F.when(n_contexts >= 32, n_toxic).otherwise(F.least(n_toxic, n_contexts))
    return partial_counts_df.groupBy("text").agg(
        n_toxic.alias("toxic"), F.sum("clean").alias("clean"), support.alias("support")
    )


def _filter_significant_words(
    counts_df: DataFrame, base_rate: float, n_tested: int
) -> DataFrame:
    """Return words that pass a likelihood-ratio test against ``base_rate``, alone or by stem."""
    n_clean = F.col("clean")
    support = F.col("support")

    def log_likelihood_term(observed: Column, expected_rate: float) -> Column:
        ratio = observed / ((support + n_clean) * expected_rate)
        return F.when(observed > 0, observed * F.log(ratio)).otherwise(0.0)

    is_mostly_toxic = support > (support + n_clean) * (base_rate + 2) / 3
    is_significant = log_likelihood_term(support, base_rate) + log_likelihood_term(
        n_clean, 1 - base_rate
    ) > math.log(n_tested + 2)
    stem = F.when(F.length("text") > _STEM_LENGTH, F.substring("text", 1, _STEM_LENGTH))
    words_df = counts_df.filter(F.length("text") <= MAX_TERM_LETTERS - 2).withColumn(
        "stem", stem
    )
    totals = (F.sum(name).alias(name) for name in ("support", "clean"))
    stems_df = (
        words_df.groupBy("stem")
        .agg(*totals)
        .filter(is_mostly_toxic & is_significant)
        .select("stem")
    )
    candidates_df = words_df.filter(is_mostly_toxic)
    stem_matches_df = candidates_df.join(stems_df, "stem", "left_semi")
    return (
        candidates_df.filter(is_significant).unionByName(stem_matches_df).select("text")
    )


def _fit_weights(lexicon: Lexicon, counts_df: DataFrame, base_rate: float) -> Lexicon:
    """Fit term weights from the label counts of their exact and fuzzy matches."""
    trie = lexicon.trie()

    def match_terms(batch: pa.RecordBatch) -> Iterator[dict]:
        term_ids, distances = find_nearest_terms(trie, batch["text"])
        matched = np.flatnonzero(term_ids >= 0)
        columns = {
            name: batch[name].take(matched) for name in ("text", "toxic", "clean")
        }
        yield {"term": term_ids[matched], "edits": distances[matched], **columns}

    def estimate_weight(rows: list, prior: float) -> float:
        """Estimate the toxic rate above the base rate, smoothed by a one-document prior."""
        n_docs = sum(row.toxic + row.clean for row in rows)
        excess = (sum(row.toxic for row in rows) - base_rate * n_docs) / (1 - base_rate)
        return min(max((excess + prior) / (n_docs + 1), 0.0), _MAX_WEIGHT)

    def apply_threshold(weight: float) -> float:
        """Zero out low weights so that likely benign words do not accumulate in long texts."""
        return weight if weight >= 0.5 else 0.0

    exact_matches = defaultdict(list)
    fuzzy_matches = defaultdict(list)
    schema = "term int, edits int, text string, toxic long, clean long"
    for row in map_texts(counts_df, match_terms, schema).collect():
        (fuzzy_matches if row.edits else exact_matches)[row.term].append(row)

    terms, variant_weights = [], {}
    for term_id, term in enumerate(lexicon.terms):
        rare_variants = [
            row for row in fuzzy_matches[term_id] if row.toxic + row.clean <= 2
        ]
        fuzzy_weight = estimate_weight(rare_variants, term.misspelt_weight)
        exact_weight = apply_threshold(
            estimate_weight(exact_matches[term_id], term.weight)
        )
        terms.append(
            replace(
                term,
                weight=exact_weight,
                misspelt_weight=min(apply_threshold(fuzzy_weight), exact_weight),
            )
        )
        variant_weights |= {
            row.text: apply_threshold(estimate_weight([row], fuzzy_weight))
            for row in fuzzy_matches[term_id]
        }
    return Lexicon(terms, variant_weights)


def _calibrate_lexicon(lexicon: Lexicon, scored_df: DataFrame) -> Lexicon:
    """Fit bias and length slope on labelled matches by logistic regression with an N(0, 1) prior."""
    matched = (
        scored_df.filter("score > 0 AND score < 1")
        .select("score", "n_words", "toxic")
        .toArrow()
    )
    scores, n_words, is_toxic = (column.to_numpy() for column in matched.columns)
    features = np.column_stack([np.ones(len(scores)), log_length(n_words)])
    log_odds = np.log(scores / (1 - scores))
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-log_odds - features @ coefficients))
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (is_toxic - probs) - coefficients)
        coefficients += step / max(2 * np.abs(step).max(), 1)
    return replace(
        lexicon, bias=float(coefficients[0]), length_slope=float(coefficients[1])
    )
