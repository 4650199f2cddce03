"""Edge-case input handling shared by all document operators and pipeline stages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import collect_sorted_by_id, create_corpus_df, random_words
from tests.support import create_df, get_sample_dir
from tundish.llm.decontamination import detect_contamination
from tundish.llm.exact_dedup import HashIndex
from tundish.llm.licenses import scan_licenses
from tundish.llm.line_dedup import remove_repeated_lines
from tundish.llm.segmentation import sample_segmentations
from tundish.llm.simhash import near_duplicates
from tundish.llm.substring_dedup import remove_repeated_windows
from tundish.llm.suffix_dedup import remove_repeated_passages
from tundish.llm.toxicity import Lexicon, Term, score_toxicity

LONG_TEXT = " ".join(random_words(random.Random(13), 99_999)) + " finale"
LOWEST, HIGHEST = -(2**63), 2**63 - 1
ROWS = [
    (LOWEST, LONG_TEXT),
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (4, "a"),
    (4, "b c"),
]
ROWS += [(None, "no id"), (HIGHEST, LONG_TEXT)]
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "count",
    "key",
    "score",
    "spans",
    "fingerprint",
    "place",
    "n_words",
    "a.b",
)


def against_finale(docs):
    benchmark_df = create_df(
        docs.sparkSession, "item_id int, text string", [(1, "finale")]
    )
    return detect_contamination(docs, benchmark_df)


# (operator, output column, expected values for doc IDs LOWEST, 1, 2, 3, 4 and HIGHEST)
OPERATORS = [
    (
        lambda docs: HashIndex.build(docs).groups(),
        "keep_id",
        [HIGHEST, 2, 2, 3, 4, HIGHEST],
    ),
    (scan_licenses, "category", ["none"] * 6),
    (
        lambda docs: score_toxicity(docs, Lexicon([Term("finale", 1)])),
        "score",
        [1, 0, 0, 0, 0, 1],
    ),
    (remove_repeated_passages, "text", [LONG_TEXT, "", "", "twice", "b c", ""]),
    (near_duplicates, "component_id", [LOWEST, 1, 1, 3, 4, LOWEST]),
    (lambda docs: sample_segmentations(docs, n_samples=1), "round_trips", [True] * 6),
    (remove_repeated_windows, "n_removed", [0, 0, 0, 0, 0, 100_000]),
    (against_finale, "n_hit", [1, 0, 0, 0, 0, 1]),
    (remove_repeated_lines, "n_removed", [0, 0, 0, 0, 0, 1]),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    extra_columns = {
        name: F.create_map(F.lit("k"), F.lit(None).cast("int"))
        for name in CONFLICTING_COLUMNS
    }
    return (
        create_df(spark, "doc_id bigint, text string", ROWS)
        .coalesce(2)
        .withColumns(extra_columns)
    )


@pytest.mark.parametrize(("operator", "column", "expected"), OPERATORS)
def test_operators_handle_edge_cases_and_empty_input(
    spark, odd_docs, operator, column, expected
):
    result_df = operator(odd_docs)
    assert [row[column] for row in collect_sorted_by_id(result_df)] == expected
    empty_result_df = operator(create_corpus_df(spark, []))
    assert (empty_result_df.dtypes, empty_result_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.drop_toxic, [LOWEST, 1, 2, 3, 4, HIGHEST]),
        (corpus_pipeline.drop_copies, [2, 3, 4, HIGHEST]),
        (corpus_pipeline.drop_near_copies, [LOWEST, 1, 3, 4]),
        (corpus_pipeline.drop_contaminated, [LOWEST, 1, 2, 3, 4, HIGHEST]),
    ],
)
def test_stages_preserve_schema_and_retained_rows(spark, odd_docs, stage, staying):
    filtered_df = stage(spark, odd_docs, get_sample_dir("sf0.001"))
    assert filtered_df.dtypes == odd_docs.dtypes
    expected = [(doc_id, dict(ROWS)[doc_id]) for doc_id in staying]
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(filtered_df)
    ] == expected
    assert stage(spark, odd_docs.limit(0), get_sample_dir("sf0.001")).collect() == []
