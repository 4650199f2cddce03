"""Integration tests for the corpus jobs and pipeline, run on the sample tables."""

from __future__ import annotations

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import query_corpus, random_words
from tests.support import assert_same_rows, get_sample_dir
from tundish.definitions import build_definition_sql
from tundish.llm import jobs
from tundish.llm.segmentation import decode


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.exact_duplicates, "exact_duplicates"),
        (jobs.repeated_windows, "repeated_windows"),
        (jobs.repeated_passages, "repeated_windows"),
        (jobs.benchmark_overlap, "benchmark_overlap"),
    ],
)
def test_jobs_match_sql_definitions(spark, sample, job, name):
    actual = job(spark, sample).toArrow()
    expected = query_corpus(sample, build_definition_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job", [jobs.document_licenses, jobs.repeated_lines, jobs.chat_texts]
)
def test_jobs_using_builtin_functions_do_not_start_python_workers(
    spark, monkeypatch, job
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert job(spark, get_sample_dir("sf0.001")).collect()


def test_pipeline_drops_injected_bad_documents_and_encodes_the_rest(spark, tmp_path):
    rng = random.Random(14)
    source_dir = get_sample_dir("sf0.001")
    for table in ("labels", "benchmark"):
        shutil.copyfile(f"{source_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    clean, exact_dup, near_dup = (" ".join(random_words(rng, 3_000)) for _ in range(3))
    # Synthetic documents: one clean, one toxic, two exact duplicates, two near-duplicates and a benchmark item.
    injected_texts = [
        clean,
        "You imbecille!",
        exact_dup,
        exact_dup.replace("b", "B"),
        near_dup,
        f"{near_dup} more",
    ]
    injected_texts.append(
        pq.read_table(f"{source_dir}/benchmark.parquet")["text"][0].as_py()
    )
    injected_table = pa.table({"doc_id": range(9_000, 9_007), "text": injected_texts})
    tables = [pq.read_table(f"{source_dir}/documents.parquet"), injected_table]
    documents = pa.concat_tables(tables, promote_options="permissive")
    pq.write_table(documents, tmp_path / "documents.parquet")

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.filter("NOT round_trips").isEmpty()
    decoded_df = decode(encoded_df.filter("doc_id >= 9000 AND rank = 1")).select(
        "doc_id", "text"
    )
    assert_same_rows(decoded_df, [(9_000 + i, injected_texts[i]) for i in (0, 3, 4)])
