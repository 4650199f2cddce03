"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage but the last is a filter: it returns the retained rows unchanged and preserves all
input columns, regardless of their names. As everywhere in ``tundish.llm``, null text is treated
as empty, rows with a null ``doc_id`` are dropped, rows with the same ``doc_id`` count as one
document, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.llm.corpus import read_table, without
from tundish.llm.decontamination import detect_contamination
from tundish.llm.exact_dedup import HashIndex
from tundish.llm.jobs import TOXICITY_THRESHOLD, trained_lexicon
from tundish.llm.segmentation import sample_segmentations
from tundish.llm.simhash import near_duplicates
from tundish.llm.toxicity import score_toxicity
from tundish.sources.scratch import materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon trained on the labelled data in ``sf_dir``."""
    scores = score_toxicity(docs, trained_lexicon(spark, sf_dir))
    return without(docs, scores.filter(F.col("score") >= TOXICITY_THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the largest ``doc_id`` per group."""
    return without(docs, HashIndex.build(docs).groups().filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest ``doc_id`` per connected component."""
    components = near_duplicates(docs, shingle_words=4, max_distance=4)
    return without(docs, components.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    report = detect_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, report.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning one row per sampled segmentation."""
    return sample_segmentations(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialized(stage(spark, df, sf_dir))
    return df
