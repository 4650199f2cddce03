"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.llm import chat, segmentation, simhash
from tundish.llm.corpus import read_table
from tundish.llm.decontamination import detect_contamination
from tundish.llm.exact_dedup import HashIndex
from tundish.llm.lexicon_learning import learn_lexicon
from tundish.llm.licenses import scan_licenses
from tundish.llm.line_dedup import remove_repeated_lines
from tundish.llm.substring_dedup import remove_repeated_windows
from tundish.llm.suffix_dedup import remove_repeated_passages
from tundish.llm.toxicity import Lexicon, score_toxicity

TOXICITY_THRESHOLD = 0.5


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ``kept`` flag and normalised text digest."""
    index = HashIndex.build(read_table(spark, data_dir, "documents"))
    digests_df = index.texts().select(
        "entry_id", F.sha2("text", 256).alias("text_sha256")
    )
    return index.groups().join(digests_df, "entry_id").drop("entry_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and classify how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a lexicon trained on 80% of the labels."""
    docs_df = read_table(spark, data_dir, "documents")
    return score_toxicity(docs_df, trained_lexicon(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "matches",
    )


def trained_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a lexicon on the labels in ``data_dir``, excluding the held-out set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_labels_df)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals from suffix array deduplication of passages of 50+ words."""
    return _build_removal_report(
        remove_repeated_passages(read_table(spark, data_dir, "documents"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group (Hamming distance <= 4)."""
    groups_df = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample, score and decode three distinct SentencePiece encodings of each document."""
    return segmentation.sample_segmentations(read_table(spark, data_dir, "documents"))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of 50-word windows seen in earlier documents, using a sketch."""
    return _build_removal_report(
        remove_repeated_windows(read_table(spark, data_dir, "documents"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items and flag contaminated documents."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return detect_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are a prefix of another and render the rest for training."""
    return chat.apply_chat_template(
        chat.drop_prefix_conversations(read_table(spark, data_dir, "conversations"))
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _build_removal_report(deduplicated_df: DataFrame) -> DataFrame:
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)
