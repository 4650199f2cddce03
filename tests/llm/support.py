"""Synthetic corpus builders and reference implementations shared by the corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df
from tundish.sources.inputs import input_path


def create_corpus_df(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with sequential ``doc_id`` values from 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        partitions
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("bcdfghklnpäé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def brute_force_components(nodes: Sequence[Hashable], has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for a, b in combinations(nodes, 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark"):
            connection.read_parquet(input_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]
