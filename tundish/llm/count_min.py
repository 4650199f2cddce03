"""A count-min sketch stored as a DataFrame so that it scales with the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tundish.operators.skew import HotKeys
from tundish.sources.scratch import materialized


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: ``depth`` rows of ``width`` counters (Cormode and Muthukrishnan).

    Each occurrence of a key increments one counter per row. Hash collisions can only increase a
    counter, so the minimum of a key's counters never underestimates its true count.
    """

    width: int
    depth: int = 2

    def cell(self, key: str, row: int) -> Column:
        """Return the flat index of the key's counter in the given sketch row."""
        return F.pmod(F.xxhash64(F.lit(row), key), F.lit(self.width)) + row * self.width

    def counters(self, df: DataFrame, key: str) -> DataFrame:
        """Build the sketch for a column, returning the ``count`` of each non-zero ``cell``.

        Each partition computes a partial sketch, and the shuffle merges them by cell.
        """
        cells = F.array(*(self.cell(key, row) for row in range(self.depth)))
        return df.select(F.explode(cells).alias("cell")).groupBy("cell").count()

    def repeated(self, df: DataFrame, key: str, n_rows: int | None = None) -> DataFrame:
        """Filter a materialised ``df`` to rows whose key has an estimated count of at least 2.

        No duplicates are missed. Hot keys are known duplicates and skip the lookup to avoid skew.
        """
        candidate_cells_df = materialized(
            self.counters(df, key).filter("count > 1").select("cell")
        )

        def filter_by_sketch(candidates_df: DataFrame) -> DataFrame:
            for row in range(self.depth):
                candidates_df = candidates_df.join(
                    candidate_cells_df, self.cell(key, row) == F.col("cell"), "semi"
                )
            return candidates_df

        return HotKeys.of(df, key, n_rows).apart(
            df, hot=lambda hot_df: hot_df, ordinary=filter_by_sketch
        )
