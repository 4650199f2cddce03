"""Data skew handling: detect hot keys and process their rows separately.

For a non-hot key, the cheapest plan is to process all its rows in one task. A hot key needs a plan
that distributes them across tasks, which takes more steps. Both plans are exact, so the hot key
threshold affects only performance, never results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tundish.operators import Transform
from tundish.sources.scratch import materialized

HOT_KEY_THRESHOLD_CONF = "spark.tundish.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000

# A hot key must also account for this fraction of the rows, which caps hot keys at 20,000.
HOT_KEY_FRACTION = 1 / 20_000

# Expected sample count for a key at the threshold; enough to reliably detect one twice that size.
_SAMPLES_PER_HOT_KEY = 200


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


@dataclass(frozen=True)
class HotKeys:
    """Values of the ``key`` column that have too many rows for one task. May include null."""

    key: str
    values: tuple = ()

    @classmethod
    def of(cls, df: DataFrame, key: str, n_rows: int | None = None) -> HotKeys:
        """Detect hot keys by sampling the ``key`` column to estimate row counts.

        ``df`` should be a plain scan. It is counted unless ``n_rows`` is given, and sampling is
        skipped if it is too small to contain a hot key.
        """
        n_rows = df.count() if n_rows is None else n_rows
        threshold = max(
            get_hot_key_threshold(df.sparkSession), n_rows * HOT_KEY_FRACTION
        )
        if n_rows < threshold:
            return cls(key)
        sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        key_counts = df.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
        hot_counts = key_counts.filter(
            F.col("count") >= threshold * sample_fraction
        ).collect()
        return cls(
            key,
            tuple(value for value, _ in sorted(hot_counts, key=lambda row: -row[1])),
        )

    def apart(
        self, df: DataFrame, hot: Transform, ordinary: Transform = lambda df: df
    ) -> DataFrame:
        """Apply ``hot`` to hot key rows and ``ordinary`` to the rest, then union the results."""
        if not self.values:
            return ordinary(df)
        is_hot = self._is_hot()
        return ordinary(df.filter(~is_hot)).unionByName(hot(df.filter(is_hot)))

    def broadcast(self, lookup_df: DataFrame) -> DataFrame:
        """Broadcast the hot key rows of a table with one row per key.

        ``HOT_KEY_FRACTION`` bounds the number of rows broadcast.
        """
        return F.broadcast(lookup_df.filter(self._is_hot()))

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup table with one row per key, without shuffling hot key rows."""
        if how not in ("inner", "left"):
            raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
        return self.apart(
            df,
            hot=lambda hot_df: hot_df.join(self.broadcast(lookup_df), self.key, how),
            ordinary=lambda non_hot_df: non_hot_df.join(lookup_df, self.key, how),
        )

    def _is_hot(self) -> Column:
        key = F.col(self.key)
        in_values = key.isin([value for value in self.values if value is not None])
        return (
            key.isNull() | in_values
            if None in self.values
            else key.isNotNull() & in_values
        )


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, handling skew in the join key."""
    return HotKeys.of(df, key).lookup(df, lookup_df, how)


def lookup_materialized(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup`, materializing a costly lookup table if it would be computed twice."""
    hot_keys = HotKeys.of(df, key)
    return hot_keys.lookup(
        df, materialized(lookup_df) if hot_keys.values else lookup_df, how
    )
