"""Gold star schema: journey and assignment facts with channel, device and partner dimensions.

Surrogate keys are hashes of the dimension values, so they can be added to facts without a join or
shuffle and are stable across runs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.rates import sum_columns
from tundish.operators.concurrency import run_concurrently
from tundish.operators.grouping import unpivot_dimensions, union_all
from tundish.reports.segments import count_visitors_and_payers
from tundish.sources.lake import Lake
from tundish.sources.scratch import materialize_and_count

# Maps each dimension to its source column in the journeys table.
STAR_DIMENSIONS = {"channel": "channel", "device": "device", "partner": "partner_id"}
JOURNEY_FACT = "fact_journeys"
ASSIGNMENT_FACT = "fact_assignments"


def member_key(column: str) -> Column:
    """Return the surrogate key for the dimension member in ``column``. Nulls also get a key."""
    return F.xxhash64(column)


def publish_star_schema(
    journeys_df: DataFrame,
    assignments_df: DataFrame,
    partners_df: DataFrame,
    lake: Lake,
) -> None:
    """Overwrite the three dimension tables and both fact tables."""
    dimensions = {
        name: journeys_df.select(F.col(column).alias("member")).distinct()
        for name, column in STAR_DIMENSIONS.items()
    }
    known_partners_df = partners_df.withColumnRenamed("partner_id", "member")
    dimensions["partner"] = dimensions["partner"].join(
        known_partners_df, "member", "full"
    )
    foreign_keys = {
        f"{name}_key": member_key(column) for name, column in STAR_DIMENSIONS.items()
    }
    tables = {
        JOURNEY_FACT: journeys_df.withColumns(foreign_keys).drop(
            *STAR_DIMENSIONS.values()
        ),
        ASSIGNMENT_FACT: assignments_df,
    }
    for name, df in dimensions.items():
        tables[f"dim_{name}"] = df.select(member_key("member").alias("member_key"), "*")
    run_concurrently(
        lake.spark,
        *(partial(lake.table(name).replace, df) for name, df in tables.items()),
    )


def validate_star_schema(lake: Lake) -> DataFrame:
    """Check referential integrity and return journey and payer counts per dimension member.

    Raises ``ValueError`` if a foreign key has no dimension row, or if two members share a key.
    """
    null_name = F.lit(None).cast("string")
    members_df = union_all(
        lake.table(f"dim_{name}")
        .read()
        .select(
            F.lit(name).alias("dimension"),
            "member",
            "member_key",
            (F.col("partner_name") if name == "partner" else null_name).alias(
                "partner_name"
            ),
        )
        for name in STAR_DIMENSIONS
    )
    foreign_keys = (F.col(f"{name}_key").alias(name) for name in STAR_DIMENSIONS)
    segment_counts_df = count_visitors_and_payers(
        lake.table(JOURNEY_FACT).read(), *foreign_keys
    )
    member_counts_df = (
        unpivot_dimensions(segment_counts_df, list(STAR_DIMENSIONS), "visitors", "paid")
        .groupBy("dimension", F.col("value").alias("member_key"))
        .agg(*sum_columns("visitors", "paid"))
    )
    key_window = Window.partitionBy("dimension", "member_key")
    validated_df, n_invalid = materialize_and_count(
        members_df.withColumn("rows_with_key", F.count("*").over(key_window))
        .join(member_counts_df, ["dimension", "member_key"], "full")
        .fillna(0, ["rows_with_key", "visitors", "paid"]),
        F.col("rows_with_key") != 1,
    )
    if n_invalid:
        raise ValueError(
            f"{n_invalid} keys of the star schema do not have exactly one dimension row"
        )
    return validated_df.select(
        *members_df.columns,
        F.col("visitors").alias("n_journeys"),
        F.col("paid").alias("n_paid"),
    )
