"""Append-only bronze log of the change feed, batched by arrival date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.parsing import is_invalid_date
from tundish.functions.rates import any_of
from tundish.funnel import FUNNEL
from tundish.reports.quality import skips_step
from tundish.sources.lake import Lake


def arrival_day() -> Column:
    return F.col("received_at").cast("date")


class ChangeLog:
    """Raw change records, each tagged with its ``batch_date``."""

    def __init__(self, lake: Lake, name: str = "bronze_funnel_changes") -> None:
        self._loads = lake.batch_log(name)

    def load(self, changes: DataFrame) -> None:
        """Append changes for dates that are not loaded yet. Write nothing if there are none.

        Loaded dates are immutable, so each daily batch must be complete. New changes for an already
        loaded date raise ``ValueError``, because they would otherwise be lost.
        """
        incoming = new_changes = changes.withColumn("batch_date", arrival_day())
        if self._loads.batch_ids():
            # The number of distinct dates is small enough to collect to the driver.
            days = [
                day for (day,) in incoming.select("batch_date").distinct().collect()
            ]
            existing = self.read().filter(F.col("batch_date").isin(days))
            loaded_days = [
                day for (day,) in existing.select("batch_date").distinct().collect()
            ]
            is_loaded_day = F.col("batch_date").isin(loaded_days)
            if (
                late_row := incoming.filter(is_loaded_day)
                .join(existing, "change_id", "anti")
                .first()
            ):
                raise ValueError(
                    f"{late_row.batch_date} is on record without change {late_row.change_id}"
                )
            if len(loaded_days) == len(days):
                return
            new_changes = incoming.filter(~is_loaded_day)
        self._loads.append(new_changes)

    def read(self) -> DataFrame:
        return self._loads.read()


def compute_batch_quality(change_log: DataFrame, raw: DataFrame) -> DataFrame:
    """Count deletes, late rows, data quality issues and new journeys in each daily batch."""
    checks = {
        "n_deletes": F.col("is_deleted"),
        "n_late": F.col("changed_at").cast("date") < F.col("batch_date"),
        "n_bad_dates": any_of(is_invalid_date(name) for name in FUNNEL.dates),
        "n_violations": skips_step(),
    }
    batch_metrics = change_log.groupBy("batch_date").agg(
        F.count("*").alias("n_rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    new_journey_counts = (
        change_log.groupBy("event_id")
        .agg(F.min("batch_date").alias("batch_date"))
        .join(raw.select("event_id").distinct(), "event_id", "anti")
        .groupBy("batch_date")
        .agg(F.count("*").alias("n_new_journeys"))
    )
    # There is only one row per day, so an unpartitioned window is safe for the running total.
    return (
        batch_metrics.join(new_journey_counts, "batch_date", "left")
        .fillna(0, "n_new_journeys")
        .withColumn("rows_so_far", F.sum("n_rows").over(Window.orderBy("batch_date")))
    )
