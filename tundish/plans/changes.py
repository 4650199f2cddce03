"""Change data capture (CDC) for journeys: inserts, updates and deletes that arrive in any order.

A journey has one version for its row in the export and one per change. The current version has the
latest ``changed_at``, with ties broken by the highest ``change_id``. This rule is order-independent
and idempotent, so batches can be split arbitrarily and replayed safely. Deletes are stored as
tombstones with no payload, so a late-arriving older change cannot restore a deleted journey.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.rates import sum_where, sum_columns
from tundish.funnel import FUNNEL
from tundish.journeys import enrich_journeys
from tundish.operators.grouping import (
    get_latest_per_id,
    aggregate_by_id,
    union_all,
    deduplicate_by_key,
)
from tundish.operators.sequences import build_validity_periods
from tundish.reports.conversion import OVERVIEW_KEYS
from tundish.sources.inputs import JOURNEY_COLUMNS
from tundish.sources.lake import Lake, MergedTable

VERSION_COLUMNS = ("changed_at", "change_id")
CDC_METADATA_COLUMNS = ("event_id", *VERSION_COLUMNS, "is_deleted")


def export_to_versions(raw: DataFrame) -> DataFrame:
    """Convert export rows to baseline versions, which any change supersedes."""
    return enrich_journeys(raw).withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert change feed rows to versions, setting the payload of deletes to null."""
    versions = enrich_journeys(changes, *VERSION_COLUMNS, "is_deleted")
    is_active = ~F.col("is_deleted")
    payload_cols = (
        name for name in versions.columns if name not in CDC_METADATA_COLUMNS
    )
    return versions.withColumns(
        {name: F.when(is_active, F.col(name)) for name in payload_cols}
    )


def newest(versions: DataFrame) -> DataFrame:
    """Return the latest version of each journey, including tombstones."""
    return get_latest_per_id(versions, "event_id", VERSION_COLUMNS)


def upsert(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Upsert ``arrived`` versions into ``stored``, keeping the latest version of each journey.

    Stored rows only go through an anti-join on the ID. If they are bucketed by it, they are neither
    shuffled nor sorted, regardless of the number of changes.
    """
    version = F.struct(*VERSION_COLUMNS)
    stored_versions = stored.filter(F.isnotnull("change_id")).select(
        F.col("event_id").alias("rival_id"), version.alias("rival")
    )
    is_stale = (F.col("event_id") == F.col("rival_id")) & (version <= F.col("rival"))
    updates = newest(arrived).join(stored_versions, is_stale, "anti")
    return stored.join(updates.hint("shuffle_hash"), "event_id", "anti").unionByName(
        updates
    )


def drop_deleted(current: DataFrame) -> DataFrame:
    """Return the non-deleted journeys, each with its latest ``change_id``."""
    return current.filter(~F.col("is_deleted")).drop("changed_at", "is_deleted")


def apply_changes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes to the export and return non-deleted journeys, without persisting a table.

    Filters on the result are pushed down to the export scan, so reading a small subset is cheap.
    """
    baseline = export_to_versions(deduplicate_by_key(raw, *JOURNEY_COLUMNS))
    return drop_deleted(upsert(baseline, changes_to_versions(changes)))


class JourneyTable:
    """Silver journey table with one row per ``event_id``, updated from the change feed."""

    def __init__(self, lake: Lake, name: str = "silver_journeys") -> None:
        self.versions = MergedTable(
            lake, name, newest, overlay=upsert, bucket_by="event_id"
        )

    def start(self, raw: DataFrame) -> None:
        """Initialize the table from a journey export, replacing any existing state."""
        self.versions.start(export_to_versions(raw.dropDuplicates(["event_id"])))

    def merge(self, changes: DataFrame, batch_label: str | None = None) -> None:
        """Apply one batch of inserts, updates and deletes.

        The batch is skipped if one with the same ``batch_label`` is already pending compaction.
        """
        pending_labels = map(
            self.versions.batches.label, reversed(self.versions.pending())
        )
        if batch_label is None or batch_label not in pending_labels:
            self.versions.merge(newest(changes_to_versions(changes)), label=batch_label)

    def purge(self) -> None:
        """Rewrite the table so that its files retain only tombstones for deleted journeys."""
        self.versions.purge()

    def read(self) -> DataFrame:
        return drop_deleted(self.versions.read())


class OverviewTotals:
    """Incrementally maintained step counts per channel and partner, with a dedicated journey table.

    Each batch retracts its journeys' previous contributions and adds their new ones. The totals
    record the last applied batch as a checkpoint, so an interrupted update can be recovered.
    """

    _COUNTS = tuple(step.volume for step in FUNNEL.steps)
    _CHANGES = {"visitors_change": "visitors", "paid_change": "paid"}

    def __init__(self, lake: Lake, name: str = "overview") -> None:
        self.journeys = JourneyTable(lake, f"{name}_journeys")
        self._totals = lake.table(f"{name}_totals")

    def start(self, raw: DataFrame) -> None:
        """Initialize the journeys and totals from an export, replacing any existing state."""
        self.journeys.start(raw)
        totals = (
            self.journeys.read()
            .groupBy(*OVERVIEW_KEYS)
            .agg(F.count("*").alias("visitors"), *FUNNEL.step_counts())
            .withColumns({name: F.lit(0).cast("long") for name in self._CHANGES})
        )
        self._totals.replace(totals, label=self.journeys.versions.batches.last_batch())

    def apply(self, changes: DataFrame, batch_label: str | None = None) -> None:
        """Merge one batch of changes and update the totals."""
        self.catch_up()
        self.journeys.merge(changes, batch_label)
        self.catch_up()
        self.journeys.versions.compact_if_due()

    def catch_up(self) -> None:
        """Update the totals through the latest batch in the journey table."""
        versions = self.journeys.versions
        checkpoint = self._totals.current().label
        pending = [
            batch_id
            for batch_id in versions.batches.batch_ids()
            if batch_id > checkpoint
        ]
        if pending:
            deltas = self._shift(
                versions.unfolded(through=checkpoint), versions.batches.read(pending)
            )
            grouped = self._totals.read().unionByName(deltas).groupBy(*OVERVIEW_KEYS)
            self._totals.replace(
                grouped.agg(*sum_columns(*self._COUNTS, *self._CHANGES)), pending[-1]
            )

    def read(self) -> DataFrame:
        """Return totals for groups that have journeys now or had them in the initial export."""
        return self._totals.read().filter(
            (F.col("visitors") > 0) | (F.col("visitors_change") < 0)
        )

    def _shift(self, stored: DataFrame, arrived: DataFrame) -> DataFrame:
        """Compute the per-group count deltas caused by the ``arrived`` versions."""
        flags = [step.flag for step in FUNNEL.later_steps]
        version = F.struct(*VERSION_COLUMNS, "is_deleted", *OVERVIEW_KEYS, *flags)
        affected = stored.join(arrived, "event_id", "semi").select(
            "event_id", version.alias("old")
        )
        transitions = aggregate_by_id(
            union_all([affected, arrived.select("event_id", version.alias("new"))]),
            ["event_id"],
            F.max("old").alias("before"),
            F.greatest(F.max("old"), F.max("new")).alias("after"),
        )
        versions_by_sign = F.create_map(F.lit(-1), "before", F.lit(1), "after")
        return (
            transitions.select(F.explode(versions_by_sign).alias("sign", "version"))
            .select("sign", "version.*")
            .filter(~F.col("is_deleted"))
            .groupBy(*OVERVIEW_KEYS)
            .agg(
                F.sum("sign").alias("visitors"),
                *(
                    sum_where(F.col(s.flag), "sign").alias(s.volume)
                    for s in FUNNEL.later_steps
                ),
            )
            .withColumns(
                {name: F.col(count_col) for name, count_col in self._CHANGES.items()}
            )
        )


def build_stage_history(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each journey's stage, treating ``deleted`` as a stage.

    ``valid_from`` is null for a period from the export, and ``valid_to`` for the current period.
    """
    versions = export_to_versions(raw).unionByName(changes_to_versions(changes))
    with_stage = versions.withColumn(
        "stage", F.coalesce("funnel_stage", F.lit("deleted"))
    )
    return build_validity_periods(with_stage, "event_id", *VERSION_COLUMNS, "stage")


def count_stages_by_day(history: DataFrame) -> DataFrame:
    """Count journeys entering, leaving and remaining in each stage on days with transitions."""
    transitions = history.selectExpr(
        "stage", "stack(2, valid_from, 1, valid_to, -1) AS (moment, sign)"
    )
    running_window = Window.partitionBy("stage").orderBy(F.asc_nulls_first("day"))
    return (
        # Entries from the export have a null day and provide the running total's initial value.
        transitions.filter(F.isnotnull("moment") | (F.col("sign") > 0))
        .groupBy(F.col("moment").cast("date").alias("day"), "stage")
        .agg(
            F.count_if(F.col("sign") > 0).alias("n_entered"),
            F.count_if(F.col("sign") < 0).alias("n_left"),
        )
        .withColumn(
            "n_journeys",
            F.sum(F.col("n_entered") - F.col("n_left")).over(running_window),
        )
        .filter(F.isnotnull("day"))
    )
