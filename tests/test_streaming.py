"""Micro-batch tests for the streaming jobs: late data, duplicates and mid-batch failures."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    as_tuples,
    assert_same_rows,
    create_input_df,
    run_query,
)
from tundish.definitions import build_definition_sql
from tundish.sources.files import FileSystemClient
from tundish.sources.inputs import INPUT_COLUMNS, stream_input
from tundish.streaming import billing, jobs, journeys, monitor, reminders, traffic
from tundish.streaming.running import STREAM_DEFAULTS

START = datetime(2025, 3, 9, 2, 30)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


class StreamingFileSource:
    def __init__(self, spark, base_dir: Path, table: str) -> None:
        self.folder, self.table = base_dir / table, table
        self.folder.mkdir()
        self.stream = stream_input(spark, str(self.folder), table)

    def land(self, *rows: dict) -> None:
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(INPUT_COLUMNS[self.table], rows), path)


def hit(
    hit_id: int,
    visitor_id: str,
    hit_type: str,
    event_offset: timedelta | None,
    arrival_offset: timedelta,
) -> dict:
    hit_at = None if event_offset is None else START + event_offset
    return dict(
        zip(
            INPUT_COLUMNS["site_hits"],
            (hit_id, visitor_id, hit_at, START + arrival_offset, hit_type),
        )
    )


@pytest.fixture
def run_twice(monkeypatch):
    """Return a helper that fails a query just before it commits to ``table``, then restarts it."""
    original_write_text = FileSystemClient.write_text

    def fail_and_restart(start_query, table: str) -> None:
        def fail_table_write(fs, path, text):
            if f"/{table}/" in path:
                raise ConnectionError("storage lost")
            original_write_text(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(FileSystemClient, "write_text", fail_table_write)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def test_streamed_silver_equals_batch_silver(spark, lake, data_dir):
    silver = jobs.stream_silver_ingest(spark, data_dir, lake.root).toArrow()
    expected = run_query(data_dir, build_definition_sql("silver_journeys"))
    assert silver.column_names == expected.column_names
    assert_same_rows(
        silver.drop_columns("_ingested_at"), expected.drop_columns("_ingested_at")
    )
    for ingested_at in set(silver["_ingested_at"].to_pylist()):
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", ingested_at)
    assert lake.batch_log(journeys.BRONZE_BATCHES).batch_ids() == [0, 1, 2]
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_ingest_recovers_from_failure_between_bronze_and_silver(
    spark, lake, tmp_path, run_twice
):
    source = StreamingFileSource(spark, tmp_path, "funnel_events")
    source.land({"event_id": "e1"}, {"event_id": "e1"})
    run_twice(
        lambda: journeys.start_silver_ingest(source.stream, lake),
        journeys.SILVER_BATCHES,
    )
    bronze, silver = (
        as_tuples(lake.batch_log(name).read().select("event_id", "_ingested_at"))
        for name in (journeys.BRONZE_BATCHES, journeys.SILVER_BATCHES)
    )
    assert len(silver) == 2 and silver == bronze


@pytest.mark.parametrize("failing", ["live_funnel_totals", journeys.LIVE_OVERVIEW])
def test_overview_counts_each_journey_once(spark, lake, tmp_path, run_twice, failing):
    source = StreamingFileSource(spark, tmp_path, "funnel_events")
    for event_ids, expected_total in (("aab", 2), ("bcc", 3)):
        source.land(*({"event_id": event_id} for event_id in event_ids))
        run_twice(lambda: journeys.start_funnel_overview(source.stream, lake), failing)
        assert (
            lake.table(journeys.LIVE_OVERVIEW).read().first().total_visitors
            == expected_total
        )


def test_running_monitor_warns_the_owning_team(spark, lake, tmp_path, caplog):
    source = StreamingFileSource(spark, tmp_path, "ab_tests")
    control = {"test_name": "price", "variant": "control", "converted": True}
    source.land(
        *[control] * 100, *[control | {"variant": "treatment", "converted": None}] * 100
    )
    experiments = create_input_df(
        spark, "experiments", [{"test_name": "price", "owner_team": "billing"}]
    )
    query = monitor.start_experiment_monitor(
        source.stream, experiments, lake, every="1 second"
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert "team billing: price does harm (z = -14.14)" in caplog.messages


def test_hourly_steps_quarantines_late_hits_and_tolerates_clock_skew(
    spark, lake, tmp_path, run_twice
):
    source = StreamingFileSource(spark, tmp_path, "site_hits")
    future_hit = hit(1, "v", "visit", 30 * DAY, 2 * HOUR)
    null_time_hit = hit(2, "v", "visit", None, 2 * HOUR)
    source.land(future_hit, null_time_hit)
    traffic.start_hourly_steps(source.stream, lake).awaitTermination()
    on_time_hit = hit(3, "v", "paid", 0 * HOUR, 2 * HOUR)
    late_hit = hit(4, "v", "paid", HOUR, 3.01 * HOUR)
    source.land(future_hit, null_time_hit, on_time_hit, on_time_hit, late_hit)
    run_twice(
        lambda: traffic.start_hourly_steps(source.stream, lake), traffic.LATE_HITS_TABLE
    )
    hour = START.replace(minute=0)
    assert_same_rows(
        traffic.hourly_steps(lake).read(),
        [(hour, None, 1, 0, 0, 0, 1), (hour + 30 * DAY, None, 1, 1, 0, 0, 0)],
    )
    quarantined_df = lake.batch_log(traffic.LATE_HITS_TABLE).read()
    assert_same_rows(
        quarantined_df, create_input_df(spark, "site_hits", [null_time_hit, late_hit])
    )


def test_hits_are_counted_once_regardless_of_arrival_order(spark, lake, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "site_hits")
    old, middle, new = (
        hit(n, "v", "visit", n * 100 * DAY, n * 100 * DAY) for n in range(3)
    )
    for batch in ([middle], [], [new], [old], [old, middle, new]):
        source.land(*batch)
        traffic.start_hourly_steps(source.stream, lake).awaitTermination()
    assert as_tuples(traffic.hourly_steps(lake).read().select("n_hits")) == [(1,)] * 3


def test_only_changed_visitors_are_published(spark, lake, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "site_hits")
    first_batch = [hit(1, "a", "trial", HOUR, HOUR), hit(2, "b", "visit", HOUR, HOUR)]
    for batch in (first_batch, [hit(3, "a", "signup", DAY, DAY)]):
        source.land(*batch)
        traffic.start_visitor_stages(source.stream, lake).awaitTermination()
    published_df = traffic.visitor_stages(lake).batches.read([1])
    assert as_tuples(published_df.select("visitor_id", "funnel_stage")) == [
        ("a", "trialing")
    ]


def test_reminders_are_raised_corrected_and_withdrawn(spark, lake, tmp_path, run_twice):
    source = StreamingFileSource(spark, tmp_path, "site_hits")
    batches = [
        ([hit(1, "a", "signup", DAY, DAY), hit(2, "b", "signup", DAY, 8 * DAY)], []),
        ([hit(3, "other", "ping", None, 9 * DAY)], [("a", "raised"), ("b", "raised")]),
        (
            [
                hit(4, "a", "trial", 8 * DAY, 20 * DAY),
                hit(5, "b", "trial", 10 * DAY, 20 * DAY),
            ],
            [("a", "withdrawn"), ("b", "corrected")],
        ),
    ]
    for batch_id, (hits, expected_actions) in enumerate(batches):
        source.land(*hits)
        run_twice(
            lambda: reminders.start_signup_reminders(source.stream, lake),
            "signup_reminders",
        )
        published_df = reminders.get_notifications_table(lake).batches.read([batch_id])
        assert_same_rows(published_df.select("visitor_id", "action"), expected_actions)
    active_reminders = as_tuples(reminders.get_active_reminders(lake))
    assert active_reminders == [("b", START + DAY, START + 8 * DAY, START + 10 * DAY)]


def test_checkout_is_rematched_to_nearest_payment(spark, lake, tmp_path):
    hits, payments = (
        StreamingFileSource(spark, tmp_path, table)
        for table in ("site_hits", "payments")
    )
    hits.land(hit(1, "v", "paid", 0 * HOUR, HOUR))
    for payment_id, minutes, expected_id in (
        (9, 61, None),
        (8, 60, 8),
        (7, -60, 7),
        (10, 5, 10),
    ):
        paid_at = START + timedelta(minutes=minutes)
        payments.land(
            dict(payment_id=payment_id, visitor_id="v", paid_at=paid_at, amount_cents=1)
        )
        billing.start_payment_matching(
            hits.stream, payments.stream, lake
        ).awaitTermination()
        assert as_tuples(
            billing.checkout_matches(lake).read().select("payment_id")
        ) == [(expected_id,)]
