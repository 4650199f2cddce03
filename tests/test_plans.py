"""Test the tables and files that jobs write, in addition to the rows they return."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_tuples,
    assert_matches_definition,
    assert_same_rows,
    create_input_df,
    get_physical_plan,
    run_query,
)
from tundish.journeys import enrich_journeys
from tundish.plans import changes, erasure, extracts, jobs, partitions, star, uploads
from tundish.plans.change_record import ChangeLog
from tundish.plans.layers import add_ingestion_timestamp
from tundish.sources.inputs import read_input
from tundish.sources.lake import Table
from tundish.sources.replay import split_by_arrival


def test_overwrite_month_leaves_other_partitions_unchanged(spark, tmp_path):
    def create_silver_df(*rows):
        journeys = (dict(zip(("partner_id", "landing_date"), row)) for row in rows)
        return add_ingestion_timestamp(
            enrich_journeys(create_input_df(spark, "funnel_events", journeys)), "stamp"
        )

    def get_other_month_mtimes():
        files = (
            file
            for file in tmp_path.rglob("*.parquet")
            if file.parent.name != "month=12"
        )
        return {file: file.stat().st_mtime_ns for file in files}

    path = str(tmp_path / "store")
    original = create_silver_df(
        ("a", "2025-11-30"), ("a", "2025-12-1"), ("b/c", "2025-12-2"), ("b/c", None)
    )
    partitions.write_partitioned(original, path)
    original_mtimes = get_other_month_mtimes()
    corrected = create_silver_df(
        ("a", "2025-12-1"), ("a", "2025-12-31"), ("d", "2025-12-5"), ("d", "2025-11-1")
    )
    for _ in range(2):
        partitions.overwrite_month(corrected, path, date(2025, 12, 15))
        assert_same_rows(
            partitions.summarize_partitions(spark, path),
            [
                ("a", 2025, 11, 1),
                ("a", 2025, 12, 2),
                ("b/c", None, None, 1),
                ("d", 2025, 12, 1),
            ],
        )
    assert get_other_month_mtimes() == original_mtimes
    one_month = partitions.read_partitioned(spark, path).filter("month = 12")
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(one_month)


def test_quarantine_preserves_raw_text_of_invalid_lines(spark, lake):
    # Synthetic corrupt file.
    text = 'event_id;visited\r\ne1;y\r\n\r\ne2;maybe\r\n"e3;n\r\ne4'
    files = create_input_df(
        spark, "partner_uploads", [{"upload_id": 7, "file_text": text}]
    )
    uploads.load_with_quarantine(files, lake)
    assert_same_rows(
        lake.table(uploads.QUARANTINE_TABLE).read(),
        [
            (7, 4, "bad_flag", "e2;maybe"),
            (7, 5, "malformed", '"e3;n'),
            (7, 6, "malformed", "e4"),
        ],
    )
    loaded = (
        lake.table(uploads.LOADED_TABLE)
        .read()
        .select("line_no", "event_id", "visited", "channel")
    )
    assert as_tuples(loaded) == [(2, "e1", True, None)]


def test_loads_all_lines_of_accepted_files_only(spark, lake, odd_rows):
    verdicts = jobs.upload_validation(spark, odd_rows, lake.root)
    assert verdicts.select("verdict").distinct().count() == 6
    assert_same_rows(
        lake.table(uploads.ACCEPTED_TABLE).read().groupBy("upload_id").count(),
        verdicts.filter("verdict = 'accepted'").select("upload_id", "n_lines"),
    )


def test_change_log_preserves_rows_and_loads_each_day_once(spark, lake, odd_rows):
    feed = read_input(spark, odd_rows, "funnel_changes")
    change_log = ChangeLog(lake)
    change_log.load(feed.filter(F.year("received_at") == 2025))
    change_log.load(feed)
    assert_same_rows(change_log.read().drop("batch_date"), feed)


def change(
    change_id: int, event_id: str, visitor_id: str | None, hour: int = 9
) -> dict:
    """Build a journey change record: an upsert, or a delete if `visitor_id` is None."""
    ts = datetime(2026, 1, 2, hour)
    row = dict(change_id=change_id, event_id=event_id, visitor_id=visitor_id)
    return row | dict(changed_at=ts, received_at=ts, is_deleted=visitor_id is None)


def read_stored_values(lake) -> set:
    tables = map(pq.read_table, Path(lake.root).rglob("*.parquet"))
    return {
        value
        for table in tables
        for column in table.columns
        for value in column.to_pylist()
    }


def test_change_log_skips_replays_and_rejects_new_rows_for_loaded_day(spark, lake):
    morning = change(1, "e1", "v")
    evening = change(2, "e2", "v", hour=18)
    change_log = ChangeLog(lake, "record")
    for _ in range(2):
        change_log.load(create_input_df(spark, "funnel_changes", [morning]))
    with pytest.raises(ValueError, match="on record without change 2"):
        change_log.load(create_input_df(spark, "funnel_changes", [morning, evening]))
    assert lake.batch_log("record").batch_ids() == [0]


def test_journey_table_skips_replays_shuffles_only_batches_and_purges(
    spark, lake, like_a_cluster
):
    table = changes.JourneyTable(lake)
    journeys = [
        dict(event_id="e1", visitor_id="gone"),
        dict(event_id="e2", visitor_id="here"),
    ]
    table.start(create_input_df(spark, "funnel_events", journeys))
    batches = {"first": change(1, "e1", "gone too"), "second": change(2, "e1", None)}
    for name in ("first", "second", "first"):
        table.merge(create_input_df(spark, "funnel_changes", [batches[name]]), name)
    assert table.versions.batches.batch_ids() == [0, 1]

    def find_shuffled_paths(node, is_shuffled=False) -> list[str]:
        if node.nodeName().startswith("Scan"):
            return [node.relation().location().rootPaths().toString()] * is_shuffled
        children = (node.children().apply(n) for n in range(node.children().size()))
        is_shuffled = is_shuffled or "Exchange" in node.nodeName()
        return [
            path
            for child in children
            for path in find_shuffled_paths(child, is_shuffled)
        ]

    shuffled_paths = find_shuffled_paths(
        table.read()._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert shuffled_paths and all("/batches/" in path for path in shuffled_paths)

    table.purge()
    assert not read_stored_values(lake) & {"gone", "gone too"}
    table.merge(create_input_df(spark, "funnel_changes", [batches["first"]]))
    assert as_tuples(table.read().select("visitor_id")) == [("here",)]


def test_retrying_interrupted_purge_removes_erased_ids_from_all_files(
    spark, lake, monkeypatch
):
    journeys = {"e1": "gone", "e2": "here", "e3": "here"}
    rows_by_table = {
        "funnel_events": [
            dict(event_id=key, visitor_id=visitor) for key, visitor in journeys.items()
        ],
        "funnel_changes": [change(1, "e1", None), change(2, "e2", None)],
        "site_hits": [
            dict(visitor_id=visitor) for visitor in ["gone"] * 30 + ["here", None]
        ],
        "payments": [dict(visitor_id="gone", amount_cents=500)],
        "referrals": [dict(referrer_id="gone", visitor_id="here")],
        "identity_links": [dict(visitor_id="here", other_visitor_id="gone")],
    }
    for name in erasure.TABLES:
        lake.table(name).replace(
            create_input_df(spark, name, rows_by_table.get(name, []))
        )
    original_replace = Table.replace

    def fail_on_payments(table, *args):
        if table.name == "payments":
            raise ConnectionError
        return original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", fail_on_payments)
        erasure.purge(lake)
    assert_same_rows(
        erasure.purge(lake).select(
            "table_name", "rows_removed", "rows_masked", "rows_after"
        ),
        zip(erasure.TABLES, [0] * 7, [0, 0, 0, 0, 0, 1, 0], [1, 2, 0, 2, 0, 1, 1]),
    )
    assert read_stored_values(lake) & {"gone", "here", 500} == {"here", 500}


def test_totals_handle_out_of_order_batches_compaction_and_missed_update(
    spark, lake, odd_rows, monkeypatch
):
    monkeypatch.setattr("tundish.sources.lake.COMPACT_BATCHES", 1)
    monkeypatch.setattr("tundish.sources.lake.COMPACT_SHARE", 0)
    feed = read_input(spark, odd_rows, "funnel_changes")
    first, second, third = split_by_arrival(feed, F.col("received_at"))
    totals = changes.OverviewTotals(lake)
    totals.start(read_input(spark, odd_rows, "funnel_events"))
    # Simulate a job failure after merging a batch but before updating the totals.
    totals.journeys.merge(third)
    totals.apply(second)
    totals.apply(first)
    assert_matches_definition(totals.read(), "incremental_overview", odd_rows)
    assert_matches_definition(totals.journeys.read(), "journey_upsert", odd_rows)


def test_star_schema_accounts_for_every_journey(spark, lake, data_dir):
    members = jobs.star_schema(spark, data_dir, lake.root)
    sql = """
        WITH facts AS (
            SELECT dimension, member, 1 AS n, converted_paid
            FROM (SELECT *, partner_id AS partner FROM funnel_events)
            UNPIVOT INCLUDE NULLS (member FOR dimension IN (channel, device, partner))
            UNION ALL SELECT 'partner', partner_id, 0, false FROM partners)
        SELECT dimension, member, partner_name, sum(n), count(*) FILTER (converted_paid)
        FROM facts LEFT JOIN partners ON dimension = 'partner' AND member = partner_id
        GROUP BY ALL"""
    assert_same_rows(members.drop("member_key"), run_query(data_dir, sql))
    assert (
        members.select("dimension", "member_key").dropna().distinct().count()
        == members.count()
    )
    assignments = lake.table(star.ASSIGNMENT_FACT).read()
    assert_same_rows(assignments, read_input(spark, data_dir, "ab_tests"))

    devices = lake.table("dim_device")
    devices.replace(devices.read().filter("member IS DISTINCT FROM 'mobile'"))
    with pytest.raises(ValueError, match="1 keys"):
        star.validate_star_schema(lake)


def test_extracts_include_only_known_partners_and_pseudonymize_visitors(
    spark, data_dir
):
    rows = as_tuples(
        jobs.partner_extracts(spark, data_dir, secret="made up for the test")
    )
    sql = """SELECT DISTINCT event_id, partner_id, visitor_id, channel, device, landing_date,
             funnel_stage FROM journeys SEMI JOIN partners USING (partner_id)"""
    expected = as_tuples(run_query(data_dir, sql, "journeys"))
    assert len(rows) == len(expected)
    pseudonyms = set()
    for row, source_row in zip(sorted(rows), sorted(expected)):
        assert row[:2] + row[3:] == source_row[:2] + source_row[3:]
        assert (row[2] is None) == (source_row[2] is None)
        if row[2] is not None:
            assert row[2] != source_row[2]
            pseudonyms.add((row[2], source_row[1:3]))
    tokens, visitors = map(set, zip(*pseudonyms))
    assert len(pseudonyms) == len(tokens) == len(visitors)


def test_persisted_extracts_require_secret_and_derive_tokens_from_it(
    spark, lake, odd_rows
):
    def generate_tokens(secret):
        df = jobs.partner_extracts(spark, odd_rows, lake.root, secret)
        return set(as_tuples(df.select("visitor_token").dropna()))

    with pytest.raises(ValueError, match="secret"):
        generate_tokens(None)
    # Dummy secrets, for testing only.
    first_tokens = generate_tokens("one")
    assert first_tokens == generate_tokens("one")
    assert first_tokens.isdisjoint(generate_tokens("two"))
    north_extract = extracts.read_extracts(
        spark, lake.path("partner_extracts/partner=north")
    )
    assert as_tuples(north_extract.select("partner_id").distinct()) == [("north",)]
