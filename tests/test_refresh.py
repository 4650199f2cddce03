from __future__ import annotations

import logging
import re
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import as_tuples, assert_same_rows, run_query
from tundish import cli
from tundish.plans import jobs, layers
from tundish.plans.refresh import TABLES, audit_tables, log_findings, refresh
from tundish.sources.inputs import INPUT_COLUMNS
from tundish.sources.lake import Table

JOURNEYS_CSV = f"""{",".join(INPUT_COLUMNS["funnel_events"])},note
e1,v1,P1,"mail, weekly",NA,mobile,2025-01-01,True,False,,False,,False,,,,,first
e2,v2,P1,referral,US,desktop,2025/01/01,yes,1,2025-01-02,T,2025-01-05,Y,2025-01-15,,,,
e3,v3,P1,referral,US,mobile,n/a,True,False,,True,2025-01-05,False,,,,,
"""
ASSIGNMENTS_CSV = """visitor_id,test_name,variant,converted
v1,price,control,no
v2,price,treatment,yes
"""


@pytest.fixture
def deliveries(tmp_path):
    paths = [tmp_path / "journeys.csv", tmp_path / "assignments.csv"]
    for path, text in zip(paths, (JOURNEYS_CSV, ASSIGNMENTS_CSV)):
        path.write_text(text)
    return paths


@pytest.fixture
def run(spark, deliveries, lake):
    return partial(refresh, spark, *map(str, deliveries), lake.root)


def versions(lake) -> list[int]:
    return [lake.table(name).current().version for name in TABLES]


def test_refresh_builds_exports_and_reports(run, lake, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tundish"):
        report = as_tuples(run())
    assert ("silver_funnel", None, None, 3.0) in report
    assert ("order_violations", None, None, 1.0) in report
    assert ("best_channel_device", "referral", "desktop", 100.0) in report
    assert "silver_funnel: 3 rows, 1 trials without a signup" in caplog.messages
    assert "gold_funnel_overview: stored 2 rows" in caplog.messages

    assert "note" in lake.table("bronze_funnel_events").read().columns
    (ingested_at,) = {
        ts for row in as_tuples(audit_tables(lake)) for ts in row[2:] if ts
    }
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", ingested_at)
    export_path = (
        tmp_path / "lake/exports/gold_funnel_overview/gold_funnel_overview.csv"
    )
    assert export_path.read_text().splitlines() == [
        ",".join(layers.OVERVIEW.read(lake).columns),
        "referral,P1,2,1,2,1,50.0,200.0,50.0,50.0",
        '"mail, weekly",P1,1,0,0,0,0.0,,,0.0',
    ]
    assert_same_rows(run("later"), report)


def test_refresh_resumes_from_failed_gold_table(run, lake, monkeypatch):
    expected = as_tuples(run("first"))
    original_replace = Table.replace

    def fail_on_timing(table, df, label=None):
        if table.name == layers.TIMING.table:
            raise ConnectionError
        return original_replace(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace", fail_on_timing)
        run("second")
    assert versions(lake) == [1, 1, 1, 1, 1, 0, 1]
    assert_same_rows(run("second"), expected)
    assert versions(lake) == [1] * 7
    for table in map(lake.table, TABLES):
        assert_same_rows(lake.spark.read.parquet(table.path), table.read())


def test_input_may_omit_unused_columns_and_findings_are_logged(
    run, lake, deliveries, caplog
):
    deliveries[0].write_text(
        "\n".join(line.rsplit(",", 4)[0] for line in JOURNEYS_CSV.splitlines())
    )
    assert ("silver_funnel", None, None, 3.0) in as_tuples(run())
    assert len(lake.table("bronze_funnel_events").read().columns) == 15
    with caplog.at_level(logging.INFO, "tundish"):
        log_findings(lake)
    assert "price converts 0.0% in control and 100.0% in treatment" in caplog.messages


def test_catalog_reflects_current_schema_and_rows_after_each_run(spark, lake, odd_rows):
    report = jobs.catalog_publish(spark, odd_rows, lake.root, "published").collect()
    row_counts = dict(as_tuples(run_query(odd_rows, "FROM table_sizes", "table_sizes")))
    run_timestamps = {1: jobs.FIRST_RUN_TIMESTAMP, 2: jobs.SECOND_RUN_TIMESTAMP}
    for row in report:
        is_gold = row.table_name.startswith("gold")
        assert row.n_rows == row.path_rows and (
            is_gold or row.n_rows == row_counts[row.table_name]
        )
        assert row.stamp == (None if is_gold else run_timestamps[row.run_no])
    bronze_runs = [
        row.run_no for row in report if row.table_name == "bronze_funnel_events"
    ]
    assert (bronze_runs.count(1), bronze_runs.count(2)) == (15, 18)
    for name in TABLES:
        table = pq.read_table(lake.table(name).path)
        columns = [
            (n, c, table[c].null_count) for n, c in enumerate(table.column_names, 1)
        ]
        latest = (row for row in report if (row.run_no, row.table_name) == (2, name))
        assert (
            sorted((row.position, row.column_name, row.n_nulls) for row in latest)
            == columns
        )


def test_changed_files_are_reloaded_with_same_run_timestamp(run, lake, deliveries):
    assert run("stamp", stop_after=layers.SILVER) is None
    deliveries[0].write_text(JOURNEYS_CSV + JOURNEYS_CSV.splitlines()[-1])
    run("stamp", stop_after=layers.SILVER)
    assert lake.table(layers.SILVER).read().count() == 4
    assert lake.table(layers.OVERVIEW.table).current() is None


def test_invalid_boolean_fails_refresh_and_leaves_silver_unchanged(
    run, lake, deliveries
):
    run("first", stop_after=layers.SILVER)
    # Inject a synthetic invalid boolean value.
    deliveries[0].write_text(JOURNEYS_CSV.replace("yes", "maybe"))
    with pytest.raises(Exception, match="visited is not a boolean: maybe"):
        run("second")
    assert as_tuples(audit_tables(lake, [layers.SILVER])) == [
        (layers.SILVER, 3, "first", "first")
    ]


def test_command_line(spark, deliveries, sample, tmp_path, configure, capsys):
    configure({"spark.sql.session.timeZone": "UTC"})
    cli.main(["list"])
    assert "funnel_overview" in capsys.readouterr().out
    cli.main(
        [
            "refresh",
            *map(str, deliveries),
            str(tmp_path / "out"),
            "--database",
            "nightly",
        ]
    )
    assert "best_experiment" in capsys.readouterr().out
    assert spark.table("nightly.silver_funnel").count() == 3
    cli.main(["run", "arm_stats", sample, "--save", str(tmp_path / "arms")])
    assert "conversion_rate" in spark.read.parquet(str(tmp_path / "arms")).columns
    with pytest.raises(SystemExit):
        cli.main(["run", "arm_stats", sample, "--out", str(tmp_path / "unused")])
