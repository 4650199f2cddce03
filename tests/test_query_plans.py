"""Test the physical plan properties that jobs need in order to run at scale."""

from __future__ import annotations

import inspect
import re

import pytest

from tests.support import assert_same_rows, get_physical_plan, run_query
from tundish.catalog import discover_jobs
from tundish.journeys import read_journeys
from tundish.reports import conversion
from tundish.sources.replay import Replay

MODEL_FITTING_MODULES = ("tundish.models.jobs", "tundish.people.jobs")
READ_ONLY_JOBS = [
    name
    for name, job in discover_jobs().items()
    if "out" not in inspect.signature(job).parameters
    and job.__module__ not in MODEL_FITTING_MODULES
]


@pytest.fixture(autouse=True)
def whole_plans(configure, like_a_cluster):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_enrichment_uses_no_shuffle_or_python_udf(spark, sample):
    assert not re.search(
        "Exchange|Python", get_physical_plan(read_journeys(spark, sample))
    )


def test_overview_reads_five_columns_and_shuffles_only_partial_aggregates(
    spark, sample
):
    plan = get_physical_plan(conversion.overview(read_journeys(spark, sample)))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 5


def test_dropoff_filter_is_pushed_down_to_silver_scan(spark, sample, lake):
    silver = lake.table("silver").store(read_journeys(spark, sample))
    assert "PushedFilters: [IsNotNull(dropped_at)]" in get_physical_plan(
        conversion.dropoff(silver)
    )


@pytest.mark.parametrize("job", ["visit_sessions", "multi_touch_attribution"])
def test_unused_page_url_column_is_pruned(spark, sample, job):
    assert "page_url" not in get_physical_plan(discover_jobs()[job](spark, sample))


@pytest.mark.parametrize("arrival", ["received_at", None])
def test_replay_batches_are_written_without_sorting(spark, odd_rows, lake, arrival):
    Replay(lake, odd_rows, "site_hits", arrival)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    staged = spark.read.parquet(lake.path("waiting/site_hits"))
    assert staged.select("delivery").distinct().count() == 3
    assert_same_rows(staged.drop("delivery"), run_query(odd_rows, "FROM site_hits"))


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_read_only_jobs_avoid_cross_joins_and_row_wise_udfs(spark, odd_rows, job):
    plan = get_physical_plan(discover_jobs()[job](spark, odd_rows))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "job",
    [
        "full_refresh",
        "journey_upsert",
        "star_schema",
        "upload_ingest",
        "stream_visitor_stage",
        "conversion_propensity",
        "identity_stitching",
    ],
)
def test_write_jobs_avoid_cross_joins_and_row_wise_udfs(
    spark, odd_rows, monkeypatch, job
):
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan(df):
        if not df.isStreaming:
            plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    capture_plan(discover_jobs()[job](spark, odd_rows))
    assert len(plans) > 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
