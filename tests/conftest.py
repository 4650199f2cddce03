from __future__ import annotations

import pytest

from tests import awkward
from tests.support import get_sample_dir
from tundish.operators.skew import HOT_KEY_THRESHOLD_CONF
from tundish.session import build_session
from tundish.sources.lake import Lake

TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            **TEST_SPARK_CONF,
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Low enough that small tables contain both hot and non-hot keys.
            HOT_KEY_THRESHOLD_CONF: "25",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_rows(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("odd"), awkward.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory) -> str:
    experiments = awkward.generate_edge_case_tables(seed=1)["experiments"]
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), {"experiments": experiments}
    )


@pytest.fixture(params=["sample", "odd_rows"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure) -> None:
    """Simulate a cluster by keeping small data in many partitions and forcing shuffle joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
