"""Fixtures for the Spark session and test data directories."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from deskmill.session import build_session
from tests.hostile import write_edge_case_tables
from tests.planted import write_synthetic_tables
from tests.recording import event_log_settings, recorded
from tests.support import assert_matches_sql, sample_dir

# Tests run many short jobs, so limiting the JVM to the C1 JIT compiler is fastest.
TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    active_session = SparkSession.getActiveSession()
    log_settings = event_log_settings(tmp_path_factory.mktemp("events"))
    return active_session or build_session(
        "tests", settings=TEST_SETTINGS | log_settings
    )


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(
        sample_dir("sf0.001"), tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture(params=["data_dir", "hostile_dir"], ids=["sample", "hostile"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample tables and a copy with nulls, duplicates, skewed keys and edge-case rows."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def planted_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_synthetic_tables(spark, tmp_path_factory.mktemp("planted"))


@pytest.fixture(params=["data_dir", "planted_dir"], ids=["sample", "planted"])
def examples(request: pytest.FixtureRequest) -> str:
    """Parametrize over the sample tables and small synthetic tables with a known structure and edge-case rows."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Compare each selected ``case`` in a module with its reference SQL, yielding futures of the executed plans.

    Comparisons run concurrently because each spends most of its time waiting on small Spark jobs.
    """

    def compare(query: Callable, reference_sql: str, input_dir: str) -> list[str]:
        with recorded(spark) as recording:
            assert_matches_sql(query(spark, input_dir), input_dir, reference_sql)
        return recording.plans

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, *case[:2], request.getfixturevalue(case[2]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
