import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.event_log import EventLog
from tremorlake.session import build_session
from tremorlake.sinks.lake import Lake


@pytest.fixture(scope="session")
def spark():
    """The session's time zone is far from UTC and has daylight saving, which must not matter."""
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = build_session(local_cores=min(os.cpu_count(), 8), settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def event_log(spark, tmp_path_factory):
    with EventLog(spark, tmp_path_factory.mktemp("events")) as log:
        yield log


@pytest.fixture(scope="module")
def results(request, spark, data_dir, event_log):
    """The future result on `data_dir` of each `query` that the module's selected tests ask for.

    On small tables a query mostly waits for its next Spark job, so several run side by side.
    """

    def run(query):
        with event_log.tagged(query.__name__):
            return query(spark, data_dir)

    tests = (item for item in request.session.items if item.module is request.module)
    queries = [
        test.callspec.params["query"] for test in tests if "query" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run, query) for query in dict.fromkeys(queries)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """A function that changes session settings for one test."""
    before = {}

    def change(values):
        for name, value in values.items():
            before.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_slices(settings):
    """Keep small shuffles in many partitions, as large ones would be."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )
