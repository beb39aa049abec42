"""Shared fixtures for Spark sessions, datasets and job results."""

import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from itemlens import settings
from itemlens.session import get_session
from tests import odd_catalogue
from tests.support import Dataset

# Thresholds low enough that a few hundred rows exercise the large-table code paths.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES.key: "256",
    settings.DICTIONARY_ROWS.key: "2",
    settings.TASK_ROWS.key: "60",
    settings.TILE_ROWS.key: "64",
    settings.COMPACT_AFTER.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that whole jobs run on",
    )
    parser.addoption(
        "--tight-limits",
        action="store_true",
        help="run whole jobs by their routes for large tables",
    )


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session with low thresholds that force the large-table code paths."""
    session = spark.newSession()
    for key, value in TIGHT_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "tight"])
def either(request):
    """Run a test against both the small-table and large-table code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def datasets(request, spark, tmp_path_factory):
    return {
        "sample": Dataset(
            os.path.join(
                os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset")
            )
        ),
        "made-up": odd_catalogue.build(str(tmp_path_factory.mktemp("catalogue"))),
    }


@pytest.fixture(scope="module")
def data(request, datasets):
    """Return the sample dataset, unless the test requests the synthetic one."""
    return datasets[getattr(request, "param", "sample")]


@pytest.fixture
def own_data(tmp_path):
    """Return an empty temporary dataset for the test to populate."""
    return Dataset(str(tmp_path / "data"))


@pytest.fixture(scope="module")
def sql(data):
    """Yield a function that runs DuckDB SQL against the tables in ``data``."""
    with duckdb.connect() as connection:
        data.register(connection)
        yield lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="session")
def running_jobs(request, spark, tight, datasets):
    """Submit the jobs of all selected tests to a thread pool, since one small job cannot saturate the cores."""
    session = tight if request.config.getoption("--tight-limits") else spark

    def run_job(job, data):
        return job(session, data.folder).toArrow()

    test_params = (
        test.callspec.params
        for test in request.session.items
        if "result" in test.fixturenames
    )
    job_keys = dict.fromkeys(
        (params["job"], datasets[params.get("data", "sample")])
        for params in test_params
    )
    pool = ThreadPoolExecutor(4)
    yield {key: pool.submit(run_job, *key) for key in job_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job, data, running_jobs):
    """Return the output of the test's ``job`` on ``data`` as an Arrow table."""
    return running_jobs[job, data].result()
