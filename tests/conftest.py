"""Shared Spark session and test data fixtures."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.helpers import large_data_paths, write_source_table
from tillroll.schemas import SOURCE_TABLES
from tillroll.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.driver.memory": "4g",
        # On small data, JIT compilation time matters more than the speed of the compiled code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillroll-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SOURCE_TABLES:
        write_source_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def tables(small_tables, medium_tables, awkward_tables, empty_tables) -> dict[str, str]:
    """Map dataset names to source table directories, for tests that run on several datasets."""
    return {
        "small": small_tables,
        "medium": medium_tables,
        "large": _get_sample_data_dir("sf0.1"),
        "awkward": awkward_tables,
        "empty": empty_tables,
    }


@pytest.fixture(scope="module")
def concurrent_runs(request, tmp_path_factory) -> dict[pytest.Item, Future]:
    """Run a module's `concurrent` tests in parallel, since one small test leaves most cores idle.

    These tests must not change settings and may only take parameters, `tmp_path` and shared fixtures.
    """

    def resolve_arg(test: pytest.Function, name: str) -> object:
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        if name == "tmp_path":
            return tmp_path_factory.mktemp(test.originalname)
        return request.getfixturevalue(name)

    futures = {}
    with ThreadPoolExecutor(6) as pool:
        for test in request.session.items:
            if (
                test.module is request.module
                and request.fixturename in test.fixturenames
            ):
                params = inspect.signature(test.function).parameters
                futures[test] = pool.submit(
                    test.function, *[resolve_arg(test, name) for name in params]
                )
    return futures


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report a `concurrent` test's result from its future instead of running it again."""
    if "concurrent_runs" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["concurrent_runs"][pyfuncitem].result()
    return True


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_data_paths(spark):
        yield
