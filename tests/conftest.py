"""Shared fixtures for the Spark session, input directories and query results."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from linkweave import session
from linkweave.sources.workspace import Workspace
from tests import made_up_wiki

# Force large-scale query plans on small inputs: no automatic broadcasts, many tasks, salted keys.
AT_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    session.MIN_ROWS_PER_TASK: 50,
    session.MAX_ROWS_PER_KEY: 8,
}
CONCURRENT_QUERIES = 5
RESULT_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    spark_session = session.build_session("local[*]", conf)
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with session.settings(spark, AT_SCALE_CONF):
        yield


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def roots(tmp_path_factory) -> dict[str, str]:
    """Map each value of the ``tables`` test parameter to its input directory."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return {
        "small": os.path.join(data_dir, "sf0.001"),
        "medium": os.path.join(data_dir, "sf0.01"),
        "odd": made_up_wiki.write(
            tmp_path_factory.mktemp("odd"), made_up_wiki.make_edge_case_tables(seed=1)
        ),
        "empty": made_up_wiki.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def root(roots: dict[str, str], tables: str) -> str:
    return roots[tables]


@pytest.fixture(scope="module")
def running_queries(request, spark, roots) -> Iterator[dict[tuple, Future]]:
    """Start the queries of a module's selected tests concurrently, since each leaves cores idle."""

    def run_query(query: Callable, tables: str) -> DataFrame:
        isolated_spark = spark.newSession()
        with session.settings(isolated_spark, AT_SCALE_CONF if tables == "odd" else {}):
            result_df = query(isolated_spark, roots[tables])
            return isolated_spark.createDataFrame(result_df.toArrow(), result_df.schema)

    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    running_queries: dict[tuple, Future], query: Callable, tables: str
) -> DataFrame:
    """Return the result of ``query`` on ``tables``. The edge-case tables use ``AT_SCALE_CONF``."""
    return running_queries[query, tables].result()


@pytest.fixture(scope="module")
def side_by_side(request, spark, tmp_path_factory) -> None:
    """Run a module's tests up front in a thread pool if they need only a session and a workspace.

    Each test gets its own session and workspace. Tests that monitor the whole Spark application
    opt out with the ``alone`` marker.
    """

    def run_test(
        test: pytest.Function, params: dict, fixture_names: set[str], workspace_dir: str
    ) -> None:
        isolated_spark = spark.newSession()
        fixtures = {
            "spark": isolated_spark,
            "at_scale": None,
            "workspace": Workspace(isolated_spark, workspace_dir),
        }
        with session.settings(
            isolated_spark, AT_SCALE_CONF if "at_scale" in fixture_names else {}
        ):
            test.obj(**params, **{name: fixtures[name] for name in fixture_names})

    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        for test in request.session.items:
            if test.module is not request.module or test.get_closest_marker("alone"):
                continue
            params = test.callspec.params if hasattr(test, "callspec") else {}
            fixture_names = (
                inspect.signature(test.obj).parameters.keys() - params.keys()
            )
            if {"spark"} <= fixture_names <= {"spark", "at_scale", "workspace"}:
                workspace_dir = str(tmp_path_factory.mktemp("test") / "workspace")
                test.stash[RESULT_FUTURE_KEY] = pool.submit(
                    run_test, test, params, fixture_names, workspace_dir
                )


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the outcome of a test already run by :func:`side_by_side` instead of rerunning it."""
    if RESULT_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[RESULT_FUTURE_KEY].result()
    return True
