"""Shared pytest fixtures for the Spark session and test data directories."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pulseward.sources.scratch import CHECKPOINT_SETTING
from tests import awkward_tables

_executor = ThreadPoolExecutor(6)
_case_futures: dict[str, Future] = {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a half-hour offset and DST, neither of which may affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    _executor.shutdown(cancel_futures=True)
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward_tables.SCHEMAS, [])
    )


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's ``side_by_side`` tests concurrently, submitting them all when the first is called.

    On tiny tables, Spark spends most of its time on single-threaded query planning.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if pyfuncitem.nodeid not in _case_futures:
        for item in pyfuncitem.session.items:
            if item.module is pyfuncitem.module and item.get_closest_marker(
                "side_by_side"
            ):
                _case_futures[item.nodeid] = _executor.submit(
                    item.function,
                    **_resolve_test_arguments(item, pyfuncitem.funcargs["request"])
                )
    _case_futures[pyfuncitem.nodeid].result()
    return True


def _resolve_test_arguments(
    item: pytest.Function, request: pytest.FixtureRequest
) -> dict[str, object]:
    """Resolve a test's parametrized values, isolated Spark session and temp directory, and session-scoped fixtures."""
    params = item.callspec.params if hasattr(item, "callspec") else {}
    per_test_args = params | {
        "spark": request.getfixturevalue("spark").newSession(),
        "tmp_path": request.getfixturevalue("tmp_path_factory").mktemp("case"),
    }
    arg_names = inspect.signature(item.function).parameters
    return {
        name: (
            per_test_args[name]
            if name in per_test_args
            else request.getfixturevalue(name)
        )
        for name in arg_names
    }
