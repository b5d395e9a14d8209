import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql.functions import array_join

from flightmart.session import build_session
from flightmart.sources.scratch import new_scratch_path
from flightmart.sources.store import Store
from tests.compare import collect_row_counts
from tests.tables import TABLES, append_parquet_files, generate_edge_case_tables

SHARED_FIXTURES = {"spark", "sample", "large_sample", "awkward", "empty"}
PER_TEST_FIXTURES = {"tmp_path", "target", "stored"}
OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Run a module's ``side_by_side`` tests in a thread pool, since each leaves most cores idle.

    Tests that use a fixture not listed above, such as ``monkeypatch``, still run serially.
    """
    if not _can_run_concurrently(pyfuncitem):
        return None
    if OUTCOME_KEY not in pyfuncitem.stash:
        get_fixture = pyfuncitem._request.getfixturevalue
        tests = [
            t
            for t in pyfuncitem.session.items
            if t.path == pyfuncitem.path and _can_run_concurrently(t)
        ]
        with ThreadPoolExecutor(5) as pool:
            for test in tests:
                test_dir = get_fixture("tmp_path_factory").mktemp("test")
                target = str(test_dir / "target")
                stored = partial(read_stored, get_fixture("spark"), target)
                overrides = {
                    "tmp_path": test_dir,
                    "target": target,
                    "stored": stored,
                } | _get_test_params(test)
                param_names = signature(test.obj).parameters
                arguments = [
                    overrides[name] if name in overrides else get_fixture(name)
                    for name in param_names
                ]
                test.stash[OUTCOME_KEY] = pool.submit(test.obj, *arguments)
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


def _can_run_concurrently(test) -> bool:
    fixtures = signature(test.obj).parameters.keys() - _get_test_params(test)
    is_marked = test.get_closest_marker("side_by_side") is not None
    return is_marked and fixtures <= SHARED_FIXTURES | PER_TEST_FIXTURES


def _get_test_params(test) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, which must not affect any result.

    Failed tasks are retried, as they would be on a cluster.
    """
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.driver.memory": "6g",
            # Tests run many tiny jobs, on which the JVM's optimising compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return append_parquet_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ())
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def n_scratch_tables(spark):
    """Return a function that counts the scratch tables the test has written but not cleaned up."""
    scratch_dir = Path(new_scratch_path(spark)).parent
    initial_paths = set(scratch_dir.glob("*"))
    return lambda: len(set(scratch_dir.glob("*")) - initial_paths)


@pytest.fixture
def stored(spark, target):
    return partial(read_stored, spark, target)


def read_stored(spark, target, table, *columns) -> list:
    """Read columns of a target table into a sorted list, joining ``failed_rules`` into a string."""
    df = Store(spark, target).read(table)
    if "failed_rules" in columns:
        df = df.withColumn("failed_rules", array_join("failed_rules", " "))
    sorted_rows = sorted(collect_row_counts(df, *columns).elements())
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows
