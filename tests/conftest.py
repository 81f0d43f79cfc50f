import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shopstream.session import SINGLE_MACHINE_DEFAULTS
from tests.shapes import assert_scalable
from tests.tables import make_edge_case_tables, write_tables

_MAX_CONCURRENT_CASES = 5
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    settings = {
        **SINGLE_MACHINE_DEFAULTS,
        "spark.checkpoint.dir": str(root / "checkpoints"),
        # On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={root} {_FAST_JIT_OPTIONS}",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins to simulate lookup tables that are too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def scalable_writes(monkeypatch: pytest.MonkeyPatch) -> None:
    """Run `assert_scalable` on the query plan of every write, including intermediate tables and micro-batches."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)


@pytest.fixture(scope="session")
def outcomes() -> dict[Callable, dict[str, Future]]:
    return {}


@pytest.fixture
def together(
    request: pytest.FixtureRequest, outcomes: dict[Callable, dict[str, Future]]
) -> Callable:
    """Call `check(name)` for a test that is parametrized by `name`, and return the result.

    Small Spark jobs leave most cores idle, so the test's first case runs all selected cases
    concurrently in a thread pool. Each case then reports its own outcome.
    """

    def run(check: Callable[[str], object], name: str) -> object:
        test = request.function
        if test not in outcomes:
            selected_cases = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test
            ]
            with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
                outcomes[test] = {
                    case: pool.submit(check, case) for case in selected_cases
                }
        return outcomes[test][name].result()

    return run


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd_shop"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_shop"))
