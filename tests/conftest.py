from collections.abc import Callable, Iterator
from operator import attrgetter

import pytest
from pyspark.sql import SparkSession

from modelyard.session import CHECKPOINT_DIR_KEY, build_session
from modelyard.sources.model_store import ModelStore
from modelyard.sources.tables import Table
from tests.awkward import write_edge_case_tables
from tests.support import Stopped, get_sample_data_dir

# The tests run many short-lived code paths, which suits the JVM's C1 compiler best.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "modelyard-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_chunks(configure) -> None:
    """Spread small inputs over many shuffle partitions to mimic a large job on a cluster."""
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_after(monkeypatch) -> Callable[[str, int], None]:
    """``stop_after(table, n)`` injects a single failure right after the table's n-th commit."""

    def inject_failure(table_name: str, n: int = 1) -> None:
        remaining_commits = n

        def wrap_write(write_fn, get_table):
            def write_then_stop(writer, *args):
                nonlocal remaining_commits
                result = write_fn(writer, *args)
                if get_table(writer).path.endswith(f"/{table_name}"):
                    remaining_commits -= 1
                    if remaining_commits == 0:
                        raise Stopped(table_name)
                return result

            return write_then_stop

        for method in ("_write", "append_records"):
            monkeypatch.setattr(
                Table, method, wrap_write(getattr(Table, method), lambda table: table)
            )
        monkeypatch.setattr(
            ModelStore, "claim", wrap_write(ModelStore.claim, attrgetter("table"))
        )

    return inject_failure
