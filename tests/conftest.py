"""Shared fixtures, including the Spark session and test directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from lakepost.files import Location
from lakepost.plans import tables
from lakepost.session import SMALL_INPUT_SETTING, create_local_session
from lakepost.sinks.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Tests run many short queries, which the JVM's optimising JIT compiler only slows down.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # An unusual UTC offset with daylight saving exposes results that depend on the time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.log.level": "OFF",
    }
    return create_local_session(8, settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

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
def sliced(configure) -> None:
    """Set the small-input threshold to zero so that every input is split across tasks."""
    configure(SMALL_INPUT_SETTING, "0")


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Make the n-th commit from now fail once, after all of its files have been written."""
    original_publish = Location.publish

    def inject_failure(n: int = 1) -> None:
        countdown = iter(range(n - 1, -1, -1))

        def failing_publish(location: Location, content: bytes) -> None:
            if next(countdown, None) == 0:
                raise InterruptedError("stopped by the test")
            original_publish(location, content)

        monkeypatch.setattr(Location, "publish", failing_publish)

    return inject_failure


@pytest.fixture
def new_stores(monkeypatch: pytest.MonkeyPatch) -> list[Store]:
    """Capture the stores that predefined jobs create during the test, in order."""
    created_stores = []
    original_new_store = tables.new_store

    def new_store_spy(spark: SparkSession, job: str) -> Store:
        created_stores.append(original_new_store(spark, job))
        return created_stores[-1]

    monkeypatch.setattr(tables, "new_store", new_store_spy)
    return created_stores
