from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from martwright.session import build_session
from martwright.sources.warehouse import Warehouse
from tests.worlds import SyntheticDataset, make_edge_case_dataset


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the time zone, so use one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_large_broadcasts(configure, monkeypatch) -> None:
    """Restrict broadcast joins so that a few dozen rows get the same query plans as millions would."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("martwright.sources.warehouse.BROADCAST_KEYS", 10)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def marketplace() -> str:
    """Return the path to a realistic marketplace dataset with about 2,000 orders."""
    return get_sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_marketplace() -> str:
    return get_sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return make_edge_case_dataset().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return SyntheticDataset().write(tmp_path_factory.mktemp("empty"))
