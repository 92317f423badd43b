"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from showtally import Sources
from showtally.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # On small test data, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.crossJoin.enabled": "false",
        # Results must not depend on the session time zone. This one has a DST gap on 2024-03-10.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("showtally tests", "local[8]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples_dir) -> str:
    return str(samples_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir) -> str:
    return str(samples_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    """Return a factory that builds ``Sources`` from rows by table name. Omitted tables are empty."""

    def make_sources(**tables: list[tuple]) -> Sources:
        return Sources.parquet(
            spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
        )

    return make_sources


@pytest.fixture
def set_option(spark):
    """Yield a function that sets session options. The original values are restored on teardown."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
