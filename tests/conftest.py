"""Shared fixtures for the Spark session and input table directories."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from closecall.session import build_session
from tests.building import append_input_file
from tests.comparing import get_sample_dir
from tests.odd_exchange import TABLE_SPECS, EdgeCaseExchange


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A half-hour UTC offset with DST exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def several_partitions(configure) -> None:
    """Disable AQE partition coalescing, which would hide partitioning bugs on small inputs."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def run_plan(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Run a plan against a temporary directory populated with the given rows for each table."""

    def run(plan: Callable, **tables: list[dict]) -> DataFrame:
        data_dir = tmp_path_factory.mktemp("tables")
        specs = {spec.name: spec for spec in TABLE_SPECS}
        for name, rows in tables.items():
            append_input_file(data_dir, specs[name], rows)
        return plan(spark, str(data_dir))

    return run


@pytest.fixture(scope="session")
def exchange() -> EdgeCaseExchange:
    return EdgeCaseExchange(seed=1)


@pytest.fixture(scope="session")
def odd_tables(exchange, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("odd")
    for spec in TABLE_SPECS:
        append_input_file(data_dir, spec, exchange.rows(spec))
    return data_dir


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in TABLE_SPECS:
        append_input_file(data_dir, spec, [])
    return data_dir


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_sample_dir("sf0.001")
