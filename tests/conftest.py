from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tallyhouse.frames import create_summary_df
from tallyhouse.session import build_session
from tallyhouse.settings import CONFIG_PREFIX
from tallyhouse.storage.warehouse import Warehouse
from tests.odd_shop import make_edge_case_shop
from tests.shop import Shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession far from UTC to expose any dependence on the session time zone."""
    conf = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # On small test data, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and tuples."""

    def create_df(ddl: str, records: list[tuple]):
        schema = StructType.fromDDL(ddl)
        return create_summary_df(
            spark, (dict(zip(schema.names, row)) for row in records), schema
        )

    return create_df


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_scans(tmp_path_factory) -> str:
    return make_edge_case_shop(tmp_path_factory.mktemp("odd"), seed=7).path


@pytest.fixture
def shop(tmp_path) -> Shop:
    return Shop(tmp_path / "scans")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides settings for the duration of one test."""
    original_conf = spark.conf.getAll

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            spark.conf.set(
                name if name.startswith("spark.") else CONFIG_PREFIX + name, str(value)
            )

    yield apply_settings
    for key, value in spark.conf.getAll.items():
        if key not in original_conf:
            spark.conf.unset(key)
        elif value != original_conf[key]:
            spark.conf.set(key, original_conf[key])
