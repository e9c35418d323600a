import os
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from martworks.session import build_session
from martworks.sources.schemas import SCHEMAS
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir, awkward.make_tables(seed=1))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    awkward.write_tables(data_dir, {name: [] for name in SCHEMAS})
    return str(data_dir)


@pytest.fixture
def written(monkeypatch) -> dict[Path, str]:
    """Capture the physical plan of each Parquet write in the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, location: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan()
        plans[Path(urlparse(location).path)] = plan.toString()
        original_write(writer, location)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
