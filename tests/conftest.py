"""Shared Spark session and data directory fixtures."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from starmart.session import get_or_create_session
from tests import awkward
from tests.sessions import create_shuffle_session


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a time zone with daylight saving, which must not affect wall-clock timestamps."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/London",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny plans, for which the JVM's optimizing compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return get_or_create_session("local[*]", settings)


@pytest.fixture(scope="session")
def spread_spark(spark):
    """A Spark session that simulates large tables on a cluster: no broadcast joins and many partitions."""
    return create_shuffle_session(spark)


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """A Spark session that splits files of a few hundred bytes across multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """A copy of the small dataset with the edge-case rows from ``tests.awkward`` added."""
    return awkward.write_data_dir(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """The physical plan of every Parquet or CSV write during the test."""
    plans = []
    for method_name in ("parquet", "csv"):

        def capture_plan_and_write(
            writer,
            *args,
            original_write=getattr(DataFrameWriter, method_name),
            **options
        ):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            original_write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method_name, capture_plan_and_write)
    return plans
