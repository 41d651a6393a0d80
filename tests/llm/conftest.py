"""Shared corpus and Spark session fixtures for the corpus operator tests."""

import os

import pytest

from starmart.llm.runtime import prepare_session
from tests.llm import corpora


@pytest.fixture(scope="session")
def corpus_spark(spark):
    """A Spark session with few partitions and small Arrow batches, so groups and files span multiple batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    prepare_session(session)
    return session


@pytest.fixture(scope="session")
def cluster_spark(corpus_spark):
    """Like ``corpus_spark``, with auto-broadcast and partition coalescing disabled to simulate large tables."""
    session = corpus_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """The small corpus plus ``corpora.EDGE_CASE_ROWS`` and columns that collide with the operators' column names."""
    return corpora.write_data_dir(small_dir, tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Empty tables with the same schemas as those in ``odd_dir``."""
    return corpora.write_data_dir(
        small_dir, tmp_path_factory.mktemp("empty_corpus"), is_empty=True
    )
