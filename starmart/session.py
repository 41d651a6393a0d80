"""Helpers for creating and configuring Spark sessions and running independent actions concurrently."""

import contextvars
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8
_MIN_PARTITION_BYTES = 512 * 1024
_SCAN_TASKS_PER_CORE = 3
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every batch reruns the same plans, which generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("starmart").config(map=_SESSION_SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``10MB`` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int, working_set_bytes: int = 0
) -> int:
    """Estimate the partition count for a shuffle that adaptive query execution cannot size.

    The row-based estimate is capped at ``get_shuffle_partitions``. If the tasks sort or hash a total of
    ``working_set_bytes``, the count is raised as needed to keep each within the advisory partition size.
    """
    target_partition_bytes = max(
        get_conf_bytes(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"),
        _MIN_PARTITION_BYTES,
    )
    return max(
        min(row_count // rows_per_task + 1, get_shuffle_partitions(spark)),
        working_set_bytes // target_partition_bytes + 1,
    )


def get_balanced_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that split scans into several tasks per core.

    With Spark's default of one task per core, a single extra file can double a stage's runtime.
    """
    return {
        "spark.sql.files.minPartitionNum": str(
            _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which unlike a list of rows needs no Python workers to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently for each of a few items, so that small jobs share the cluster.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument steps using ``map_concurrently``."""
    return map_concurrently(spark, lambda step: step(), steps)


def memoize_step(step: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize a step shared by concurrent actions. The first caller runs it, and the others get the cached result."""
    lock, cached_step = Lock(), cache(step)

    def get_result() -> Result:
        with lock:
            return cached_step()

    return get_result
