"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.storage.files import TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Local sessions fall back to the system temp directory. On a cluster it must be configured,
    because executors do not share a local disk.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    folder = _scoped_folder.get()
    if folder is None:
        cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, cache_key[1])
        folder = _application_folders[cache_key]
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block when the block exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files with an explicit schema."""
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))


def materialize(
    df: DataFrame, compression: str | None = None, **options: str
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch space.

    Parquet is used instead of ``checkpoint()`` because it allows column pruning downstream and
    gives the planner accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.options(**options).parquet(path, compression=compression)
    return read_parquet(df.sparkSession, df.schema, [path])
