"""Utilities for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from starmart.storage.files import TemporaryFolder, create_file
from starmart.storage.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
# At this size, arrays that use eight bytes per character fit in the CPU cache.
SLICE_BYTES = 128 << 10

_prepared_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set the Arrow batch size limit if it is not already configured.

    The upload is skipped if the package was imported from a ``--py-files`` archive, as executors already have it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId not in _prepared_app_ids and _PACKAGE_DIR.is_dir():
        path = f"{TemporaryFolder(spark, get_shared_folder(spark)).path}/starmart-{uuid.uuid4().hex}.zip"
        create_file(spark, path, _zip_package())
        sc.addPyFile(path)
        _prepared_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def to_valid_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD and nulls with empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def make_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
    bytes_per_row: int = 0,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of its input columns, the first of which must be text.

    Each slice holds about ``slice_bytes`` of text, or one longer text. ``bytes_per_row`` is added to each row's size.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy() + bytes_per_row
        chunks = chunk_by_size(sizes, slice_bytes)
        results = pa.concat_arrays(
            [func(*[column[chunk] for column in columns]) for chunk in chunks]
        )
        release_memory()
        return results

    return arrow_udf(apply_in_chunks, return_type)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that all rows with the same key are in one batch."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending:
        yield pending


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def lists_by_row(
    row_indices: np.ndarray, row_count: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group ``values`` into one list per row. The values must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
