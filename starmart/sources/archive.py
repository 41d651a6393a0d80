"""Restore a landing area from the archive table, which stores each delivered file as bytes."""

import sys
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.storage import files

# Pickle the writer by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack(archive: DataFrame, root: str) -> int:
    """Write each file's bytes, unchanged, into its folder under ``root``. Returns the number of files.

    Executors write through Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure).
    Names are encoded to prevent path traversal and to stop Spark from treating files as hidden.
    Writes are atomic and existing files are skipped, so tasks are safe to retry.
    """
    files.create_folder(archive.sparkSession, root)
    write_partition = partial(
        _write_files, files.to_arrow_uri(archive.sparkSession, root)
    )
    file_counts = archive.select(
        "file_id", "folder", "file_name", "file_bytes"
    ).mapInArrow(write_partition, "files bigint")
    return file_counts.agg(F.sum("files")).first()[0] or 0


def _encode_name(name: str) -> str:
    # Spark also ignores files whose names end in "._COPYING_".
    return quote(name, safe="").replace("._", ".%5F")


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for file_id, folder, name, content in zip(*batch.columns):
            path = f"{root}/folder={_encode_name(folder.as_py())}/{file_id.as_py()}~{_encode_name(name.as_py())}"
            if not file_system.get_file_info(path).is_file:
                _write_atomically(file_system, path, content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def _write_atomically(file_system: FileSystem, path: str, content: pa.Buffer) -> None:
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)
