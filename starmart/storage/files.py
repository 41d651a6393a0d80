"""File utilities for any Hadoop file system that Spark can resolve."""

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables are often written in full, and zstd output is a third smaller than Snappy's.
COMPRESSION = "zstd"
# Delta encoding stores increasing positions very compactly, but not all Parquet readers support it.
DELTA_ENCODING = {"parquet.writer.version": "v2"}

_PART_FILE = re.compile(r"part-\d+-[0-9a-f-]{36}.*\.parquet")
_written_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path without its scheme and host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that Arrow file systems accept."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return re.sub(
        r"^s3[an]:",
        "s3:",
        file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each Spark Parquet part file directly in a folder, keyed by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in file_system.listStatus(hadoop_path)
    }
    return {name: size for name, size in sizes.items() if _PART_FILE.fullmatch(name)}


def get_input_files(scan_df: DataFrame) -> list[str]:
    """Fetch ``scan_df.inputFiles()`` from the JVM in one call instead of one call per file."""
    mapper = scan_df.sparkSession._jvm.com.fasterxml.jackson.databind.ObjectMapper()
    return json.loads(mapper.writeValueAsString(scan_df._jdf.inputFiles()))


def get_input_uris_df(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including empty files.

    The JVM parallelizes its cached file listing, which keeps it out of both Python and the query plan.
    """
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(input_files)
    ).rdd()
    java_dataset = spark._jsparkSession.createDataset(
        uris_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_file``."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    folder, _, name = path.rpartition("/")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


def write_new_folder(df: DataFrame, parent: str, prefix: str = "") -> str:
    """Write a DataFrame as Parquet to a uniquely named folder and return the folder name."""
    name = f"{prefix}{uuid.uuid4().hex}"
    _written_folders.add(f"{parent}/{name}")
    df.write.parquet(f"{parent}/{name}", compression=COMPRESSION)
    return name


def was_written_by_this_process(path: str) -> bool:
    """Return whether this process wrote the file with ``write_new_folder``."""
    folder, _, name = path.rpartition("/")
    return folder in _written_folders and bool(_PART_FILE.fullmatch(name))


def remove_written_file(spark: SparkSession, path: str) -> None:
    """Delete a file written by this process, removing its folder's ``_SUCCESS`` marker first."""
    if not was_written_by_this_process(path):
        raise PermissionError(f"{path} was not written by this process.")
    for path_to_delete in (f"{path.rpartition('/')[0]}/_SUCCESS", path):
        file_system, hadoop_path = _resolve_hadoop_path(spark, path_to_delete)
        file_system.delete(hadoop_path, False)


class TemporaryFolder:
    """A uniquely named temporary folder. An instance can only delete the folder it created.

    The folder is deleted by ``remove()``, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._file_system, hadoop_path = _resolve_hadoop_path(
            spark, f"{parent}/starmart-{uuid.uuid4().hex}"
        )
        self._location = self._file_system.makeQualified(hadoop_path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path: str = self._location.toString()

    def remove(self) -> None:
        """Delete the folder and all its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
