"""List files in the landing zone and parse metadata from their paths.

Files are ordered by path unless the name starts with a delivery number, as in ``17~export.csv``.
That number becomes the ``file_id`` and takes precedence. The rest of such a name is
percent-encoded, as are folders named ``folder=<name>``. As usual in Spark, names starting with
``_`` or ``.`` are ignored, so an upload can stay hidden until it is complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    try_url_decode,
    when,
)

from starmart.session import use_default_settings
from starmart.storage import files

# ``location`` is the path relative to the root, and ``format`` is the file extension.
_FILE_COLUMNS = ("location", "folder", "file_id", "file_name", "format")
_FILE_ID_PREFIX_PATTERN = r"\A(-?\d+)~"
_FOLDER_PREFIX_PATTERN = r"\Afolder="


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that list many small folders with one task per core instead of one per folder."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Return a recursive ``binaryFile`` scan of ``root``. Files are listed once, during this call."""
    if not files.exists(spark, root):
        raise FileNotFoundError(f"There is no landing area at {root}.")
    with use_default_settings(spark, get_listing_settings(spark)):
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(files.escape_glob(root))
        )


def get_file_metadata(uris_df: DataFrame, root: str) -> DataFrame:
    """Return the file metadata parsed from each ``uri``."""
    return _parse_file_uris(uris_df, root).select(*_FILE_COLUMNS)


def add_file_metadata(scan_df: DataFrame, root: str) -> DataFrame:
    """Add a ``file`` metadata struct to each row of a batch or streaming file scan."""
    parsed_df = _parse_file_uris(
        scan_df.withColumn("uri", col("_metadata.file_path")), root
    )
    return parsed_df.select(
        struct(*_FILE_COLUMNS).alias("file"),
        "location",
        "uri",
        "path",
        "length",
        "content",
    )


def _parse_file_uris(df: DataFrame, root: str) -> DataFrame:
    root_depth = files.to_uri_path(df.sparkSession, root).rstrip("/").count("/")
    # Match the root's scheme, host and folders. If the root is a file, its name is preserved.
    root_prefix_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+(?=/)){{0,{root_depth}}}/"
    raw_columns = {
        "folder": regexp_extract("location", r"(?s)\A(.*)/", 1),
        "file_name": substring_index("location", "/", -1),
        "format": regexp_extract("location", r"\.([^./]*)\z", 1),
    }
    decoded_columns = {
        "file_id": regexp_extract("file_name", _FILE_ID_PREFIX_PATTERN, 1).try_cast(
            "bigint"
        ),
        "file_name": _decode_name("file_name", _FILE_ID_PREFIX_PATTERN),
        "folder": _decode_name("folder", _FOLDER_PREFIX_PATTERN),
    }
    with_location_df = df.withColumn(
        "location", _percent_decode(regexp_replace("uri", root_prefix_pattern, ""))
    )
    return with_location_df.withColumns(raw_columns).withColumns(decoded_columns)


def _decode_name(column: str, prefix_pattern: str) -> Column:
    decoded = _percent_decode(regexp_replace(column, prefix_pattern, ""))
    return when(col(column).rlike(prefix_pattern), decoded).otherwise(col(column))


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
