"""Extract rows from a landing area: a tree of folders, each holding one delivery of workbooks or CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, nullifzero, when

from starmart.sources import listing
from starmart.sources.csv_files import decode_csv_files
from starmart.sources.exports import EMPTY_FILE_ERROR, to_landing_rows
from starmart.sources.tables import TEXT_COLUMNS
from starmart.sources.workbooks import decode_workbooks
from starmart.storage.files import get_input_uris_df
from starmart.storage.scratch import materialize
from starmart.storage.snapshot import save_result

DECODERS = {"xlsx": decode_workbooks, "csv": decode_csv_files}
DEFAULT_FORMAT_PRIORITY = ("xlsx", "csv")

# Sort key that puts extracted rows in source order.
FILE_ORDER = ("file_id", "folder", "file_name", "row_no")


@dataclass(frozen=True)
class ExtractResult:
    """The rows and file statuses extracted from a landing area.

    Attributes:
        rows: The landing table: each row's folder, format, source position and eight text columns.
        files: All files, with ``source_format`` set if selected as a source and ``problem`` set if rejected.
        formats: The requested formats, in priority order.
    """

    rows: DataFrame
    files: DataFrame
    formats: Sequence[str]

    def refused_files(self) -> DataFrame:
        """Return the rejected source files and the reason for each."""
        return self.files.filter(col("problem").isNotNull()).select(
            "folder", "file_id", "file_name", "problem"
        )

    def folders_without_source(self) -> DataFrame:
        """Return the folders that have no file in any of the requested formats."""
        error_message = (
            "no "
            + " or ".join(f"*.{file_format}" for file_format in self.formats)
            + " file"
        )
        folders = self.files.groupBy("folder").agg(
            count("source_format").alias("sources")
        )
        return folders.filter("sources = 0").select(
            "folder", lit(error_message).alias("problem")
        )


def extract(
    spark: SparkSession,
    root: str,
    formats: Sequence[str] = DEFAULT_FORMAT_PRIORITY,
    table_path: str | None = None,
) -> ExtractResult:
    """Read each folder using only the first of ``formats`` present in it.

    Fallback applies only when a format is absent: a folder with a corrupt workbook does not use its CSV files.
    ``root`` may also be a single file. Each file is decoded once into a table at ``table_path``,
    where its row 0 holds the file's status.
    """
    scan = listing.scan_files(spark, root)
    inventory = _select_source_formats(
        listing.get_file_metadata(get_input_uris_df(scan), root), formats
    )

    decoded_dfs = []
    for file_format in formats:
        sources = listing.add_file_metadata(
            scan.filter(col("_metadata.file_name").endswith(f".{file_format}")), root
        )
        if file_format != formats[0]:
            superseded = inventory.filter(
                (col("format") == file_format) & col("source_format").isNull()
            )
            sources = sources.join(superseded, "location", "left_anti")
        decoded_dfs.append(DECODERS[file_format](sources))
    landing_rows = save_result(
        to_landing_rows(reduce(DataFrame.unionByName, decoded_dfs)), table_path
    )

    # Spark lists empty files but never reads them, so they have no status row.
    file_statuses = landing_rows.filter("row_no = 0").select(
        "location", "row_no", "problem"
    )
    error_message = when(
        col("source_format").isNotNull() & col("row_no").isNull(), EMPTY_FILE_ERROR
    ).otherwise(col("problem"))
    return ExtractResult(
        rows=landing_rows.filter("row_no > 0").select(
            col("format").alias("source_format"), *FILE_ORDER, *TEXT_COLUMNS
        ),
        files=inventory.join(file_statuses, "location", "left").select(
            "folder",
            "file_id",
            "file_name",
            "source_format",
            error_message.alias("problem"),
        ),
        formats=formats,
    )


def _select_source_formats(files: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Set ``source_format`` on files in their folder's preferred format, and materialize the full listing."""
    files = files.withColumn(
        "preference", nullifzero(array_position(lit(list(formats)), col("format")))
    )
    folder_preferences = files.groupBy("folder").agg(
        F.min("preference").alias("preferred")
    )
    source_format = when(col("preference") == col("preferred"), col("format"))
    return materialize(
        files.join(folder_preferences, "folder").withColumn(
            "source_format", source_format
        )
    )
