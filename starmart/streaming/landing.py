"""Stream CSV files from a landing area into the staging table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.logs import warn_if_any
from starmart.plans.staging import stage
from starmart.session import use_default_settings, create_local_dataframe
from starmart.sources.csv_files import decode_csv_files, is_large_file
from starmart.sources.exports import EMPTY_FILE_ERROR, to_landing_rows
from starmart.sources.landing import FILE_ORDER
from starmart.sources.listing import (
    get_file_metadata,
    get_listing_settings,
    add_file_metadata,
)
from starmart.sources.tables import TEXT_COLUMNS, TEXT_SCHEMA
from starmart.storage.files import escape_glob
from starmart.storage.snapshot import Snapshot, ensure_tables
from starmart.streaming.runtime import (
    StreamJob,
    create_foreach_batch_job,
    consume_new_file_uris,
)

log = logging.getLogger(__name__)

STAGING_TABLE = "staged_lines"
REFUSED_TABLE = "refused_files"
_LANDED_SCHEMA = (
    f"file_id bigint, folder string, file_name string, row_no bigint, {TEXT_SCHEMA}"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Ingest files regardless of modification time; by default Spark ignores files older than a week.
_FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
    "maxFileAge": "36500d",
}


def stage_arriving_files(spark: SparkSession, root: str, path: str) -> StreamJob:
    """Create a job that stages each new CSV file under ``root`` exactly once and records rejected files."""
    # Create an empty table up front so that it can be queried before the first file arrives.
    ensure_tables(
        spark,
        path,
        {
            STAGING_TABLE: lambda: stage(
                create_local_dataframe(spark, [], _LANDED_SCHEMA)
            )
        },
    )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_FILE_STREAM_OPTIONS)
    )
    with use_default_settings(spark, get_listing_settings(spark)):
        files = add_file_metadata(reader.load(escape_glob(root)), root)
        is_large = is_large_file(spark)
    file_stream = files.filter(~is_large).unionByName(
        files.filter(is_large).drop("content"), allowMissingColumns=True
    )

    def append_batch(snapshot: Snapshot, landing_df: DataFrame) -> None:
        snapshot.append(
            STAGING_TABLE,
            stage(landing_df.filter("row_no > 0").select(*FILE_ORDER, *TEXT_COLUMNS)),
        )
        rejected_files = landing_df.filter(col("problem").isNotNull()).select(
            "folder", "file_id", "file_name", "problem"
        )
        # Spark lists empty files but never reads them.
        listed_files = get_file_metadata(consume_new_file_uris(snapshot), root)
        empty_files = listed_files.join(
            landing_df.filter("row_no = 0"), "location", "left_anti"
        ).withColumn("problem", lit(EMPTY_FILE_ERROR))
        warn_if_any(
            log,
            "Refused files",
            snapshot.append(
                REFUSED_TABLE,
                rejected_files.union(empty_files.select(*rejected_files.columns)),
            ),
        )

    return create_foreach_batch_job(
        file_stream,
        path,
        append_batch,
        prepare=lambda batch_df: to_landing_rows(decode_csv_files(batch_df)),
    )
