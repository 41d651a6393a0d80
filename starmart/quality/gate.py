"""Quality gate between extraction and loading: each delivered folder is loaded in full or not at all."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
)

from starmart.functions.parsing import is_fractional
from starmart.operators.lookup import lookup_join
from starmart.plans.staging import rename_and_cast, has_date, stage
from starmart.sources.landing import ExtractResult
from starmart.storage.snapshot import save_result

OK = "ok"
# Reasons for blocking a folder, in order of precedence. The first that applies becomes its status.
REASONS = NO_SOURCE, BAD_FILE, NULL_INVOICE, FRACTIONAL_CUSTOMER = (
    "no_source",
    "bad_file",
    "null_invoice",
    "fractional_customer",
)


def find_blocking_errors(
    extracted: ExtractResult, day_first: bool = False, table_path: str | None = None
) -> DataFrame:
    """Save and return every folder, file and dated row that would block a load, with its ``reason`` and ``detail``."""
    row_reason = when(col("invoice_no").isNull(), NULL_INVOICE).when(
        is_fractional(col("customer_id")), FRACTIONAL_CUSTOMER
    )
    row_errors = (
        stage(extracted.rows, day_first)
        .select("folder", "file_id", "file_name", "row_no", row_reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    file_errors = extracted.refused_files().withColumn("reason", lit(BAD_FILE))
    folder_errors = extracted.folders_without_source().withColumn(
        "reason", lit(NO_SOURCE)
    )
    errors = row_errors.unionByName(file_errors, allowMissingColumns=True).unionByName(
        folder_errors, allowMissingColumns=True
    )
    return save_result(errors.withColumnRenamed("problem", "detail"), table_path)


def summarize_folder_status(
    extracted: ExtractResult, blocking_errors: DataFrame
) -> DataFrame:
    """Return one row per folder with its source format, file and row counts, and ``status``."""
    sources = extracted.files.groupBy("folder").agg(
        F.max("source_format").alias("source_format"),
        count("source_format").alias("source_files"),
    )
    counts = rename_and_cast(extracted.rows).groupBy("folder")
    counts = counts.agg(
        count("*").alias("rows_read"), count_if(has_date()).alias("rows_dated")
    )
    precedence = array_position(lit(list(REASONS)), col("reason"))
    statuses = blocking_errors.groupBy("folder").agg(
        min_by("reason", precedence).alias("status")
    )
    summary = sources.join(counts, "folder", "left").join(statuses, "folder", "left")
    return summary.fillna({"rows_read": 0, "rows_dated": 0, "status": OK})


def exclude_blocked_folders(df: DataFrame, blocking_errors: DataFrame) -> DataFrame:
    """Drop rows whose ``folder`` appears in the saved blocking errors."""
    return lookup_join(
        df, blocking_errors.select("folder").distinct(), ["folder"], "left_anti"
    )
