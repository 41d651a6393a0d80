"""Schemas and readers for the source tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Sales export header and the corresponding string columns in the landing table.
EXPORT_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
TEXT_COLUMNS = tuple(name.lower() for name in EXPORT_HEADER)

TEXT_SCHEMA = ", ".join(f"{name} string" for name in TEXT_COLUMNS)
LINES_SCHEMA = f"line_pos bigint, {TEXT_SCHEMA}"
FEED_SCHEMA = f"feed_pos bigint, batch_no int, received_at timestamp_ntz, {TEXT_SCHEMA}"
CATALOG_SCHEMA = "stockcode string, description string, category string"
ARCHIVE_SCHEMA = "file_id bigint, folder string, file_name string, file_bytes binary"
CRM_SCHEMA = (
    "record_id bigint, customerid string, changed_at timestamp_ntz, "
    "account_type string, country string, is_deleted boolean"
)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table: one row of raw strings per invoice line, uniquely keyed by ``line_pos``."""
    return _read_table(spark, data_dir, "invoice_lines")


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incremental invoice lines, delivered in numbered batches. Retried rows keep their ``feed_pos``."""
    return _read_table(spark, data_dir, "invoice_feed")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered files, with one row of binary content per file."""
    return _read_table(spark, data_dir, "landing_files")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product master data, with one row per stock code."""
    return _read_table(spark, data_dir, "product_catalog")


def crm_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CRM change log. Each record holds the full state of an account."""
    return _read_table(spark, data_dir, "crm_records")
