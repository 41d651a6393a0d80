"""Jobs for each pipeline step, from a data directory's landing table to the star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.metrics import ObservedDataFrame
from starmart.operators.ordering import (
    add_row_numbers_to_sorted,
    range_partition_and_sort,
)
from starmart.plans import facts
from starmart.plans.audit import audit, audit_metrics
from starmart.plans.dimensions import CUSTOMER, DATE, PRODUCT, SOURCE_ORDER, TIME
from starmart.plans.enrichment import enrich, read_lines
from starmart.plans.staging import rename_and_cast, drop_undated, stage
from starmart.sources import tables
from starmart.storage.snapshot import save_result

log = logging.getLogger(__name__)


def _read_typed_lines_with_metrics(
    spark: SparkSession, data_dir: str, *metric_names: str
) -> ObservedDataFrame:
    return ObservedDataFrame(
        rename_and_cast(tables.invoice_lines(spark, data_dir)),
        {name: audit_metrics()[name] for name in metric_names},
    )


def staged_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lines that have a valid date using the staging schema. Log the read and dropped row counts."""
    observed = _read_typed_lines_with_metrics(
        spark, data_dir, "rows_read", "rows_dropped"
    )
    result = save_result(drop_undated(observed.rows), output)
    log.info("Staging: %s", observed.figures())
    return result


def enriched_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the staged lines with derived columns. Log the counts of cancelled lines and filled customer ids."""
    observed = _read_typed_lines_with_metrics(
        spark, data_dir, "cancelled_lines", "ids_filled"
    )
    result = save_result(enrich(drop_undated(observed.rows)), output)
    log.info("Enrichment: %s", observed.figures())
    return result


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit row counts and invoice date range for a load of ``data_dir``."""
    return audit(tables.invoice_lines(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per invoice date, with calendar attributes."""
    return DATE.build(read_lines(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per minute of the day found in the data, with its time band."""
    return TIME.build(read_lines(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per stock code, with its latest description in source order."""
    return PRODUCT.build(read_lines(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with each customer's latest country and region. Anonymous buyers share one row."""
    return CUSTOMER.build(read_lines(spark, data_dir))


def fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sales facts, numbered in source order, with surrogate keys. Log the null count per foreign key."""
    lines = enrich(
        stage(
            range_partition_and_sort(
                tables.invoice_lines(spark, data_dir), SOURCE_ORDER
            )
        )
    )
    lines = add_row_numbers_to_sorted(
        lines.select("invoice_no", *facts.NATURAL_KEYS, *facts.MEASURES), facts.FACT_KEY
    )
    observed = ObservedDataFrame(
        facts.build_facts(lines, facts.build_key_tables(lines)), facts.null_key_counts()
    )
    result = save_result(observed.rows, output)
    log.info("Null foreign keys: %s", observed.figures())
    return result
