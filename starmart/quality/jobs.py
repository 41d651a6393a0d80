"""Data quality jobs for the tables in a data directory. Output goes to scratch space unless a path is given."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental.key_changes import natural_keys_before_and_after
from starmart.logs import warn_if_any
from starmart.plans.enrichment import read_lines
from starmart.plans.facts import add_surrogate_keys, build_key_tables
from starmart.plans.star import StoredStar, read_star
from starmart.quality import checks, completeness, gate, lines, members, raw_values
from starmart.session import map_concurrently
from starmart.sources import tables
from starmart.sources.jobs import restore_landing_area
from starmart.sources.landing import extract
from starmart.storage.snapshot import save_result
from starmart.warehouse.jobs import load_warehouse
from starmart.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def landing_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether each delivered folder can be loaded, and write all blocking files and rows to ``output``."""
    extracted = extract(spark, restore_landing_area(spark, data_dir))
    blocking_errors = gate.find_blocking_errors(extracted, table_path=output)
    warn_if_any(log, "Blocked from loading", blocking_errors)
    return gate.summarize_folder_status(extracted, blocking_errors)


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the eight raw columns for missing values, cardinality, maximum length and skew."""
    return raw_values.profile_columns(tables.invoice_lines(spark, data_dir))


def rejected_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return every raw value that staging cannot cast, and write the affected rows to a quarantine table."""
    return raw_values.explode_rejected_values(
        save_result(
            raw_values.get_quarantined_rows(tables.invoice_lines(spark, data_dir)),
            output,
        )
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lines and the excess revenue they add."""
    return lines.find_duplicate_lines(read_lines(spark, data_dir))


def invoice_header_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices whose lines have conflicting timestamps, customers or countries."""
    return lines.find_header_conflicts(read_lines(spark, data_dir))


def repeated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices that duplicate an earlier one line for line under a different number."""
    return completeness.find_duplicate_invoices(read_lines(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of numbers missing from the invoice sequence."""
    return completeness.find_invoice_number_gaps(tables.invoice_lines(spark, data_dir))


def daily_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's line count with its weekday baseline to detect missing or duplicate deliveries."""
    return completeness.check_daily_volume(read_lines(spark, data_dir))


def cancellation_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines by cancellation flag and the signs of quantity and price."""
    return lines.summarize_sign_patterns(read_lines(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales priced far from their product's median, such as pence entered as pounds."""
    return lines.find_price_outliers(read_lines(spark, data_dir))


def product_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products with multiple descriptions, and whether the dimension holds the most frequent one."""
    return members.find_description_variants(read_lines(spark, data_dir))


def unmapped_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report country values with no region mapping, with their totals and a suggested region."""
    return members.find_unmapped_countries(read_lines(spark, data_dir))


def region_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue attributed to another region because only each customer's last country is kept."""
    return members.compare_region_attribution(read_lines(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star schema table derived from the landing table."""
    return checks.table_counts(read_star(spark, data_dir))


def _get_stored_star(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> StoredStar:
    return (
        Warehouse(spark, warehouse) if warehouse else load_warehouse(spark, data_dir)
    ).star()


def null_foreign_keys(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count facts with a null date, time, product or customer key in the given warehouse or a newly loaded one."""
    return checks.null_foreign_keys(_get_stored_star(spark, data_dir, warehouse))


def amount_consistency(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare amount with quantity times price for the first ten facts in the given warehouse or a newly loaded one."""
    return checks.amount_consistency(_get_stored_star(spark, data_dir, warehouse))


def amount_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a warehouse at ``output`` and reconcile all its facts with the source, month by month."""
    return checks.reconcile_amounts(
        read_lines(spark, data_dir), load_warehouse(spark, data_dir, output).star()
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of the next refresh's facts against both the new and current dimensions.

    The second check shows the inconsistencies readers would see if the tables were replaced one at a time.
    """
    raw = tables.invoice_lines(spark, data_dir)
    feed = tables.invoice_feed(spark, data_dir)
    old_lines, new_lines = natural_keys_before_and_after(raw, feed)
    old_key_tables, new_key_tables = map_concurrently(
        spark, build_key_tables, [old_lines, new_lines]
    )
    return checks.key_integrity(
        add_surrogate_keys(new_lines, new_key_tables),
        {"new": new_key_tables, "old": old_key_tables},
    )
