"""Enrichment: apply business rules and add derived columns to staged invoice lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    hour,
    lit,
    minute,
    raise_error,
    when,
)

from starmart.functions.geography import REGIONS, Regions, lookup_region
from starmart.functions.parsing import is_fractional
from starmart.operators.filtering import filter_on_computed
from starmart.plans.staging import stage
from starmart.sources import tables

# Default customer id for all lines without a valid one.
UNKNOWN_CUSTOMER = 0
# An invoice number with this prefix marks a cancellation, regardless of quantity.
CANCELLATION_PREFIX = "C"


def is_cancellation() -> Column:
    """Return whether a staged line belongs to a cancellation."""
    return col("invoice_no").startswith(CANCELLATION_PREFIX)


def parse_customer_id() -> Column:
    """Cast the staged customer id to ``bigint``, returning null if it is missing or overflows."""
    return col("customer_id").try_cast("bigint")


def customer_type(customer_id: Column) -> Column:
    """Label a customer as unknown or registered."""
    return when(customer_id == UNKNOWN_CUSTOMER, "Desconocido").otherwise("Registrado")


def line_amount() -> Column:
    """Return the exact, signed amount of a staged line: quantity times unit price."""
    return col("cantidad") * col("precio_unitario")


def _raise_validation_error(message: str, *columns: str) -> Column:
    return raise_error(
        format_string(message, *[col(name).cast("string") for name in columns])
    )


def enrich(staged_lines: DataFrame, regions: Regions = REGIONS) -> DataFrame:
    """Add date and time parts, cancellation flag, amount, customer type and region.

    A line with a null invoice number cannot be classified as a sale or cancellation, and a fractional
    id cannot be mapped to a customer. Either fails any job that reads the line, regardless of the columns
    it selects: validation is implemented as a filter, so the optimizer cannot prune it.
    """
    invoice_date = col("invoice_date")
    customer_id = col("customer_id")
    null_invoice_error = _raise_validation_error(
        "The line dated %s has a null invoice number.", "invoice_date"
    )
    fractional_id_error = _raise_validation_error(
        "The line dated %s has the fractional customer id %s.",
        "invoice_date",
        "customer_id",
    )
    cancellation_flag = when(col("invoice_no").isNull(), null_invoice_error).otherwise(
        is_cancellation().cast("int")
    )
    is_valid = (
        when(is_fractional(customer_id), fractional_id_error).otherwise(
            cancellation_flag
        )
        >= 0
    )
    return (
        staged_lines.filter(is_valid)
        .withColumns(
            {
                "customer_id": coalesce(parse_customer_id(), lit(UNKNOWN_CUSTOMER)),
                "fecha": invoice_date.cast("date"),
                "hora": hour(invoice_date),
                "minuto": minute(invoice_date),
                "indicador_cancelacion": cancellation_flag,
                "valor_bruto": line_amount(),
            }
        )
        .withColumns(
            {
                "tipo_cliente": customer_type(customer_id),
                "region": lookup_region(col("country"), regions),
            }
        )
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, stage and enrich the invoice lines in ``data_dir``."""
    return enrich(stage(tables.invoice_lines(spark, data_dir)))


def is_sale() -> Column:
    """Return whether an enriched line or fact row is not a cancellation."""
    return col("indicador_cancelacion") == 0


def is_purchase() -> Column:
    """Return whether a line is a sale with a positive quantity, which excludes write-offs."""
    return is_sale() & (col("cantidad") > 0)


def has_product() -> Column:
    """Return whether a line has a non-null stock code."""
    return col("stock_code").isNotNull()


def filter_priced_sales(lines: DataFrame) -> DataFrame:
    """Return the sales that have a stock code and a positive unit price."""
    return lines.filter(is_sale() & has_product() & (col("precio_unitario") > 0))


def filter_registered_customers(lines: DataFrame) -> DataFrame:
    """Return the lines that belong to registered customers."""
    return filter_on_computed(
        lines, "customer_id", col("customer_id") != UNKNOWN_CUSTOMER
    )
