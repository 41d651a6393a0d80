"""Staging: rename and cast the raw string columns, and drop lines without a valid date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from starmart.functions.date_spellings import parse_first_matching_format
from starmart.functions.parsing import parse_decimal, parse_timestamp
from starmart.operators.filtering import filter_on_computed

# Maps source column names to the names used in staging and downstream.
STAGED_NAMES = {
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "description": "descripcion",
    "quantity": "cantidad",
    "invoicedate": "invoice_date",
    "unitprice": "precio_unitario",
    "customerid": "customer_id",
    "country": "country",
}
NUMBER_TYPES = {
    "quantity": "decimal(12,3)",
    "unitprice": "decimal(14,4)",
    "customerid": "decimal(38,10)",
}


class MissingColumnsError(ValueError):
    """Raised when the input is missing required source columns."""


def require_source_columns(raw_lines: DataFrame) -> DataFrame:
    """Trim and lowercase the eight source column names, raising an error that lists any missing ones."""
    normalized_names = [
        name.strip().lower() if name.strip().lower() in STAGED_NAMES else name
        for name in raw_lines.columns
    ]
    missing = [name for name in STAGED_NAMES if name not in normalized_names]
    if missing:
        raise MissingColumnsError(
            f"The invoice lines lack these columns: {', '.join(missing)}."
        )
    return (
        raw_lines
        if normalized_names == raw_lines.columns
        else raw_lines.toDF(*normalized_names)
    )


def cast_source_column(source_col: str, day_first: bool = False) -> Column:
    """Cast a date or numeric source column to its staging type, returning null if parsing fails."""
    if source_col == "invoicedate":
        return parse_timestamp(col(source_col), day_first)
    return parse_decimal(col(source_col), NUMBER_TYPES[source_col])


def normalize_dates(
    raw_lines: DataFrame, fallback_formats: Sequence[str], day_first: bool = False
) -> DataFrame:
    """Reformat dates that staging cannot parse, if they match one of the ``fallback_formats``."""
    if not fallback_formats:
        return raw_lines
    raw_date = col("invoicedate")
    normalized_date = when(
        cast_source_column("invoicedate", day_first).isNull(),
        parse_first_matching_format(raw_date, fallback_formats)["time"].cast("string"),
    )
    return require_source_columns(raw_lines).withColumn(
        "invoicedate", coalesce(normalized_date, raw_date)
    )


def rename_and_cast(raw_lines: DataFrame, day_first: bool = False) -> DataFrame:
    """Rename and cast the source columns without dropping rows. Other columns pass through unchanged."""
    cast_exprs = {
        name: cast_source_column(name, day_first)
        for name in ("invoicedate", *NUMBER_TYPES)
    }
    return (
        require_source_columns(raw_lines)
        .withColumns(cast_exprs)
        .withColumnsRenamed(STAGED_NAMES)
    )


def has_date() -> Column:
    """Return whether a typed line has a non-null invoice date, which the star schema requires."""
    return col("invoice_date").isNotNull()


def drop_undated(typed_lines: DataFrame) -> DataFrame:
    """Drop typed lines with a null invoice date. No downstream step drops lines."""
    return filter_on_computed(typed_lines, "invoice_date", has_date())


def stage(raw_lines: DataFrame, day_first: bool = False) -> DataFrame:
    """Rename and cast raw lines and drop undated ones. Supports batch and streaming input, without a shuffle."""
    return drop_undated(rename_and_cast(raw_lines, day_first))
