"""Checks for information lost by keeping only each dimension member's last description or country (SCD Type 1)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from starmart.functions.geography import (
    OTHER_REGION,
    REGIONS,
    Regions,
    lookup_region_normalised,
)
from starmart.functions.money import to_report_amount
from starmart.functions.text import normalise
from starmart.plans.dimensions import NO_DESCRIPTION
from starmart.plans.enrichment import UNKNOWN_CUSTOMER, customer_type, has_product


def find_description_variants(lines: DataFrame) -> DataFrame:
    """Return products with multiple descriptions, and whether the dimension holds the most frequent one."""
    variants = lines.filter(has_product()).groupBy("stock_code", "descripcion")
    variants = variants.agg(
        count("*").alias("lines"), F.max("line_pos").alias("last_pos")
    )
    description = col("descripcion")
    most_frequent = F.min(
        when(description.isNotNull(), struct(-col("lines"), description, "lines"))
    )
    return (
        variants.groupBy("stock_code")
        .agg(
            count(description).alias("variants"),
            count_distinct(normalise(description)).alias("normalised_variants"),
            most_frequent["descripcion"].alias("usual_description"),
            most_frequent["lines"].alias("usual_lines"),
            coalesce(max_by(description, "last_pos"), lit(NO_DESCRIPTION)).alias(
                "dimension_description"
            ),
        )
        .filter("variants > 1")
        .withColumn("agrees", col("dimension_description") == col("usual_description"))
    )


def find_unmapped_countries(lines: DataFrame, regions: Regions = REGIONS) -> DataFrame:
    """Return country values that fall back to the default region, with their totals and a suggested region."""
    by_customer = lines.filter(col("region") == OTHER_REGION).groupBy(
        "country", "customer_id"
    )
    by_customer = by_customer.agg(
        count("*").alias("lines"), F.sum("valor_bruto").alias("amount")
    )
    return (
        by_customer.groupBy("country")
        .agg(
            F.sum("lines").alias("line_count"),
            count_if(col("customer_id") != UNKNOWN_CUSTOMER).alias("customers"),
            to_report_amount(F.sum("amount")).alias("amount"),
        )
        .withColumn(
            "suggested_region", lookup_region_normalised(col("country"), regions)
        )
    )


def compare_region_attribution(lines: DataFrame) -> DataFrame:
    """Aggregate revenue by the line's region and the customer's region in the dimension."""
    by_customer = lines.groupBy("customer_id", col("region").alias("line_region")).agg(
        count("*").alias("lines"),
        F.sum("valor_bruto").alias("amount"),
        F.max("line_pos").alias("last_pos"),
    )
    # A customer has at most one row per region here, so window partitions stay small.
    customer_region = max_by("line_region", "last_pos").over(
        Window.partitionBy("customer_id")
    )
    return (
        by_customer.withColumns(
            {
                "customer_region": customer_region,
                "tipo_cliente": customer_type(col("customer_id")),
            }
        )
        .groupBy("line_region", "customer_region", "tipo_cliente")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("customers"),
            to_report_amount(F.sum("amount")).alias("amount"),
        )
    )
