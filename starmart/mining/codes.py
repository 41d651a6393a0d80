"""Entity resolution for stock codes that refer to the same product."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    when,
)

from starmart.functions.text import normalise, word_set
from starmart.operators.graphs import connected_components
from starmart.operators.lookup import lookup_join
from starmart.operators.similarity import find_best_matches
from starmart.plans.dimensions import NO_DESCRIPTION, PRODUCT
from starmart.plans.enrichment import has_product
from starmart.storage.scratch import materialize


def find_code_families(lines: DataFrame) -> DataFrame:
    """Return every stock code with its family's lowest code and size.

    Two codes are linked if the codes or their descriptions match after normalising whitespace and
    case. Descriptions on lines without a positive price are ignored, as they hold stock notes rather
    than product names. A family is a connected component of the resulting graph.
    """
    product_name = when(col("precio_unitario") > 0, col("descripcion"))
    code_names = materialize(
        lines.filter(has_product())
        .select("stock_code", product_name.alias("name"))
        .distinct()
    )
    normalised_values = array(
        normalise(col("stock_code")), nullif(normalise(col("name")), lit(""))
    )
    match_keys = code_names.select(
        "stock_code", posexplode(normalised_values).alias("kind", "spelling")
    ).dropna()

    # Link each code to the lowest code with the same match key instead of generating all pairs.
    min_codes = materialize(
        match_keys.groupBy("kind", "spelling").agg(F.min("stock_code").alias("b"))
    )
    edges = lookup_join(
        match_keys.withColumnRenamed("stock_code", "a"),
        min_codes,
        ["kind", "spelling"],
        "inner",
    ).filter("a != b")
    components = connected_components(edges).withColumnRenamed("node", "stock_code")

    families = components.groupBy("component")
    families = families.agg(
        F.min("stock_code").alias("family_code"), count("*").alias("family_size")
    )
    codes = code_names.select("stock_code").distinct()
    return codes.join(
        lookup_join(components, materialize(families), ["component"]),
        "stock_code",
        "left",
    ).select(
        "stock_code",
        coalesce("family_code", "stock_code").alias("family_code"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def suggest_catalog_matches(
    lines: DataFrame, catalog: DataFrame, threshold: Fraction = Fraction(3, 4)
) -> DataFrame:
    """For each sold product missing from the catalog, suggest the entry with the most similar description by word overlap."""

    def extract_words(column: str) -> Column:
        return word_set(nullif(col(column), lit(NO_DESCRIPTION))).alias("words")

    missing_products = PRODUCT.members(lines).join(
        catalog, col("stock_code") == col("stockcode"), "left_anti"
    )
    missing_products = materialize(
        missing_products.select(
            "stock_code", "descripcion", extract_words("descripcion")
        )
    )
    catalog_entries = catalog.select(
        extract_words("description"), col("stockcode").alias("label")
    )
    matched = lookup_join(
        missing_products,
        materialize(find_best_matches(missing_products, catalog_entries, threshold)),
        ["words"],
    )
    return matched.select(
        "stock_code", "descripcion", col("label").alias("catalog_code"), "similarity"
    )
