"""Mining jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.mining import baskets, codes
from starmart.plans.enrichment import has_product, is_purchase, read_lines
from starmart.sources import tables


def _read_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.build_basket_items(
        read_lines(spark, data_dir).filter(is_purchase() & has_product())
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of products that are bought together."""
    return baskets.compute_pair_affinity(_read_basket_items(spark, data_dir))


def basket_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product sets that frequently appear on the same invoice, as candidates for bundles."""
    return baskets.find_frequent_product_sets(_read_basket_items(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return baskets.compute_centrality(_read_basket_items(spark, data_dir))


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product, based on spelling variants and shared descriptions."""
    return codes.find_code_families(read_lines(spark, data_dir))


def catalog_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sold code missing from the master catalog, suggest the entry with the most similar description."""
    return codes.suggest_catalog_matches(
        read_lines(spark, data_dir), tables.product_catalog(spark, data_dir)
    )
