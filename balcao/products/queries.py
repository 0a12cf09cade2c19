"""Entry points for running the product analyses on a data directory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from balcao.model.queries import load_cleaned_sales
from balcao.products import baskets, best_sellers, families, presentation
from balcao.sources import raw


def single_vs_combo(
    spark: SparkSession, data_dir: str, cycle: str = "202201"
) -> DataFrame:
    """Compare each SKU's individual and combo sales in the given commercial cycle."""
    return presentation.compare_presentations(
        load_cleaned_sales(spark, data_dir), cycle
    )


def product_name_search(
    spark: SparkSession, data_dir: str, search: str = "loção névoa"
) -> DataFrame:
    """Return individual and combo sales for products whose catalogue name contains every search term."""
    catalogue = raw.PRODUCT_CATALOGUE.load(spark, data_dir)
    return presentation.compute_matching_product_sales(
        load_cleaned_sales(spark, data_dir), catalogue, search
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each brand's SKUs as A, B or C by cumulative share of brand revenue."""
    return best_sellers.assign_abc_classes(load_cleaned_sales(spark, data_dir))


def top_skus_per_cycle(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the best-selling SKUs for each commercial cycle and state."""
    return best_sellers.get_top_skus_by_cycle_and_state(
        load_cleaned_sales(spark, data_dir), limit
    )


def basket_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Return pairs of SKUs bought together, with confidence and lift."""
    return baskets.find_pairs_bought_together(
        load_cleaned_sales(spark, data_dir), min_orders
    )


def frequent_combos(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 5,
    min_share: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` SKUs bought in the same order."""
    return baskets.find_sets_bought_together(
        load_cleaned_sales(spark, data_dir), min_orders, min_share, max_size
    )


def product_family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs that have ever shared a parent, directly or transitively, into families."""
    return families.assign_product_families(load_cleaned_sales(spark, data_dir))
