"""Entry points that run approximate queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from balcao.model.queries import write_and_read_back, load_cleaned_sales
from balcao.sketches import customers, heavy_hitters, tickets
from balcao.sources import raw
from balcao.sources.tables import CUSTOMER_SKETCHES

SKEW_PRONE_COLUMNS = (
    "cpf_hash",
    "cod_material",
    "des_cupom",
    "cod_pedido",
    "des_cidade",
)


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per day and brand, and roll the sketches up by month, year and overall."""
    sketches = write_and_read_back(
        CUSTOMER_SKETCHES,
        customers.build_daily_customer_sketches(load_cleaned_sales(spark, data_dir)),
    )
    return customers.estimate_customers_by_period(sketches)


def approx_brand_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of brands."""
    return customers.estimate_brand_customer_overlap(
        load_cleaned_sales(spark, data_dir)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and channel."""
    return tickets.estimate_order_value_quantiles(load_cleaned_sales(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find customers, SKUs, coupons, orders and cities that account for at least ``share`` of the raw rows."""
    return heavy_hitters.find_heavy_hitters(
        raw.SALES.load(spark, data_dir), SKEW_PRONE_COLUMNS, share
    )
