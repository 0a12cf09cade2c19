"""Entry points for building each mart from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.defaults import LOAD_DATE
from balcao.marts.coupon import coupon_mart
from balcao.marts.customer import customer_mart
from balcao.marts.daily import daily_mart
from balcao.marts.media import compute_campaign_returns, build_media_mart
from balcao.marts.monthly import build_monthly_mart
from balcao.marts.product import product_mart
from balcao.model.metrics import compute_metrics_by_label
from balcao.model.queries import (
    write_and_read_back,
    load_cleaned_sales,
    build_sales_star,
)
from balcao.sources import raw
from balcao.sources.tables import DAILY_MART


def mart_vendas_diarias(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Write and return sales by day, channel, brand, category and state, partitioned by sale date."""
    return write_and_read_back(
        DAILY_MART,
        daily_mart(build_sales_star(spark, data_dir, run_date)),
        gathered=True,
    )


def mart_vendas_mensais(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return sales by month and brand, with period-over-period changes and brand share."""
    return build_monthly_mart(daily_mart(build_sales_star(spark, data_dir, run_date)))


def mart_vendas_mensais_ciclo(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return the monthly mart broken down by campaign name."""
    return build_monthly_mart(
        daily_mart(build_sales_star(spark, data_dir, run_date)), by_campaign=True
    )


def mart_vendas_cliente(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return spend, frequency, preferences and recency per customer."""
    return customer_mart(build_sales_star(spark, data_dir, run_date), run_date)


def mart_vendas_produto(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return sales by SKU and cycle, split into individual and combo sales."""
    return product_mart(build_sales_star(spark, data_dir, run_date))


def mart_vendas_cupom(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return sales by coupon, channel, brand and month."""
    return coupon_mart(build_sales_star(spark, data_dir, run_date))


def mart_valores_midia(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return media spend, attributed revenue and ROI by channel label and month."""
    sales = compute_metrics_by_label(
        build_sales_star(spark, data_dir, run_date),
        ["ano_mes", "canal_semantico"],
        ["faturamento"],
    )
    return build_media_mart(sales, raw.MEDIA_COSTS.load(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's spend and attributed revenue, allocated by its share of spend per day and channel."""
    return compute_campaign_returns(
        load_cleaned_sales(spark, data_dir), raw.MEDIA_COSTS.load(spark, data_dir)
    )
