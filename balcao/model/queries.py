"""Queries that build the model's tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from balcao.defaults import LOAD_DATE
from balcao.model import dimensions, enrichment
from balcao.model.fact import build_sales_fact
from balcao.model.star import StarSchema, denormalize_items
from balcao.model.trusted import clean_sales
from balcao.sources import raw
from balcao.sources.tables import FACT, TRUSTED, Table
from balcao.sources.warehouse import Warehouse, rebalance_partitions


def load_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw sales and clean them into trusted rows, without persisting them."""
    return clean_sales(raw.SALES.load(spark, data_dir))


def build_sales_star(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> StarSchema:
    """Build the sales fact and dimensions from raw data, without persisting them."""
    return StarSchema.derived(load_cleaned_sales(spark, data_dir), run_date)


def write_and_read_back(
    table: Table, df: DataFrame, gathered: bool = False
) -> DataFrame:
    """Write a table to a new warehouse in its declared layout and read it back without the audit timestamp."""
    warehouse = Warehouse.in_scratch(df.sparkSession)
    warehouse.write(
        table,
        df.withColumn(table.stamp, current_timestamp()) if table.stamp else df,
        gathered,
    )
    return warehouse.read(table).selectExpr(*table.columns)


def trusted_vendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw order items and write them partitioned by sale date."""
    return write_and_read_back(
        TRUSTED,
        rebalance_partitions(TRUSTED, load_cleaned_sales(spark, data_dir)),
        gathered=True,
    )


def dim_tempo(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Build the calendar dimension with commercial cycles and period flags."""
    return dimensions.build_calendar_dimension(
        load_cleaned_sales(spark, data_dir), run_date
    )


def dim_produto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: SKU, parent, brand and category, with a hashed surrogate key."""
    return dimensions.product_dimension(load_cleaned_sales(spark, data_dir))


def dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the anonymised customer dimension, using the location of each customer's latest order."""
    return dimensions.customer_dimension(load_cleaned_sales(spark, data_dir))


def dim_canal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel dimension: channel, traffic source and medium, with readable labels."""
    return dimensions.channel_dimension(load_cleaned_sales(spark, data_dir))


def dim_geografia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension: region, state and city, with a hashed surrogate key."""
    return dimensions.place_dimension(load_cleaned_sales(spark, data_dir))


def fato_vendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-item fact table and write it partitioned by sale date."""
    return write_and_read_back(
        FACT,
        build_sales_fact(load_cleaned_sales(spark, data_dir), by_date=True),
        gathered=True,
    )


def star_join(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Join every order item to the labels of all five dimensions."""
    return denormalize_items(build_sales_star(spark, data_dir, run_date))


def dim_cliente_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with the registered address in place of the latest order's."""
    registry = raw.CUSTOMER_REGISTRY.load(spark, data_dir)
    return enrichment.enrich_with_registered_address(
        dim_cliente(spark, data_dir), registry
    )


def dim_produto_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension enriched with catalogue names and list prices."""
    catalogue = raw.PRODUCT_CATALOGUE.load(spark, data_dir)
    return enrichment.enrich_with_catalogue_details(
        dim_produto(spark, data_dir), catalogue
    )
