"""Entry points for the streaming jobs. Each processes a data directory's entire feed into a new warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from balcao.model.queries import load_cleaned_sales
from balcao.plans.queries import build_loaded_warehouse
from balcao.sources import raw, tables
from balcao.sources.feed import stream_feed
from balcao.sources.warehouse import Warehouse
from balcao.streaming.customers import (
    current_customers,
    keep_customers_current,
    seed_customers,
)
from balcao.streaming.event_log import keep_event_log
from balcao.streaming.hourly import keep_hourly_monitor
from balcao.streaming.invoices import compute_invoice_status, keep_item_milestones
from balcao.streaming.revenue import keep_revenue_current
from balcao.streaming.trusted import keep_trusted_current


def stream_trusted_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated log of cleaned events."""
    return _run_job(keep_event_log, Warehouse.in_scratch(spark), data_dir).read(
        tables.EVENT_LOG
    )


def stream_merge_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted table after merging the feed, with the ID of the latest event applied to each row."""
    warehouse = _run_job(
        keep_trusted_current,
        build_loaded_warehouse(spark, data_dir, [tables.TRUSTED]),
        data_dir,
    )
    return warehouse.read(tables.STREAMED_TRUSTED).select(
        *tables.TRUSTED.columns, "id_evento"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per sale date and channel, based on each item's latest event."""
    return _run_job(keep_revenue_current, Warehouse.in_scratch(spark), data_dir).read(
        tables.LIVE_REVENUE
    )


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, order and cancellation counts per hour and channel."""
    warehouse = _run_job(keep_hourly_monitor, Warehouse.in_scratch(spark), data_dir)
    return warehouse.read(tables.LIVE_HOURS).drop("dt_evento")


def stream_invoice_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approved item's status: invoiced, cancelled, waiting or overdue."""
    warehouse = _run_job(keep_item_milestones, Warehouse.in_scratch(spark), data_dir)
    return compute_invoice_status(warehouse.read(tables.LIVE_MILESTONES))


def stream_dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, based on each customer's most recent order across the sales and the feed."""
    warehouse = Warehouse.in_scratch(spark)
    seed_customers(load_cleaned_sales(spark, data_dir), warehouse)
    return current_customers(_run_job(keep_customers_current, warehouse, data_dir))


def _run_job(
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
    warehouse: Warehouse,
    data_dir: str,
) -> Warehouse:
    job(
        stream_feed(warehouse.spark, raw.FEED.path(data_dir)), warehouse
    ).awaitTermination()
    return warehouse
