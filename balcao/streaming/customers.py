"""Streaming updates to the customer dimension, based on each customer's most recent order.

Each micro-batch only appends its customers' latest orders, so its cost is independent of the dimension's size.
Readers deduplicate to the latest row per customer, and periodic compaction removes superseded rows from the buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from balcao.functions.keys import hash_bucket
from balcao.model.dimensions import (
    BUSINESS_NAMES,
    LATEST_ORDER_COLUMNS,
    get_latest_orders,
)
from balcao.model.enrichment import ADDRESS_COLUMNS
from balcao.model.trusted import clean_events
from balcao.session import shuffle_partitions
from balcao.sources.compaction import compact
from balcao.sources.tables import LIVE_CUSTOMERS
from balcao.sources.warehouse import MissingTableError, Warehouse
from balcao.streaming.runner import start


def seed_customers(
    trusted: DataFrame, warehouse: Warehouse, num_buckets: int | None = None
) -> None:
    """Initialize the dimension from existing sales. ``num_buckets`` defaults to the shuffle partition count."""
    num_buckets = num_buckets or shuffle_partitions(warehouse.spark)
    warehouse.save_state(LIVE_CUSTOMERS.name, {"buckets": num_buckets})
    warehouse.write(LIVE_CUSTOMERS, _get_bucketed_latest_orders(trusted, num_buckets))


def keep_customers_current(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    batches_per_compaction: int = 50,
) -> StreamingQuery:
    """Start a stream that upserts customers with a more recent order. Replaying a batch is idempotent for readers."""
    if not warehouse.exists(LIVE_CUSTOMERS):
        raise MissingTableError("Seed the customers before starting their stream.")
    num_buckets = warehouse.state(LIVE_CUSTOMERS.name)["buckets"]
    state_key = f"{LIVE_CUSTOMERS.name}_appends"

    def write_batch(events: DataFrame) -> None:
        warehouse.append(
            LIVE_CUSTOMERS, _get_bucketed_latest_orders(events, num_buckets)
        )
        append_count = (
            warehouse.state(state_key).get("appends", 0) + 1
        ) % batches_per_compaction
        if append_count == 0:
            compact(
                warehouse,
                LIVE_CUSTOMERS,
                reduce=lambda df: _get_bucketed_latest_orders(df, num_buckets),
            )
        warehouse.save_state(state_key, {"appends": append_count})

    return start(
        "customers",
        clean_events(feed).select("cpf_hash", *LATEST_ORDER_COLUMNS),
        warehouse,
        write_batch,
        interval,
    )


def current_customers(warehouse: Warehouse) -> DataFrame:
    """Return the latest stored row for each customer, with business column names."""
    customers = get_latest_orders(warehouse.read(LIVE_CUSTOMERS)).withColumnsRenamed(
        BUSINESS_NAMES
    )
    return customers.select(
        "cpf_hash", *ADDRESS_COLUMNS, col("dt_venda").alias("dt_ultimo_pedido")
    )


def _get_bucketed_latest_orders(items: DataFrame, num_buckets: int) -> DataFrame:
    return get_latest_orders(items).withColumn(
        LIVE_CUSTOMERS.partition_by, hash_bucket("cpf_hash", num_buckets)
    )
