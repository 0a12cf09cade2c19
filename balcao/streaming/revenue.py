"""Live revenue per sale date and channel."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, struct, when
from pyspark.sql.streaming import StreamingQuery

from balcao.functions.columns import flag
from balcao.functions.numeric import tally, total
from balcao.model.events import EVENT_ORDER
from balcao.model.rules import filter_not_null, is_cancelled, is_valid_sale
from balcao.model.trusted import clean_events
from balcao.operators.frames import collect_distinct_elements
from balcao.sources.tables import ITEM_KEY, LIVE_ITEMS, LIVE_REVENUE
from balcao.sources.warehouse import Warehouse, partition_filter
from balcao.streaming.runner import upsert_rows, start


def keep_revenue_current(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that aggregates revenue from each order item's latest event, retracting earlier values.

    The state holds each item's latest event and all of its past and current sale dates, so a micro-batch
    can find the dates to recompute without scanning the stored items, even when a sale date changes.
    """
    event_struct = struct(
        *EVENT_ORDER,
        *LIVE_REVENUE.grain,
        flag(is_cancelled()).alias("flg_cancelado"),
        when(is_valid_sale(), col("vlr_venda_pago"))
        .otherwise(0)
        .alias("receita_liquida"),
    )
    items = (
        clean_events(filter_not_null(feed, *ITEM_KEY, "dt_venda"))
        .groupBy(*ITEM_KEY)
        .agg(F.max(event_struct).alias("atual"), collect_set("dt_venda").alias("datas"))
        .select(*ITEM_KEY, "atual.*", "datas")
    )
    return start(
        "revenue", items, warehouse, partial(_write_daily_revenue, warehouse), interval
    )


def _write_daily_revenue(warehouse: Warehouse, changed_items: DataFrame) -> None:
    affected_dates = collect_distinct_elements(changed_items, "datas")
    upsert_rows(warehouse, LIVE_ITEMS, changed_items, affected_dates)
    is_affected = partition_filter(LIVE_ITEMS, affected_dates)
    updated_revenue = (
        warehouse.read(LIVE_ITEMS, affected_dates)
        .groupBy(*LIVE_REVENUE.grain)
        .agg(
            count("*").alias("itens"),
            count_distinct("cod_pedido").alias("pedidos"),
            tally("flg_cancelado").alias("itens_cancelados"),
            total("receita_liquida").alias("faturamento"),
        )
    )
    warehouse.write(
        LIVE_REVENUE,
        warehouse.read_or_empty(LIVE_REVENUE)
        .where(~is_affected)
        .unionByName(updated_revenue),
    )
