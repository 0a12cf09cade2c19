"""Streaming hourly metrics for order activity and cancellations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from balcao.functions.columns import flag
from balcao.functions.dates import utc_date, utc_hour, from_utc_ntz
from balcao.functions.numeric import percent, tally
from balcao.model.rules import is_cancelled
from balcao.sources.appends import append_unseen
from balcao.sources.tables import LIVE_ACTIVITY, LIVE_HOURS
from balcao.sources.warehouse import (
    Warehouse,
    partition_filter,
    collect_partition_values,
)
from balcao.streaming.runner import start


def keep_hourly_monitor(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts events, orders and cancelled orders per channel and event-time hour.

    Exact distinct counts require the individual events, so six of their columns are stored in a table
    partitioned by event date. Each micro-batch recomputes only the dates present in its events.
    """
    event_time = from_utc_ntz("ts_evento")
    activity = feed.select(
        "id_evento",
        utc_date(event_time).alias("dt_evento"),
        utc_hour(event_time).alias("hora"),
        "des_canal_venda_final",
        "cod_pedido",
        flag(is_cancelled()).alias("flg_cancelado"),
    )
    return start(
        "hourly",
        activity,
        warehouse,
        partial(_write_hourly_activity, warehouse),
        interval,
    )


def _write_hourly_activity(warehouse: Warehouse, activity: DataFrame) -> None:
    append_unseen(warehouse, LIVE_ACTIVITY, activity)
    affected_dates = collect_partition_values(LIVE_ACTIVITY, activity)
    grain = ("dt_evento", *LIVE_HOURS.grain)
    hourly_counts = (
        warehouse.read(LIVE_ACTIVITY)
        .where(partition_filter(LIVE_ACTIVITY, affected_dates))
        .groupBy(*grain, "cod_pedido")
        .agg(count("*").alias("eventos"), F.max("flg_cancelado").alias("cancelado"))
        .groupBy(*grain)
        .agg(
            tally("eventos").alias("eventos"),
            count("cod_pedido").alias("pedidos"),
            tally("cancelado", col("cod_pedido").isNotNull()).alias(
                "pedidos_cancelados"
            ),
        )
    )
    cancellation_rate = percent("pedidos_cancelados", "pedidos")
    warehouse.replace(
        LIVE_HOURS,
        hourly_counts.withColumn("taxa_cancelamento_pct", cancellation_rate),
        affected_dates,
    )
