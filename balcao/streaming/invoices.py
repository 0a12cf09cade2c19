"""Track approved items until they are invoiced or cancelled."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from balcao.functions.dates import utc_date, from_utc_ntz
from balcao.model.rules import filter_not_null, is_cancelled, is_valid_sale
from balcao.operators.frames import collect_distinct_elements
from balcao.sources.tables import ITEM_KEY, LIVE_MILESTONES
from balcao.sources.warehouse import Warehouse
from balcao.streaming.runner import upsert_rows, start

# Time since approval after which an uninvoiced item is overdue.
INVOICE_DEADLINE = timedelta(hours=72)


def keep_item_milestones(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that records each item's first approval, invoice and cancellation times and latest event time.

    Rows are partitioned by latest event date, so a micro-batch rewrites only partitions with open items.
    """
    event_time = col("ts_evento")
    milestone_conditions = {
        "ts_aprovado": col("flg_aprovada") == 1,
        "ts_faturado": is_valid_sale(),
        "ts_cancelado": is_cancelled(),
    }
    items = (
        feed.withColumn("ts_evento", from_utc_ntz("ts_evento"))
        .groupBy(*ITEM_KEY)
        .agg(
            *(
                F.min(when(condition, event_time)).alias(name)
                for name, condition in milestone_conditions.items()
            ),
            F.max(event_time).alias("ts_ultimo_evento"),
            collect_set(utc_date(event_time)).alias("dias"),
        )
        .withColumn("dt_ultimo_evento", utc_date("ts_ultimo_evento"))
    )

    def write_batch(changed_items: DataFrame) -> None:
        upsert_rows(
            warehouse,
            LIVE_MILESTONES,
            changed_items,
            collect_distinct_elements(changed_items, "dias"),
        )

    return start("invoices", items, warehouse, write_batch, interval)


def compute_invoice_status(
    milestones: DataFrame, deadline: timedelta = INVOICE_DEADLINE
) -> DataFrame:
    """Compute each approved item's invoice delay and status at read time, as of the feed's latest event time."""
    max_event_time = milestones.agg(F.max("ts_ultimo_evento")).scalar()
    elapsed_micros = unix_micros(max_event_time) - unix_micros("ts_aprovado")
    status = (
        when(col("ts_cancelado").isNotNull(), "cancelled")
        .when(col("ts_faturado").isNotNull(), "invoiced")
        .when(elapsed_micros > deadline // timedelta(microseconds=1), "overdue")
        .otherwise("waiting")
    )
    return filter_not_null(milestones, *ITEM_KEY, "ts_aprovado").select(
        *ITEM_KEY,
        "ts_aprovado",
        "ts_faturado",
        "ts_cancelado",
        expr("(unix_micros(ts_faturado) - unix_micros(ts_aprovado)) div 1000000").alias(
            "espera_segundos"
        ),
        status.alias("situacao"),
    )
