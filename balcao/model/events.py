"""Change feed ordering and validation rules, shared by the catch-up and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when

from balcao.model.rules import has_item_key
from balcao.operators.merge import NULL_KEY

# Event-time ordering for an item's events, which may arrive out of order.
EVENT_ORDER = ("ts_evento", "id_evento")

NO_SALE_DATE = "no_sale_date"
OUTSIDE_WINDOW = "outside_window"


def rejection_reason(lookback_days: int) -> Column:
    """Return the reason an event cannot be applied to the trusted table, or null if it is valid."""
    return (
        when(~has_item_key(), NULL_KEY)
        .when(col("dt_venda").isNull(), NO_SALE_DATE)
        .when(datediff("dt_carga", "dt_venda") > lookback_days, OUTSIDE_WINDOW)
    )
