"""Daily sales mart, which serves most analytical queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from balcao.model.metrics import METRICS, compute_sales_metrics
from balcao.model.star import CALENDAR_LABELS, StarSchema
from balcao.operators.slices import KeySlices
from balcao.sources.tables import DAILY_MART

DAILY_LABELS = (
    "canal_semantico",
    "canal_agrupado",
    "marca",
    "categoria",
    "regiao",
    "estado",
)
DAILY_METRICS = tuple(name for name in DAILY_MART.columns if name in METRICS)


def daily_mart(star: StarSchema, metrics: Sequence[str] = DAILY_METRICS) -> DataFrame:
    """Aggregate sales by day, channel label, brand, category, region and state.

    All items are counted, but only valid ones contribute revenue. The 17 calendar columns depend only
    on the date, so they are joined after aggregation to keep them out of the shuffle. Items are
    shuffled by date, with peak days salted, which also leaves the output partitioned for writing.
    """
    date_slices = KeySlices(star.fact, "dt_venda")
    totals = compute_sales_metrics(
        star.items(*DAILY_LABELS), ["dt_venda", *DAILY_LABELS], metrics, date_slices
    )
    return star.label(totals, *CALENDAR_LABELS).select(
        "dt_venda", *CALENDAR_LABELS, *DAILY_LABELS, *metrics
    )
