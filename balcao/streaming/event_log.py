"""Privacy-safe, deduplicated log of all change events that have a sale date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from balcao.model.rules import filter_not_null
from balcao.model.trusted import clean_events
from balcao.sources.appends import append_unseen
from balcao.sources.tables import EVENT_LOG
from balcao.sources.warehouse import Warehouse
from balcao.streaming.runner import start


def keep_event_log(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends cleaned events to the log, deduplicated against their sale date partitions."""
    events = clean_events(filter_not_null(feed, "dt_venda"))
    return start(
        "event_log",
        events,
        warehouse,
        partial(append_unseen, warehouse, EVENT_LOG),
        interval,
    )
