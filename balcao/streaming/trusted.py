"""Streaming upserts from the change feed into the trusted table.

Each row records which events it reflects, so the table itself serves as the state. An event updates a row
only if it is newer than the row's latest event or older than the event that created the row.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from balcao.defaults import LOOKBACK_DAYS
from balcao.model.events import EVENT_ORDER, rejection_reason
from balcao.model.trusted import clean_events
from balcao.operators.frames import union_by_name
from balcao.operators.joins import LookupTable
from balcao.operators.merge import REASON_COLUMN, locate
from balcao.plans.merges import TRUSTED_MERGE_RULE
from balcao.plans.run import STREAM_STATE
from balcao.session import run_concurrently
from balcao.sources.appends import append_unseen
from balcao.sources.tables import ITEM_KEY, REJECTED_EVENTS, STREAMED_TRUSTED, TRUSTED
from balcao.sources.warehouse import Warehouse, collect_partition_values
from balcao.streaming.runner import start

_DESCRIPTIVE_COLUMNS = tuple(
    name
    for name in TRUSTED.columns
    if name not in (*ITEM_KEY, *TRUSTED_MERGE_RULE.updated)
)
_ORIGIN_COLUMNS = tuple(f"{name}_origem" for name in EVENT_ORDER)

# Columns populated from an item's earliest event (only for rows created by the feed) and from its latest event.
_EARLIEST_EVENT_COLUMNS = (*_ORIGIN_COLUMNS, *_DESCRIPTIVE_COLUMNS)
_LATEST_EVENT_COLUMNS = (*EVENT_ORDER, *TRUSTED_MERGE_RULE.updated)


def keep_trusted_current(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Upsert events into the loaded trusted table, quarantining those that lack a key or date or arrive too late."""

    def write_batch(events: DataFrame) -> None:
        is_valid = col(REASON_COLUMN).isNull()
        upsert = partial(_upsert, warehouse, events.where(is_valid))
        quarantine = partial(
            append_unseen, warehouse, REJECTED_EVENTS, events.where(~is_valid)
        )
        run_concurrently(warehouse.spark, [upsert, quarantine])

    warehouse.save_state(STREAM_STATE, {"attached": True})
    classified_events = clean_events(feed).withColumn(
        REASON_COLUMN, rejection_reason(lookback_days)
    )
    return start("trusted", classified_events, warehouse, write_batch, interval)


def _upsert(warehouse: Warehouse, events: DataFrame) -> None:
    events = events.withColumns(
        {
            origin: col(name)
            for origin, name in zip(_ORIGIN_COLUMNS, EVENT_ORDER, strict=True)
        }
    )
    item_events = events.groupBy(*ITEM_KEY).agg(
        F.min(struct(*_EARLIEST_EVENT_COLUMNS)).alias("earliest"),
        F.max(struct(*_LATEST_EVENT_COLUMNS)).alias("latest"),
    )
    lookup = LookupTable(item_events, ITEM_KEY)
    if lookup.is_empty:
        return
    affected_dates = locate(
        warehouse.read(TRUSTED), lookup.table, "cod_pedido", TRUSTED.partition_by
    )
    affected_dates += collect_partition_values(
        TRUSTED, lookup.table.select("earliest.dt_venda")
    )
    existing = warehouse.read(STREAMED_TRUSTED, affected_dates)
    new_items = lookup.table.join(
        existing.select(*ITEM_KEY).distinct(), list(ITEM_KEY), "left_anti"
    )
    warehouse.replace(
        STREAMED_TRUSTED,
        _apply_events(union_by_name([lookup.attach(existing), new_items])),
        affected_dates,
    )


def _apply_events(df: DataFrame) -> DataFrame:
    """Update rows from their joined events. For new items, all non-key table columns are null on input."""
    is_new = col("dt_venda").isNull()
    is_earlier = struct(*(f"earliest.{name}" for name in _ORIGIN_COLUMNS)) < struct(
        *_ORIGIN_COLUMNS
    )
    is_later = struct(*(f"latest.{name}" for name in EVENT_ORDER)) > struct(
        *EVENT_ORDER
    )
    has_events = col("latest").isNotNull()
    flagged = df.withColumns(
        {
            "use_earliest": has_events & (is_new | is_earlier),
            "use_latest": has_events & is_later,
        }
    )
    column_updates = {
        name: expr(f"if(use_{event}, {event}.{name}, {name})")
        for event, columns in (
            ("earliest", _EARLIEST_EVENT_COLUMNS),
            ("latest", _LATEST_EVENT_COLUMNS),
        )
        for name in columns
    }
    is_changed = col("use_earliest") | col("use_latest")
    updated_at = when(is_changed, lit(datetime.now(UTC))).otherwise(col(TRUSTED.stamp))
    return flagged.withColumns({**column_updates, TRUSTED.stamp: updated_at})
