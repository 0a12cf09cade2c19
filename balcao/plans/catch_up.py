"""Catch up on missed daily merges from the change feed.

Merging day by day would scan and rewrite the trusted table once for every missed day. An item's final
state depends only on its own events, so the daily changes are first collapsed into one source row per
item, and a single merge produces the same result.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, max_by, min_by, struct

from balcao.defaults import LOOKBACK_DAYS
from balcao.model.events import EVENT_ORDER, rejection_reason
from balcao.model.rules import has_item_key
from balcao.model.trusted import clean_events
from balcao.operators import merge
from balcao.operators.joins import lookup_join
from balcao.operators.ranking import get_max_row_per_key
from balcao.plans.merges import TRUSTED_MERGE_RULE, write_changes
from balcao.plans.run import CATCH_UP_STATE, RunContext, resolve_trusted_table
from balcao.session import materialize, run_concurrently
from balcao.sources.appends import append_unseen
from balcao.sources.privacy import apply_privacy_rules
from balcao.sources.tables import ITEM_KEY, REJECTED_EVENTS, TRUSTED
from balcao.sources.warehouse import Warehouse

_ITEM_COLUMNS = tuple(name for name in TRUSTED.columns if name not in ITEM_KEY)


def get_last_applied_delivery_date(warehouse: Warehouse) -> date | None:
    """Return the date of the latest delivery applied since the last full load, if any."""
    last_run_date = warehouse.state(CATCH_UP_STATE).get("last_run_date")
    return date.fromisoformat(last_run_date) if last_run_date else None


def catch_up(
    warehouse: Warehouse,
    change_feed: DataFrame,
    through: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Apply pending deliveries up to and including ``through``, as if merged one day at a time.

    Each day's source is the latest event per item as of that day, for items within that day's lookback window.
    """
    delivered = (
        change_feed
        if through is None
        else change_feed.where(col("dt_carga") <= through)
    )
    events = apply_privacy_rules(warehouse, clean_events(delivered))
    last_applied_date = get_last_applied_delivery_date(warehouse)
    is_pending = (
        lit(True) if last_applied_date is None else col("dt_carga") > last_applied_date
    )
    pending = events.where(is_pending)
    (last_pending_date,) = pending.agg(F.max("dt_carga")).first()
    if last_pending_date is None:
        return

    def upsert_events() -> None:
        # Include deliveries already applied: one of their events may supersede a late-arriving one.
        relevant_events = events
        if last_applied_date is not None:
            relevant_events = lookup_join(
                events, pending.select(*ITEM_KEY).distinct(), ITEM_KEY, "left_semi"
            )
        daily_events = _get_latest_events_on_arrival(relevant_events).where(
            is_pending & rejection_reason(lookback_days).isNull()
        )
        source = materialize(_collapse_daily_changes(daily_events))
        dates = merge.locate(
            warehouse.read(TRUSTED), source, "cod_pedido", TRUSTED.partition_by
        )
        changes = merge.plan_changes(
            warehouse.read(TRUSTED, dates), source, TRUSTED_MERGE_RULE
        )
        write_changes(
            warehouse,
            resolve_trusted_table(warehouse),
            changes,
            TRUSTED_MERGE_RULE,
            RunContext(last_pending_date, lookback_days),
        )

    def quarantine_rejected_events() -> None:
        validated = pending.withColumn(
            merge.REASON_COLUMN, rejection_reason(lookback_days)
        )
        append_unseen(
            warehouse,
            REJECTED_EVENTS,
            validated.where(col(merge.REASON_COLUMN).isNotNull()),
        )

    run_concurrently(warehouse.spark, [upsert_events, quarantine_rejected_events])
    warehouse.save_state(
        CATCH_UP_STATE, {"last_run_date": last_pending_date.isoformat()}
    )


def _get_latest_events_on_arrival(events: DataFrame) -> DataFrame:
    """Return the events that were their item's latest as of their delivery date. Windows hold one row per day."""
    daily_events = get_max_row_per_key(
        events.where(has_item_key()),
        [*ITEM_KEY, "dt_carga"],
        [*EVENT_ORDER, *_ITEM_COLUMNS],
    )
    sort_key = struct(*EVENT_ORDER)
    running_max = F.max(sort_key).over(
        Window.partitionBy(*ITEM_KEY).orderBy("dt_carga")
    )
    return daily_events.withColumn("_is_latest", sort_key == running_max).where(
        "_is_latest"
    )


def _collapse_daily_changes(daily_events: DataFrame) -> DataFrame:
    """Collapse each item's daily events into one source row equivalent to merging them in order.

    Insert-only columns come from the first day. Updatable columns come from the last day on which a
    compared column changed, since later days are no-ops. If that is not the first day, the update is
    forced: daily merges would have updated the target rows even if their final values equal the originals.
    """
    current_values = struct(*TRUSTED_MERGE_RULE.compared)
    previous_values = lag(current_values).over(
        Window.partitionBy(*ITEM_KEY).orderBy("dt_carga")
    )
    changes = daily_events.withColumn(
        "_changes", ~current_values.eqNullSafe(previous_values)
    ).where("_changes")
    insert_only_values = struct(
        *(name for name in _ITEM_COLUMNS if name not in TRUSTED_MERGE_RULE.updated)
    )
    collapsed = changes.groupBy(*ITEM_KEY).agg(
        min_by(insert_only_values, "dt_carga").alias("_first"),
        max_by(struct(*TRUSTED_MERGE_RULE.updated), "dt_carga").alias("_last"),
        (count("*") > 1).alias(merge.FORCE_UPDATE_COLUMN),
    )
    return collapsed.select(*ITEM_KEY, "_first.*", "_last.*", merge.FORCE_UPDATE_COLUMN)
