"""Shared helpers for starting streaming queries and upserting micro-batches."""

from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from balcao.operators.joins import lookup_join
from balcao.session import materialize, set_unless_configured
from balcao.sources.privacy import apply_privacy_rules
from balcao.sources.tables import Table
from balcao.sources.warehouse import Warehouse

# State is kept per order item and never expires, so use RocksDB to store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    name: str,
    df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a checkpointed query that passes each micro-batch of new or changed rows to ``write_batch``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it stops
    after processing all available data. Each batch is materialized so ``write_batch`` can reuse it without
    recomputation, and the erasure and masking rules in effect at processing time are applied to it.
    """
    for key, value in STATE_SETTINGS.items():
        set_unless_configured(warehouse.spark, key, value)
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(
            lambda batch_df, _: write_batch(
                apply_privacy_rules(warehouse, materialize(batch_df))
            )
        )
        .start()
    )


def upsert_rows(
    warehouse: Warehouse, table: Table, updates: DataFrame, partitions: Collection[Any]
) -> None:
    """Upsert ``updates`` into ``table`` by key. All existing rows with matching keys must be in ``partitions``."""
    existing = warehouse.read_or_empty(table, partitions)
    unmatched = lookup_join(
        existing, updates.select(*table.grain), table.grain, "left_anti", null_safe=True
    )
    warehouse.replace(
        table, unmatched.unionByName(updates.select(*table.columns)), partitions
    )
