"""Idempotent, exactly-once appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from balcao.sources.tables import Table
from balcao.sources.warehouse import Warehouse


def append_unseen(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Deduplicate ``rows`` and append those whose key is not yet in the partitioned table.

    Keys are checked against the target table itself, so reruns and arbitrarily late redeliveries are no-ops.
    Rows that share a key must be exact duplicates. They therefore land in the same partition, so the scan is
    pruned to the partitions and key range of ``rows``.
    """
    new_df = rows.dropDuplicates(list(table.grain))
    if warehouse.exists(table):
        key = table.grain[0]
        partitions, min_key, max_key = rows.agg(
            collect_set(table.partition_by), F.min(key), F.max(key)
        ).first()
        existing_df = (
            warehouse.read(table, partitions)
            .where(col(key).between(min_key, max_key))
            .select(*table.grain)
        )
        new_df = new_df.join(existing_df, list(table.grain), "left_anti")
    warehouse.append(table, new_df)
