"""Compaction of the small files that repeated appends create in a partitioned table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, input_file_name

from balcao.sources.tables import Table
from balcao.sources.warehouse import Warehouse

ROWS_PER_FILE = 2_000_000


def count_files_per_partition(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each partition's row count (``linhas``) and file count (``arquivos``) without reading data columns."""
    files_df = warehouse.read(table).select(
        table.partition_by, input_file_name().alias("arquivo")
    )
    per_file_df = files_df.groupBy(*files_df.columns).count()
    return per_file_df.groupBy(table.partition_by).agg(
        F.sum("count").alias("linhas"), count("*").alias("arquivos")
    )


def compact(
    warehouse: Warehouse,
    table: Table,
    rows_per_file: int = ROWS_PER_FILE,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Rewrite partitions that exceed their target file count, sorted by the table's clustering columns.

    Data is unchanged unless ``reduce`` is passed to drop superseded rows. Other partitions are left untouched, so a
    second run is a no-op. An interrupted run neither loses nor duplicates rows for readers.
    """
    warehouse.finish_pending(table)
    target_file_count = ceil(col("linhas") / rows_per_file)
    fragmented_df = count_files_per_partition(warehouse, table).where(
        col("arquivos") > target_file_count
    )
    if file_counts := dict(
        fragmented_df.select(table.partition_by, target_file_count).collect()
    ):
        df = warehouse.read(table, file_counts)
        warehouse.replace(
            table,
            reduce(df) if reduce else df,
            partitions=file_counts,
            files=file_counts,
        )
