"""Skew-tolerant operators for selecting, flagging and ranking rows within groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from balcao.functions.columns import ColumnOrName, flag, nulls_last
from balcao.operators.joins import build_hot_key_predicate, join_null_safe
from balcao.session import materialize


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the greatest combination of ``columns`` per key, compared left to right with nulls lowest.

    Partial aggregation means each task shuffles one candidate per key, however many rows the key has.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_best"))
        .select(*keys, "_best.*")
    )


def best_by(measure: str, columns: Sequence[str]) -> Column:
    """Build an aggregate that returns a struct of ``columns`` from the row with the highest ``measure``.

    Ties are broken by ``columns`` in ascending order, with nulls last.
    """
    return min_by(struct(*columns), struct(-col(measure), *nulls_last(*columns)))


def get_most_common_per_key(
    df: DataFrame, columns: Sequence[str], key: Column, key_name: str
) -> DataFrame:
    """Return the most frequent combination of ``columns`` for each ``key``.

    The key must derive from ``columns``, as it is computed per distinct combination rather than per row.
    """
    counts = df.groupBy(*columns).count().withColumn(key_name, key)
    most_common = counts.groupBy(key_name).agg(best_by("count", columns).alias("_best"))
    return most_common.select(key_name, "_best.*")


def get_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, so large groups are never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def mark_first_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    flag_column: str,
) -> DataFrame:
    """Add a flag that is 1 on exactly one row per key, the first by ``order_by`` (nulls first).

    Regular keys use a window. Rows with hot keys, which may all be exact duplicates, are not shuffled:
    they get materialised row ids, and an aggregation selects one id per key.
    """

    def mark_with_window(regular_rows: DataFrame) -> DataFrame:
        # A window computes and shuffles every ordering expression for every row, whereas a sort evaluates tie-breakers
        # only for tied rows. Pre-sorting lets the window number the rows in their existing order.
        sorted_rows = regular_rows.repartition(*keys).sortWithinPartitions(
            *keys, *order_by
        )
        return sorted_rows.withColumn(
            flag_column,
            flag(
                F.row_number().over(Window.partitionBy(*keys).orderBy(order_by[0])) == 1
            ),
        )

    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return mark_with_window(df)
    hot_rows = materialize(
        df.where(is_hot).withColumn("_row", monotonically_increasing_id())
    )
    first_row_ids = hot_rows.groupBy(*keys).agg(
        min_by("_row", struct(*order_by, "_row")).alias("_row")
    )
    # Safe to broadcast: one id per hot key, so at most MAX_HOT_KEYS rows.
    flags = broadcast(first_row_ids.select("_row", lit(1).alias(flag_column)))
    flagged = hot_rows.join(flags, "_row", "left").fillna(0, [flag_column]).drop("_row")
    return mark_with_window(df.where(~is_hot)).unionByName(flagged)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add exact running totals for groups too large for one task. ``order_by`` must be unique within a group.

    For each name in ``measures`` this adds ``running_<name>``, which includes the current row, and
    ``group_<name>``, the group's total. Rows are range-partitioned, and each partition's local running
    sum is offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*group_by, "_slice"]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets = subtotals.select(
        *partition_keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"group_{name}") for name in measures),
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    return (
        join_null_safe(partitioned, offsets, partition_keys)
        .withColumns(running_totals)
        .drop("_slice")
    )
