"""Repartition rows by key in a single shuffle, salting hot keys to bound task size."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from balcao.functions.columns import ColumnOrName

# Session config key and default for the target number of rows per task.
TASK_ROWS_SETTING = "spark.balcao.taskRows"
DEFAULT_TASK_ROWS = 200_000

SLICE_COLUMN = "_slice"


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to process ``row_count`` rows.

    Spark sizes tasks by compressed bytes, which is a poor predictor of in-memory hash table size.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        row_count // _get_rows_per_task(spark) + 1,
    )


class KeySlices:
    """A partitioning by ``key`` that salts hot keys (those too large for one task) into multiple slices.

    After :meth:`gather`, aggregations and windows over key and slice need no further shuffle.
    ``df`` is only used for row counts, scaled by ``weight``; these affect partitioning but never results.
    """

    def __init__(self, df: DataFrame, key: str, weight: int = 1):
        rows_per_task = _get_rows_per_task(df.sparkSession)
        key_size = col("count") * weight
        self.key, self._digest = key, xxhash64(key)
        key_counts = df.groupBy(self._digest.alias("digest")).count()
        total_rows, hot_keys = key_counts.agg(
            F.sum(key_size),
            collect_list(when(key_size > rows_per_task, struct("digest", key_size))),
        ).first()
        self.tasks = estimate_task_count(df.sparkSession, total_rows or 0)
        self._all_heavy = total_rows == sum(count for _, count in hot_keys)
        # Slice counts are rounded up to powers of two, so each row's key is checked against only a few sets.
        self._heavy = defaultdict(list)
        for digest, count in hot_keys:
            self._heavy[1 << ((count - 1) // rows_per_task).bit_length()].append(digest)

    def by(self, *salt_columns: ColumnOrName) -> Column:
        """Return a row's slice id (salt) within its key. Rows with equal ``salt_columns`` share a slice."""
        slice_counts = (
            when(self._digest.isin(digests), count)
            for count, digests in self._heavy.items()
        )
        return pmod(xxhash64(*salt_columns), coalesce(*slice_counts, lit(1)))

    def gather(self, df: DataFrame, slice_id: Column) -> DataFrame:
        """Add ``slice_id`` as ``SLICE_COLUMN`` and repartition by key and slice."""
        return df.withColumn(SLICE_COLUMN, slice_id).repartition(
            self.tasks, self.key, SLICE_COLUMN
        )

    def reduce(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate`` to ``df``. Each of its steps must include the key in its grouping columns.

        Regular keys are shuffled once for all steps. Hot keys are not pre-partitioned, so each step reshuffles them.
        """
        return self.apart(
            df,
            lambda regular_rows: aggregate(
                regular_rows.repartition(self.tasks, self.key)
            ),
            aggregate,
        )

    def apart(
        self,
        df: DataFrame,
        transform_regular: Callable[[DataFrame], DataFrame],
        transform_hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``transform_regular`` to single-slice keys and ``transform_hot`` to hot keys, and union the results."""
        if not self._heavy:
            return transform_regular(df)
        if self._all_heavy:
            return transform_hot(df)
        is_hot = self._digest.isin(
            [digest for digests in self._heavy.values() for digest in digests]
        )
        return transform_regular(df.where(~is_hot)).unionByName(
            transform_hot(df.where(is_hot))
        )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
