"""Joins that handle inputs of any size and skewed join keys."""

import operator
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from balcao.operators.frames import union_by_name
from balcao.operators.sieve import BloomFilter
from balcao.session import (
    materialize_with_metrics,
    run_concurrently,
    shuffle_partitions,
)

# Keys whose row count exceeds this session setting are distributed across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.balcao.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000
# Only the most frequent keys are treated as hot; any other key holds under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Broadcast size limit for a table known to be much smaller than the other side of the join.
SMALL_SIDE_BYTES = 2**26

_SALTS_PER_TASK = 4
_FIELD_BYTES = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on keys with the same names on both sides."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    The predicate only affects partitioning, so a hash collision cannot change a result.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.groupBy(key_hash.alias("digest")).count().where(col("count") > threshold)
    )
    hot_hashes = [
        row.digest for row in hot_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


class LookupTable:
    """The lookup side of a join, with few rows per key, materialised once to measure its size.

    It is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``, which
    avoids shuffling the large side; the optimiser alone would learn the size of an aggregate only
    after starting that shuffle. Otherwise both sides are shuffled, with hot keys salted.

    Set ``small_side`` if the table is inherently much smaller than the other side. This raises the broadcast
    threshold to at least ``SMALL_SIDE_BYTES``, unless broadcasts are disabled for the session.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        null_safe: bool = False,
        small_side: bool = False,
    ):
        self.keys = list(keys)
        self._small_side = small_side
        self._join = join_null_safe if null_safe else _join_plain
        row_bytes = sum(
            _estimate_size_in_bytes(col(field.name), field.dataType)
            for field in lookup_df.schema
        )
        self.table, metrics = materialize_with_metrics(
            lookup_df, size=F.sum(row_bytes), count=count("*")
        )
        self.size_in_bytes = metrics["size"] or 0
        self.row_count = metrics["count"]

    @property
    def is_empty(self) -> bool:
        return self.row_count == 0

    @property
    def fits_broadcast(self) -> bool:
        limit = _get_broadcast_threshold(self.table.sparkSession)
        return self.size_in_bytes <= (
            max(limit, SMALL_SIDE_BYTES) if self._small_side and limit > 0 else limit
        )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to this table. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        self._check_key_types(df)
        if self.fits_broadcast:
            return self._join(df, broadcast(self.table), self.keys, how)
        # The merge hint stops the optimiser from broadcasting based on an underestimated size.
        is_hot = build_hot_key_predicate(df, self.keys)
        if is_hot is None:
            return self._join(df, self.table.hint("merge"), self.keys, how)
        # Salting by input partition separates even identical rows, and unlike a random salt it
        # sends each row to the same partition when a task is retried.
        num_salts = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
        salted = df.withColumn(
            "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        )
        max_salt = when(is_hot, num_salts - 1).otherwise(0)
        replicated = self.table.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        return self._join(
            salted, replicated.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def attach_to_few(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join like :meth:`attach` when few rows match, using a Bloom filter to avoid shuffling rows that cannot."""
        if self.fits_broadcast:
            return self.attach(df, how)
        joined = self.attach(self._sieve.candidates(df), how)
        return (
            union_by_name([joined, self._sieve.others(df)])
            if how in ("left", "left_anti")
            else joined
        )

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self.table, self.keys)

    def _check_key_types(self, df: DataFrame) -> None:
        input_types = dict(df.dtypes)
        lookup_types = dict(self.table.dtypes)
        if any(input_types[key] != lookup_types[key] for key in self.keys):
            raise TypeError(
                f"Both sides must have the same types for {', '.join(self.keys)}, to hash alike."
            )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a ``lookup_df`` with few rows per key; see :class:`LookupTable`."""
    return LookupTable(lookup_df, keys, null_safe).attach(df, how)


def lookup_join_all(
    df: DataFrame, lookup_factories: Iterable[Callable[[], LookupTable]]
) -> DataFrame:
    """Build lookup tables concurrently from their factories, then left-join each one to ``df``.

    The largest is joined first, so any hot key detection it needs does not recompute earlier joins.
    """
    lookups = run_concurrently(df.sparkSession, lookup_factories)
    for lookup in sorted(lookups, key=lambda lookup: -lookup.size_in_bytes):
        df = lookup.attach(df)
    return df


def _join_plain(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _estimate_size_in_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the memory that one value takes in a hash table, erring on the high side."""
    overhead = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return coalesce(overhead + octet_length(value), overhead)
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_size_in_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            overhead,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            overhead,
            lambda acc, x: acc + _estimate_size_in_bytes(x, kind.elementType),
        )
        return coalesce(array_bytes, overhead)
    return overhead


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
