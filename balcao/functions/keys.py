"""Hash-based surrogate keys and bucketing."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, md5, pmod, xxhash64

from balcao.functions.columns import ColumnOrName


def surrogate_key(*columns: ColumnOrName, null_as_empty: bool = False) -> Column:
    """Return the hex MD5 of the concatenated columns. Any null input gives null unless ``null_as_empty``.

    The key is derived from the row itself, so loading the fact table needs no dimension joins. There is
    no separator, so different inputs can produce the same key; the dimensions resolve these collisions.
    """
    return md5(concat_ws("", *columns) if null_as_empty else concat(*columns))


def hash_bucket(key: ColumnOrName, num_buckets: int) -> Column:
    """Return a deterministic, zero-based bucket number for partitioning a table by key."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
