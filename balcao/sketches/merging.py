"""Salting for tree aggregation of sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id

MERGE_SALT_BUCKETS = 512


def merge_salt() -> Column:
    """Return a salt column to use as an extra grouping key in the first stage of a sketch aggregation.

    Each input task produces one sketch per group. With few groups and a million tasks, merging them
    in one task per group would take longer than the scan, so they are first merged per salt bucket.
    """
    return (spark_partition_id() % MERGE_SALT_BUCKETS).alias("_branch")
