"""Upserts for tables that have no MERGE statement.

An upsert runs in three phases, each reading less of the target. :func:`locate` scans one key column to find
the partitions that may contain a match. :func:`plan_changes` reads the key and compared columns of those
partitions and returns the source rows that cause an insert or update. :func:`apply_changes` joins only those
changes to the full rows of the affected partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from balcao.operators.frames import collect_distinct_elements, union_by_name
from balcao.operators.joins import LookupTable, lookup_join
from balcao.operators.sieve import BloomFilter
from balcao.session import materialize

ACTION_COLUMN = "acao"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

REASON_COLUMN = "motivo"
NULL_KEY, CONFLICT = "null_key", "conflict"

# Optional boolean source column: update the matching target rows even if no compared column differs.
FORCE_UPDATE_COLUMN = "_force"
# Columns added by compare_with_target.
MATCHES = "_matches"
DIFFERING = "_differing"
PARTITIONS = "_partitions"


@dataclass(frozen=True)
class MergeRule:
    """Configuration for matching source rows to target rows and updating them.

    A target row that matches a source row on ``keys`` is updated if any ``compared`` column differs,
    using null-safe comparison. Only the ``compared`` and ``carried`` columns are overwritten.
    """

    keys: tuple[str, ...]
    compared: tuple[str, ...]
    partition_by: str
    carried: tuple[str, ...] = ()

    @property
    def updated(self) -> tuple[str, ...]:
        return self.compared + self.carried


class ValidatedSource(NamedTuple):
    """Accepted rows, deduplicated by key, and rejected rows with their rejection reason."""

    accepted: DataFrame
    rejected: DataFrame


def validate_source(
    source: DataFrame, keys: Sequence[str], agree_on: Sequence[str] | None = None
) -> ValidatedSource:
    """Deduplicate by key, rejecting null key columns and conflicts in ``agree_on`` (default: all non-key columns)."""
    value_columns = [name for name in source.columns if name not in keys]
    agree_on = list(agree_on or value_columns)
    has_key = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    keyed = source.where(has_key)
    row = struct(*agree_on, *(name for name in value_columns if name not in agree_on))
    min_max = keyed.groupBy(*keys).agg(
        F.min(row).alias("_least"), F.max(struct(*agree_on)).alias("_most")
    )
    is_consistent = struct(*agree_on) == col("_most")
    per_key = materialize(
        min_max.select(*keys, "_least.*", "_most")
        .withColumn("_agrees", is_consistent)
        .drop("_most")
    )
    conflicting = lookup_join(
        keyed, per_key.where("NOT _agrees").select(*keys), keys, "left_semi"
    )
    rejected = union_by_name(
        [
            source.where(~has_key).withColumn(REASON_COLUMN, lit(NULL_KEY)),
            conflicting.withColumn(REASON_COLUMN, lit(CONFLICT)),
        ]
    )
    return ValidatedSource(per_key.where("_agrees").drop("_agrees"), rejected)


def locate(target: DataFrame, source: DataFrame, key: str, partition_by: str) -> list:
    """Return the ``target`` partitions that contain any source value of ``key``, scanning that column once.

    If the source keys are too large to broadcast, a Bloom filter drops most of the target first. The two sides are
    then matched by a union and aggregation, so each task shuffles one row per key value regardless of skew.
    """
    source_keys = LookupTable(source.select(key).dropna().distinct(), [key])
    target_keys = target.select(key, partition_by)
    if source_keys.fits_broadcast:
        return [
            value
            for (value,) in source_keys.attach(target_keys, "left_semi")
            .select(partition_by)
            .distinct()
            .collect()
        ]
    combined = union_by_name(
        [
            BloomFilter(source_keys.table, [key]).candidates(target_keys),
            source_keys.table.withColumn("_wanted", lit(True)),
        ]
    )
    per_key = combined.groupBy(key).agg(
        collect_set(partition_by).alias(PARTITIONS), bool_or("_wanted").alias("_wanted")
    )
    return collect_distinct_elements(per_key.where("_wanted"), PARTITIONS)


def compare_with_target(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Annotate each source row with a summary of its matching target rows.

    Adds the match count, the compared columns that differ in any match, and the partitions of the matches
    that need an update. ``source`` must have unique keys and should be materialised, as it is read twice.
    """
    force_update = (
        col(FORCE_UPDATE_COLUMN)
        if FORCE_UPDATE_COLUMN in source.columns
        else lit(False)
    )
    incoming = source.select(
        *rule.keys,
        struct(*rule.compared, force_update.alias(FORCE_UPDATE_COLUMN)).alias("_new"),
    )
    incoming = LookupTable(incoming, rule.keys)
    existing = target.select(*rule.keys, *rule.compared, rule.partition_by)
    if not incoming.fits_broadcast:
        existing = BloomFilter(incoming.table, rule.keys).candidates(existing)
    matched = incoming.attach(existing, "inner")
    changed_columns = [when(bool_or(_differs(name)), name) for name in rule.compared]
    match_summary = matched.groupBy(*rule.keys).agg(
        count("*").alias(MATCHES),
        array_compact(array(*changed_columns)).alias(DIFFERING),
        collect_set(when(_needs_update(rule), col(rule.partition_by))).alias(
            PARTITIONS
        ),
    )
    return source.join(match_summary, list(rule.keys), "left").fillna(0, [MATCHES])


def plan_changes(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the source rows that cause an insert or update, with their action and affected partitions."""
    is_new = col(MATCHES) == 0
    changes = compare_with_target(target, source, rule).where(
        is_new | (array_size(PARTITIONS) > 0)
    )
    return changes.withColumns(
        {
            ACTION_COLUMN: when(is_new, INSERTED).otherwise(UPDATED),
            PARTITIONS: when(is_new, array(rule.partition_by)).otherwise(
                col(PARTITIONS)
            ),
        }
    ).drop(MATCHES, DIFFERING)


def apply_changes(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Apply planned changes to the target and tag each row with its action. No rows are deleted or deduplicated.

    If the updates are too large to broadcast, only target rows that pass a Bloom filter are shuffled for the join.
    """
    force_update = (
        col(FORCE_UPDATE_COLUMN)
        if FORCE_UPDATE_COLUMN in changes.columns
        else lit(False)
    )
    updates = changes.where(col(ACTION_COLUMN) == UPDATED)
    updates = updates.select(
        *rule.keys,
        struct(*rule.updated, force_update.alias(FORCE_UPDATE_COLUMN)).alias("_new"),
    )
    action = when(col("_new").isNotNull() & _needs_update(rule), UPDATED).otherwise(
        KEPT
    )
    is_updated = col(ACTION_COLUMN) == UPDATED
    new_values = {
        name: when(is_updated, col(f"_new.{name}")).otherwise(col(name))
        for name in rule.updated
    }
    updates = LookupTable(updates, rule.keys)

    def merge_into(df: DataFrame) -> DataFrame:
        existing = (
            updates.attach(df).withColumn(ACTION_COLUMN, action).withColumns(new_values)
        )
        return union_by_name(
            [existing, changes.where(col(ACTION_COLUMN) == INSERTED)]
        ).selectExpr(*target.columns, ACTION_COLUMN)

    if updates.fits_broadcast:
        return merge_into(target)
    bloom_filter = BloomFilter(updates.table, rule.keys)
    merged = merge_into(bloom_filter.candidates(target)).hint(
        "rebalance", rule.partition_by
    )
    return merged.unionByName(
        bloom_filter.others(target).withColumn(ACTION_COLUMN, lit(KEPT))
    )


def upsert(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge a source with unique keys into the target and return all rows, each tagged with its action."""
    return apply_changes(target, materialize(plan_changes(target, source, rule)), rule)


def _differs(name: str) -> Column:
    return expr(f"{name} IS DISTINCT FROM _new.{name}")


def _needs_update(rule: MergeRule) -> Column:
    return greatest(col(f"_new.{FORCE_UPDATE_COLUMN}"), *map(_differs, rule.compared))
