"""Cube aggregation with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    posexplode,
    raise_error,
    struct,
    when,
)

from balcao.functions.numeric import tally
from balcao.operators.frames import union_by_name
from balcao.operators.slices import estimate_task_count

# Approximate number of (value, subtotal) pairs that fit in the memory of one typical row.
_PAIRS_PER_ROW = 8


def exact_cube(
    df: DataFrame,
    fields: Sequence[str],
    level: str,
    sums: Sequence[str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Cube by ``fields``, summing the ``sums`` columns. ``distinct`` maps output names to distinct-count columns.

    ``level`` names the grouping ID column: one bit is set per rolled-up field, with the first field as the highest bit.

    For four fields and two distinct counts, Spark's built-in cube shuffles 48 copies of every row. Here sums
    are rolled up from the finest-grained cells, and (value, cell) pairs are deduplicated and repartitioned by
    value before being exploded to their subtotals. The exploded rows are therefore never shuffled, and
    the partition count scales with their number.
    Subtotals are keyed internally by 64-bit hash codes; a collision fails the job rather than miscounting.
    """
    hashes = ", ".join(
        f"xxhash64({position}, {field})" for position, field in enumerate(fields)
    )
    cell = expr(f"array({hashes})")
    codes = _subtotal_codes("_cell", len(fields))

    cells = (
        df.groupBy(*fields)
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumn("_cell", cell)
    )
    labels = (
        when(col(level).bitwiseAND(bit) == 0, col(f)).alias(f)
        for f, bit in _bits(fields).items()
    )
    subtotals = (
        cells.selectExpr("*", f"posexplode({codes}) AS ({level}, _code)")
        .groupBy("_code", struct(level, *labels).alias("_labels"))
        .agg(*(F.sum(name).alias(name) for name in sums))
    )

    hash_cols = [f"_part{position}" for position in range(len(fields))]
    num_partitions = estimate_task_count(
        df.sparkSession, df.count() * len(distinct) * 2 ** len(fields) // _PAIRS_PER_ROW
    )
    distinct_counts = (
        df.select(
            *(cell[position].alias(name) for position, name in enumerate(hash_cols)),
            posexplode(array(*distinct.values())).alias("_kind", "_member"),
        )
        .where(col("_member").isNotNull())
        .distinct()
        .repartition(num_partitions, "_member")
        .withColumn("_cell", array(*hash_cols))
        .selectExpr("_member", "_kind", f"explode({codes}) AS _code")
        .distinct()
        .groupBy("_code", "_kind")
        .count()
    )

    checked_labels = when(count("_labels") == 1, F.max("_labels")).otherwise(
        raise_error("Subtotal codes collide.")
    )
    cube = union_by_name([subtotals, distinct_counts]).groupBy("_code")
    return cube.agg(
        checked_labels.alias("_labels"),
        *(F.max(name).alias(name) for name in sums),
        *(
            tally("count", col("_kind") == index).alias(name)
            for index, name in enumerate(distinct)
        ),
    ).select("_labels.*", *sums, *distinct)


def _bits(fields: Sequence) -> dict:
    """Map each field to the grouping ID bit that marks it as rolled up."""
    return {
        field: 1 << (len(fields) - 1 - position)
        for position, field in enumerate(fields)
    }


def _subtotal_codes(cell_col: str, num_fields: int) -> str:
    """Build SQL for a cell's subtotal code at each level: the XOR of the grouped fields' hashes."""
    bits = _bits(range(num_fields))
    grouping_sets = (
        [f"{cell_col}[{field}]" for field, bit in bits.items() if not level & bit]
        for level in range(2**num_fields)
    )
    return f"array({', '.join(' ^ '.join(hashes) or '0L' for hashes in grouping_sets)})"
