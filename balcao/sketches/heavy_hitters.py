"""Detection of heavy hitters: very frequent values, such as a placeholder customer ID."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from balcao.sketches.merging import merge_salt

# A frequent-items sketch with m counters has an error below 4 / m of the row count. Allocating this many
# counters per potential heavy hitter keeps the error under 5% of the share threshold.
COUNTERS_PER_VALUE = 80


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each string column's non-null values found in at least ``min_share`` of rows, with estimated counts.

    A single scan builds a sketch per column, and only sketches are shuffled. Values somewhat below the
    threshold may also be returned, but none below half of it.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(COUNTERS_PER_VALUE / min_share)
    sketch_exprs = (
        expr(f"approx_top_k_accumulate({c}, {num_counters}) AS {c}") for c in columns
    )
    partials = (
        df.select(*columns, merge_salt())
        .groupBy("_branch")
        .agg(count("*").alias("_rows"), *sketch_exprs)
    )
    top_k_exprs = (
        expr(
            f"approx_top_k_estimate(approx_top_k_combine({c}, {num_counters}), {top_k}) AS {c}"
        )
        for c in columns
    )
    # Group by a constant key: unlike a global aggregate, it returns no row when there are no sketches to combine.
    merged = partials.groupBy(lit(0).alias("_all")).agg(
        F.sum("_rows").alias("_rows"), *top_k_exprs
    )
    candidates = merged.unpivot("_rows", list(columns), "campo", "valores").select(
        "_rows", "campo", inline("valores")
    )
    is_frequent = col("item").isNotNull() & (
        col("count") >= col("_rows") * min_share * 0.75
    )
    return candidates.where(is_frequent).select(
        "campo", col("item").alias("valor"), col("count").alias("linhas")
    )
