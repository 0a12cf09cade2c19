"""Time series operators for aggregated data. Windows hold one row per period, never one per item."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from balcao.functions.columns import ColumnOrName
from balcao.functions.numeric import percent
from balcao.functions.periods import Period


def build_date_spine(
    spark: SparkSession, period: Period, date_column: str
) -> DataFrame:
    """Return one row for every date in the period."""
    offsets = spark.range(period.days, numPartitions=1)
    return offsets.select(
        date_add(lit(period.first), col("id").cast("int")).alias(date_column)
    )


def fill_missing_days(
    df: DataFrame,
    group_by: Sequence[str],
    date_column: str,
    measure: str,
    period: Period,
) -> DataFrame:
    """Return a row per group for every date in the period, filling missing dates with 0.

    ``df`` must have at most one row per group and date, all within the period. Each row is exploded over
    the gap that follows it, so the input is read once and no cross join of groups and dates is needed.
    """
    window = Window.partitionBy(*group_by).orderBy(date_column)
    date_ranges = df.withColumns(
        {
            "_from": when(
                lag(date_column).over(window).isNull(), lit(period.first)
            ).otherwise(col(date_column)),
            "_to": coalesce(
                date_sub(lead(date_column).over(window), 1), lit(period.last)
            ),
        }
    )
    exploded = date_ranges.withColumn("_day", explode(sequence("_from", "_to")))
    filled_value = when(col("_day") == col(date_column), col(measure)).otherwise(0)
    return exploded.select(
        *group_by, col("_day").alias(date_column), filled_value.alias(measure)
    )


def lag_by_rows(
    measure: str, group_by: Sequence[str], order_by: Sequence[str], offset: int
) -> Column:
    """Return the value ``offset`` rows earlier in the series, ignoring gaps between periods."""
    return lag(measure, offset).over(Window.partitionBy(*group_by).orderBy(*order_by))


def lag_by_periods(
    measure: str, group_by: Sequence[str], period_index: str, offset: int
) -> Column:
    """Return the value exactly ``offset`` periods earlier by ``period_index``, or null if that period is missing."""
    return F.max(measure).over(
        Window.partitionBy(*group_by)
        .orderBy(period_index)
        .rangeBetween(-offset, -offset)
    )


def cumulative_sum(
    measure: ColumnOrName, group_by: Sequence[ColumnOrName], order_by: str
) -> Column:
    """Return the sum of the series up to and including the current period."""
    return F.sum(measure).over(
        Window.partitionBy(*group_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def share_of_total(measure: str, group_by: Sequence[str]) -> Column:
    """Return an aggregated measure as a percentage of its group's total, to two decimals."""
    return percent(measure, F.sum(measure).over(Window.partitionBy(*group_by)))
