"""Refresh the daily mart incrementally, without recomputing its history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from balcao.functions.periods import PERIOD_FLAGS
from balcao.marts.daily import daily_mart
from balcao.model.star import StarSchema
from balcao.plans.run import RunContext
from balcao.sources.tables import DAILY_MART
from balcao.sources.warehouse import (
    Warehouse,
    partition_filter,
    collect_partition_values,
)


def replace_daily_window(warehouse: Warehouse, run: RunContext) -> None:
    """Overwrite the mart's rows in the run's window with rows recomputed from the fact table.

    Earlier rows keep their dimension attributes and measures. Their period flags would go stale, so dates
    whose flags differ from the calendar's are rewritten with current flags: three dates on a typical day,
    more at a month or year boundary.
    """
    star = StarSchema.stored(warehouse)
    mart = warehouse.read(DAILY_MART)
    stale_dates = collect_partition_values(
        DAILY_MART, _find_stale_dates(mart, star, run)
    )
    historical = mart.where(
        partition_filter(
            DAILY_MART, (day for day in stale_dates if day < run.window_start)
        )
    )
    recomputed = daily_mart(star.where(col("dt_venda") >= run.window_start))
    warehouse.replace(
        DAILY_MART,
        recomputed.unionByName(star.label(historical, *PERIOD_FLAGS)),
        stale_dates,
    )


def _find_stale_dates(mart: DataFrame, star: StarSchema, run: RunContext) -> DataFrame:
    flags = struct(*PERIOD_FLAGS)
    flags_by_date = (
        mart.select("dt_venda", *PERIOD_FLAGS)
        .distinct()
        .select("dt_venda", flags.alias("stored_flags"))
    )
    in_window = col("dt_venda") >= run.window_start
    return star.label(flags_by_date, *PERIOD_FLAGS).where(
        in_window | (flags != col("stored_flags"))
    )
