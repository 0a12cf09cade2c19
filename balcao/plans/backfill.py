"""Reload a date range of the trusted table to pick up deletions and late corrections that merges miss."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from balcao.functions.numeric import tally, total
from balcao.model.rules import valid_revenue
from balcao.model.trusted import clean_sales
from balcao.operators.frames import union_by_name
from balcao.plans.run import RunContext
from balcao.sources import schemas
from balcao.sources.privacy import apply_privacy_rules
from balcao.sources.tables import TRUSTED
from balcao.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse, raw_sales: DataFrame, start_date: date, run: RunContext
) -> None:
    """Overwrite the trusted table's partitions from ``start_date`` onwards with the cleaned raw sales.

    Dates no longer in the source are emptied, and earlier dates are untouched. Downstream tables
    are stale until they are rebuilt.
    """
    schemas.check_schema("raw sales", raw_sales.schema, schemas.SALES)
    stored_dates = [
        day for day in warehouse.partitions(TRUSTED) if day >= start_date.isoformat()
    ]
    reloaded = apply_privacy_rules(
        warehouse, clean_sales(raw_sales).where(col("dt_venda") >= start_date)
    )
    warehouse.replace(TRUSTED, run.stamp(TRUSTED, reloaded), stored_dates)


def compute_daily_volume(trusted: DataFrame) -> DataFrame:
    """Return the row count and valid revenue per sale date."""
    return trusted.groupBy("dt_venda").agg(
        count("*").alias("linhas"), valid_revenue().alias("receita")
    )


def compare_volumes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`compute_daily_volume` results by date, using 0 where a date is missing from one."""
    is_before = col("antes")
    combined = union_by_name(
        [before.withColumn("antes", lit(True)), after.withColumn("antes", lit(False))]
    )
    return combined.groupBy("dt_venda").agg(
        tally("linhas", is_before).alias("linhas_antes"),
        tally("linhas", ~is_before).alias("linhas_depois"),
        total("receita", is_before).alias("receita_antes"),
        total("receita", ~is_before).alias("receita_depois"),
    )
