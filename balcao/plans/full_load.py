"""Initial load or full rebuild of the trusted table, dimensions, fact and marts from raw order items."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from balcao.marts.coupon import coupon_mart
from balcao.marts.customer import customer_mart
from balcao.marts.daily import daily_mart
from balcao.marts.monthly import build_monthly_mart
from balcao.marts.product import product_mart
from balcao.model.dimensions import build_dimension
from balcao.model.fact import build_fact_from_stored
from balcao.model.star import StarSchema
from balcao.model.trusted import clean_sales
from balcao.plans.run import CATCH_UP_STATE, REFRESH_STATE, STREAM_STATE, RunContext
from balcao.session import run_concurrently
from balcao.sources import schemas, tables
from balcao.sources.privacy import apply_privacy_rules
from balcao.sources.tables import Table
from balcao.sources.warehouse import Warehouse, rebalance_partitions

# Tables derived from the trusted table, in dependency order. Each stage reads only from earlier stages.
BUILD_STAGES = (
    (*tables.DIMENSIONS, tables.FACT),
    (tables.DAILY_MART, tables.CUSTOMER_MART, tables.PRODUCT_MART, tables.COUPON_MART),
    (tables.MONTHLY_MART,),
)


def full_load(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    run: RunContext,
    only: Collection[Table] = tables.CORE_TABLES,
) -> None:
    """Overwrite the trusted table, then rebuild the downstream tables from it alone.

    Each existing table stays readable until its replacement is complete, so a failed load loses no data.
    ``only`` restricts the load to a subset of tables and must include their upstream dependencies.
    """
    schemas.check_schema("raw sales", raw_sales.schema, schemas.SALES)
    trusted = rebalance_partitions(
        tables.TRUSTED, apply_privacy_rules(warehouse, clean_sales(raw_sales))
    )
    warehouse.write(tables.TRUSTED, run.stamp(tables.TRUSTED, trusted), gathered=True)
    for state_name in (REFRESH_STATE, CATCH_UP_STATE, STREAM_STATE):
        if warehouse.state(state_name):
            warehouse.save_state(state_name, {})
    rebuild_from_trusted(warehouse, run, only)


def rebuild_from_trusted(
    warehouse: Warehouse, run: RunContext, only: Collection[Table] = tables.CORE_TABLES
) -> None:
    """Rebuild the dimensions, fact and marts from the stored trusted table."""

    def rebuild_table(table: Table) -> None:
        warehouse.write(
            table, build_derived_table(warehouse, table, run), gathered=True
        )

    for stage in BUILD_STAGES:
        run_concurrently(
            warehouse.spark,
            (partial(rebuild_table, table) for table in stage if table in only),
        )


def build_derived_table(
    warehouse: Warehouse, table: Table, run: RunContext
) -> DataFrame:
    """Build a full dimension, fact or mart from its stored upstream tables, clustered by partition."""
    if table in tables.DIMENSIONS:
        return build_dimension(
            table, warehouse.read(tables.TRUSTED), run.run_date, run.calendar_start
        )
    if table is tables.FACT:
        return run.stamp(table, build_fact_from_stored(warehouse.read(tables.TRUSTED)))
    if table is tables.MONTHLY_MART:
        return build_monthly_mart(warehouse.read(tables.DAILY_MART))
    mart_builders = {
        tables.DAILY_MART: daily_mart,
        tables.CUSTOMER_MART: partial(customer_mart, run_date=run.run_date),
        tables.PRODUCT_MART: product_mart,
        tables.COUPON_MART: coupon_mart,
    }
    return mart_builders[table](StarSchema.stored(warehouse))
