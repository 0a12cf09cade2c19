"""Apply privacy erasure requests to the stored tables while preserving all sales totals."""

import warnings
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from balcao.functions.numeric import tally
from balcao.marts.customer import customer_mart
from balcao.model.rules import filter_not_null
from balcao.model.star import StarSchema
from balcao.operators.frames import union_by_name
from balcao.plans.run import resolve_trusted_table
from balcao.session import run_concurrently
from balcao.sources import tables
from balcao.sources.erasures import ErasedCustomers, record_erasures
from balcao.sources.tables import Table
from balcao.sources.warehouse import Warehouse, collect_partition_values

# Sales tables other than the trusted table. Their rows are anonymised rather than deleted.
SALES_TABLES = (
    tables.FACT,
    tables.REJECTED_TRUSTED,
    tables.REJECTED_FACT,
    tables.REJECTED_EVENTS,
    tables.EVENT_LOG,
)


def erase_customers(warehouse: Warehouse, registry: DataFrame, run_date: date) -> None:
    """Remove the hashes of customers who requested erasure from every table downstream of the raw layer.

    Their sales permanently become guest sales: the requests are recorded first, and all later loads and
    streams apply them to their input. Only partitions containing an erased hash are rewritten, and no previous
    table version retains it. ``run_date`` is the date for which the customer mart was built.
    """
    record_erasures(warehouse, registry)
    erased = ErasedCustomers(warehouse)

    def anonymise_customer_mart(mart: DataFrame) -> DataFrame:
        # Distinct order counts and favourites are non-additive, so recompute the guest row from the fact table.
        guests = customer_mart(
            StarSchema.stored(warehouse).where(col("cpf_hash").isNull()), run_date
        )
        return erased.unconcerned(filter_not_null(mart, "cpf_hash")).unionByName(guests)

    transforms_by_table = {
        **dict.fromkeys(
            (resolve_trusted_table(warehouse), *SALES_TABLES), erased.anonymised
        ),
        **dict.fromkeys((tables.CUSTOMERS, tables.LIVE_CUSTOMERS), erased.unconcerned),
    }

    def apply_erasure(table: Table, transform) -> None:
        if not warehouse.exists(table):
            return
        warehouse.finish_pending(table)
        affected_rows = erased.concerned(warehouse.read(table))
        if table.partition_by:
            if partitions := collect_partition_values(table, affected_rows):
                warehouse.replace(
                    table, transform(warehouse.read(table, partitions)), partitions
                )
            return
        if not affected_rows.isEmpty():
            warehouse.write(table, transform(warehouse.read(table)))
        if not erased.concerned(warehouse.earlier_version(table)).isEmpty():
            warehouse.overwrite_earlier_version(table)

    run_concurrently(
        warehouse.spark,
        (partial(apply_erasure, *entry) for entry in transforms_by_table.items()),
    )
    apply_erasure(tables.CUSTOMER_MART, anonymise_customer_mart)
    warn_of_abandoned_staging(warehouse)


def warn_of_abandoned_staging(warehouse: Warehouse) -> None:
    """Warn about orphaned staging folders, which privacy jobs do not clean up."""
    if folders := warehouse.abandoned_staging():
        message = f"Killed jobs left copies that may hold personal data. Remove them: {', '.join(folders)}"
        warnings.warn(message, stacklevel=3)


def audit_customer_hashes(
    warehouse: Warehouse, mart_columns: Sequence[str] = ("receita_total",)
) -> DataFrame:
    """Report each hash's trusted and fact row counts, presence in the customer dimension, and ``mart_columns``."""
    one = lit(1)
    occurrences = union_by_name(
        [
            warehouse.read(tables.TRUSTED).select(
                "cpf_hash", one.alias("linhas_trusted")
            ),
            warehouse.read(tables.FACT).select("cpf_hash", one.alias("linhas_fato")),
            warehouse.read(tables.CUSTOMERS).select(
                "cpf_hash", one.alias("na_dimensao")
            ),
            warehouse.read(tables.CUSTOMER_MART).select("cpf_hash", *mart_columns),
        ]
    )
    return occurrences.groupBy("cpf_hash").agg(
        tally("linhas_trusted").alias("linhas_trusted"),
        tally("linhas_fato").alias("linhas_fato"),
        (count("na_dimensao") > 0).alias("na_dimensao"),
        *(F.max(name).alias(name) for name in mart_columns),
    )
