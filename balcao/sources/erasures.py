"""Suppression list of erased customers, checked by every batch load and stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, when

from balcao.functions.text import ascii_lower
from balcao.operators.joins import LookupTable
from balcao.sources.tables import ERASED_CUSTOMERS
from balcao.sources.warehouse import Warehouse

CUSTOMER_COLUMNS = ("cpf_hash", "id_cliente")


def record_erasures(warehouse: Warehouse, registry_df: DataFrame) -> None:
    """Record every customer who ever requested erasure, storing digests so the list exposes no customer hashes."""
    requests_df = registry_df.where(
        col("cpf_hash").isNotNull() & (col("flg_exclusao") == 1)
    )
    new_digests_df = requests_df.select(_digest().alias("resumo")).subtract(
        warehouse.read_or_empty(ERASED_CUSTOMERS)
    )
    if not new_digests_df.isEmpty():
        warehouse.append(ERASED_CUSTOMERS, new_digests_df)


def nullify_erased_customers(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Null out the hashes of erased customers in incoming rows, so their sales count as guest sales."""
    if "cpf_hash" in df.columns and warehouse.exists(ERASED_CUSTOMERS):
        return ErasedCustomers(warehouse).anonymised(df)
    return df


class ErasedCustomers:
    """Lookup of customers with a recorded erasure. Hash matching is case-insensitive."""

    def __init__(self, warehouse: Warehouse):
        digests_df = warehouse.read_or_empty(ERASED_CUSTOMERS).selectExpr(
            "resumo AS _digest", "true AS _erased"
        )
        self._digests = LookupTable(digests_df, ["_digest"], small_side=True)

    def concerned(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to erased customers."""
        return self._join(df, "left_semi")

    def unconcerned(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to erased customers, including guest rows."""
        return self._join(df, "left_anti")

    def anonymised(self, df: DataFrame) -> DataFrame:
        """Return all rows, with the hashes of erased customers set to null."""
        not_erased = col("_erased").isNull()
        nullified_cols = {
            name: when(not_erased, col(name))
            for name in CUSTOMER_COLUMNS
            if name in df.columns
        }
        return self._join(df, "left").withColumns(nullified_cols).drop("_erased")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return self._digests.attach_to_few(
            df.withColumn("_digest", _digest()), how
        ).drop("_digest")


def _digest() -> Column:
    return sha2(ascii_lower("cpf_hash"), 256)
