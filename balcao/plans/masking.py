"""Mask taxpayer numbers that leaked into the stored tables through coupon and tracking text."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from balcao.functions.numeric import tally
from balcao.model.dimensions import channel_key
from balcao.operators.frames import union_by_name
from balcao.operators.joins import LookupTable, lookup_join
from balcao.plans.erasure import SALES_TABLES, warn_of_abandoned_staging
from balcao.plans.full_load import build_derived_table
from balcao.plans.run import RunContext, resolve_trusted_table
from balcao.session import run_concurrently
from balcao.sources.privacy import (
    TAXPAYER_NUMBER_PATTERN,
    get_free_text_columns,
    mask_free_text,
    record_masking,
)
from balcao.sources.tables import CHANNELS, COUPON_MART, FACT, ITEM_KEY, TRUSTED, Table
from balcao.sources.warehouse import Warehouse, collect_partition_values


def mask_taxpayer_numbers(warehouse: Warehouse, run: RunContext) -> None:
    """Mask taxpayer numbers in free text downstream of the raw layer, rewriting only the affected partitions.

    The channel key is a hash of the medium, so the fact's keys are recomputed from the masked text. The channel
    dimension and coupon mart are rebuilt, which merges rows that become duplicates. The trusted table is masked
    after the fact because it is the only record of which keys change, so an interrupted run is safe to retry.

    Masking is recorded in the warehouse, so all later loads and streams mask their input.
    """
    record_masking(warehouse)
    warehouse.finish_pending(FACT)
    _mask_fact(warehouse)
    other_tables = (
        table
        for table in (resolve_trusted_table(warehouse), *SALES_TABLES)
        if table is not FACT
    )
    run_concurrently(
        warehouse.spark,
        (partial(_mask_table, warehouse, table) for table in other_tables),
    )
    for table in (CHANNELS, COUPON_MART):
        warehouse.write(table, build_derived_table(warehouse, table, run))
        warehouse.overwrite_earlier_version(table)
    warn_of_abandoned_staging(warehouse)


def count_free_text_values(warehouse: Warehouse) -> DataFrame:
    """Count rows per coupon and per medium in the trusted table, fact, channel dimension and coupon mart."""
    counts_by_table = {
        table: df.groupBy(
            *get_free_text_columns(df), *(["id_canal"] if table is FACT else [])
        ).count()
        for table, df in warehouse.read_all(
            [TRUSTED, FACT, CHANNELS, COUPON_MART]
        ).items()
    }
    counts_by_table[FACT] = lookup_join(
        counts_by_table[FACT],
        warehouse.read(CHANNELS).select("id_canal", "des_midia_canal"),
        ["id_canal"],
    )
    unpivoted = union_by_name(
        df.withColumn("tabela", lit(table.name)).unpivot(
            ["tabela", "count"], get_free_text_columns(df), "campo", "valor"
        )
        for table, df in counts_by_table.items()
    )
    return unpivoted.groupBy("tabela", "campo", "valor").agg(
        tally("count").alias("linhas")
    )


def _mask_fact(warehouse: Warehouse) -> None:
    join_keys = [*ITEM_KEY, "dt_venda", "id_canal"]
    unmasked = warehouse.read(TRUSTED).where(
        col("des_midia_canal").rlike(TAXPAYER_NUMBER_PATTERN)
    )
    key_mapping = mask_free_text(
        unmasked.withColumn("id_canal", channel_key())
    ).groupBy(*join_keys)
    key_mapping = key_mapping.agg(F.min(channel_key()).alias("_masked_key"))
    key_mapping = LookupTable(key_mapping, join_keys, null_safe=True, small_side=True)
    fact = warehouse.read(FACT)
    if partitions := collect_partition_values(
        FACT,
        union_by_name([fact.where(_contains_taxpayer_number(fact)), key_mapping.table]),
    ):
        masked = key_mapping.attach_to_few(
            mask_free_text(warehouse.read(FACT, partitions))
        )
        warehouse.replace(
            FACT,
            masked.withColumn("id_canal", coalesce("_masked_key", "id_canal")),
            partitions,
        )


def _mask_table(warehouse: Warehouse, table: Table) -> None:
    warehouse.finish_pending(table)
    df = warehouse.read_or_empty(table)
    if partitions := collect_partition_values(
        table, df.where(_contains_taxpayer_number(df))
    ):
        warehouse.replace(
            table, mask_free_text(warehouse.read(table, partitions)), partitions
        )


def _contains_taxpayer_number(df: DataFrame) -> Column:
    return concat_ws(" ", *get_free_text_columns(df)).rlike(TAXPAYER_NUMBER_PATTERN)
