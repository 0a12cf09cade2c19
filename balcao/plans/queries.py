"""Load job entry points. Each reads a data directory and writes a new warehouse in shared scratch space."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from balcao.defaults import LOAD_DATE, REFRESH_DATE
from balcao.model.rules import filter_not_null
from balcao.model.trusted import clean_events, clean_sales
from balcao.plans import daily_window, erasure, masking, merges, summaries
from balcao.plans import full_load as loading
from balcao.plans.backfill import backfill, compare_volumes, compute_daily_volume
from balcao.plans.catch_up import catch_up
from balcao.plans.ingest import ingest_export, read_ingested_lines
from balcao.plans.refresh import refresh
from balcao.plans.run import RunContext
from balcao.session import materialize
from balcao.sources import raw, tables
from balcao.sources.compaction import compact, count_files_per_partition
from balcao.sources.warehouse import Warehouse


def build_loaded_warehouse(
    spark: SparkSession,
    data_dir: str,
    target_tables: Collection[tables.Table] = tables.CORE_TABLES,
) -> Warehouse:
    """Create a warehouse and run a full load of the sales in ``data_dir``."""
    warehouse = Warehouse.in_scratch(spark)
    loading.full_load(
        warehouse, raw.SALES.load(spark, data_dir), RunContext(LOAD_DATE), target_tables
    )
    return warehouse


def build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse, then run the full load and the next day's refresh."""
    warehouse = build_loaded_warehouse(spark, data_dir)
    refresh(warehouse, raw.RECENT_SALES.load(spark, data_dir), RunContext(REFRESH_DATE))
    return warehouse


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all twelve tables and return the row count and revenue of each stored table."""
    return summaries.compute_table_totals(build_loaded_warehouse(spark, data_dir))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a loaded warehouse from recent sales and return the row count and revenue of each table."""
    return summaries.compute_table_totals(build_refreshed_warehouse(spark, data_dir))


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh after the fact table, resume it from saved state and return daily totals for each layer."""
    interrupted_warehouse = build_loaded_warehouse(spark, data_dir)
    recent_sales = raw.RECENT_SALES.load(spark, data_dir)
    refresh(
        interrupted_warehouse,
        recent_sales,
        RunContext(REFRESH_DATE),
        stop_after=tables.FACT,
    )
    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    refresh(resumed_warehouse, recent_sales, RunContext(REFRESH_DATE))
    return summaries.summarize_layers_by_day(resumed_warehouse)


def refresh_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every change feed batch and return the trusted table's totals per sale date."""
    warehouse = build_loaded_warehouse(spark, data_dir, [tables.TRUSTED])
    catch_up(warehouse, raw.FEED.load(spark, data_dir))
    return summaries.summarize_trusted_by_day(warehouse.read(tables.TRUSTED))


def merge_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recent sales and return the trusted table with each row's merge action."""
    warehouse = build_loaded_warehouse(spark, data_dir, [tables.TRUSTED])
    run = RunContext(REFRESH_DATE)
    changes = merges.merge_trusted(
        warehouse, raw.RECENT_SALES.load(spark, data_dir), run
    )
    return merges.read_with_merge_actions(warehouse, tables.TRUSTED, changes, run)


def merge_fato_vendas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the trusted and fact tables and return the fact table with each row's merge action."""
    warehouse = build_loaded_warehouse(spark, data_dir, [tables.TRUSTED, tables.FACT])
    run = RunContext(REFRESH_DATE)
    merges.merge_trusted(warehouse, raw.RECENT_SALES.load(spark, data_dir), run)
    return merges.read_with_merge_actions(
        warehouse, tables.FACT, merges.merge_fact(warehouse, run), run
    )


def replace_daily_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the daily mart's lookback window from the merged fact table and return the full mart."""
    required_tables = [
        tables.TRUSTED,
        *tables.DIMENSIONS,
        tables.FACT,
        tables.DAILY_MART,
    ]
    warehouse = build_loaded_warehouse(spark, data_dir, required_tables)
    run = RunContext(REFRESH_DATE)
    refresh(
        warehouse, raw.RECENT_SALES.load(spark, data_dir), run, stop_after=tables.FACT
    )
    daily_window.replace_daily_window(warehouse, run)
    return warehouse.read(tables.DAILY_MART)


def merge_preview(
    spark: SparkSession, data_dir: str, run_date: date = REFRESH_DATE
) -> DataFrame:
    """Return the action the daily merge would take for each incoming order item."""
    trusted = clean_sales(raw.SALES.load(spark, data_dir))
    return merges.preview_merge(
        trusted, raw.RECENT_SALES.load(spark, data_dir), RunContext(run_date)
    )


def backfill_period(
    spark: SparkSession, data_dir: str, start: date = date(2023, 12, 1)
) -> DataFrame:
    """Backfill the trusted table from ``start`` and return daily row counts and revenue before and after."""
    warehouse = build_loaded_warehouse(spark, data_dir, [tables.TRUSTED])
    volume_before = materialize(compute_daily_volume(warehouse.read(tables.TRUSTED)))
    backfill(
        warehouse,
        raw.RECENT_SALES.load(spark, data_dir),
        start,
        RunContext(REFRESH_DATE),
    )
    return compare_volumes(
        volume_before, compute_daily_volume(warehouse.read(tables.TRUSTED))
    )


def ingest_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV export and return each stored line with its ingestion status and values."""
    warehouse = Warehouse.in_scratch(spark)
    ingest_export(warehouse, raw.EXPORT_LINES.load(spark, data_dir))
    return read_ingested_lines(warehouse)


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process customer erasure requests and report where each remaining customer hash appears."""
    required_tables = [
        tables.TRUSTED,
        tables.FACT,
        tables.PRODUCTS,
        tables.CUSTOMERS,
        tables.CUSTOMER_MART,
    ]
    warehouse = build_loaded_warehouse(spark, data_dir, required_tables)
    erasure.erase_customers(
        warehouse, raw.CUSTOMER_REGISTRY.load(spark, data_dir), LOAD_DATE
    )
    return erasure.audit_customer_hashes(warehouse)


def refresh_with_erasures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers, refresh from sales that still reference them and report where each hash appears."""
    warehouse = build_loaded_warehouse(spark, data_dir)
    erasure.erase_customers(
        warehouse, raw.CUSTOMER_REGISTRY.load(spark, data_dir), LOAD_DATE
    )
    refresh(warehouse, raw.RECENT_SALES.load(spark, data_dir), RunContext(REFRESH_DATE))
    return erasure.audit_customer_hashes(
        warehouse, ["receita_total", "dias_desde_ultima_compra"]
    )


def mask_cpf_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask taxpayer numbers (CPFs) in the coupon and media columns and return counts of the stored values."""
    warehouse = build_loaded_warehouse(spark, data_dir)
    masking.mask_taxpayer_numbers(warehouse, RunContext(LOAD_DATE))
    return masking.count_free_text_values(warehouse)


def refresh_with_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask CPFs, refresh from sales containing new ones and return counts of the stored coupon and media values."""
    warehouse = build_loaded_warehouse(spark, data_dir)
    masking.mask_taxpayer_numbers(warehouse, RunContext(LOAD_DATE))
    refresh(warehouse, raw.RECENT_SALES.load(spark, data_dir), RunContext(REFRESH_DATE))
    return masking.count_free_text_values(warehouse)


def compact_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each change feed batch to the event log, compact it and return event and file counts per date."""
    warehouse = Warehouse.in_scratch(spark)
    event_log = tables.EVENT_LOG
    events = materialize(
        clean_events(
            filter_not_null(raw.FEED.load(spark, data_dir), "dt_venda")
        ).dropDuplicates(["id_evento"])
    )
    warehouse.write(event_log, events.limit(0))
    for (load_date,) in sorted(events.select("dt_carga").distinct().collect()):
        warehouse.append(event_log, events.where(col("dt_carga") == load_date))
    file_counts_before = materialize(
        count_files_per_partition(warehouse, event_log).selectExpr(
            "dt_venda", "arquivos AS arquivos_antes"
        )
    )
    compact(warehouse, event_log)
    file_counts_after = count_files_per_partition(warehouse, event_log).selectExpr(
        "dt_venda", "arquivos AS arquivos_depois"
    )
    return (
        summaries.summarize_events_by_day(warehouse.read(event_log))
        .join(file_counts_before, "dt_venda")
        .join(file_counts_after, "dt_venda")
    )
