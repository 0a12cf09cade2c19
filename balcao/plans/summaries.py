"""Post-load summaries of the warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
)

from balcao.functions.numeric import TOTAL_TYPE, tally, total
from balcao.model.rules import is_cancelled, is_valid_sale, valid_revenue
from balcao.operators.frames import union_by_name
from balcao.sources import tables
from balcao.sources.tables import Table
from balcao.sources.warehouse import Warehouse

REVENUE_COLUMNS = {
    tables.FACT: "receita_liquida",
    tables.DAILY_MART: "faturamento",
    tables.MONTHLY_MART: "faturamento",
    tables.CUSTOMER_MART: "receita_total",
    tables.PRODUCT_MART: "receita_liquida",
    tables.COUPON_MART: "receita_liquida",
}


def net_revenue(table: Table) -> Column:
    """Return an aggregate expression for the table's net revenue, or null for a dimension table."""
    if table is tables.TRUSTED:
        return valid_revenue()
    return (
        total(REVENUE_COLUMNS[table])
        if table in REVENUE_COLUMNS
        else lit(None).cast(TOTAL_TYPE)
    )


def compute_table_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and revenue of each of the twelve tables. Revenue totals match after a full load."""
    return union_by_name(
        warehouse.read(table).agg(
            lit(table.name).alias("tabela"),
            lit(table.layer).alias("camada"),
            count("*").alias("linhas"),
            net_revenue(table).alias("receita"),
        )
        for table in tables.CORE_TABLES
    )


def summarize_layers_by_day(warehouse: Warehouse) -> DataFrame:
    """Compare item counts and revenue per sale date across the trusted table, fact table and daily mart."""
    row_count = lit(1)
    layers = union_by_name(
        [
            warehouse.read(tables.TRUSTED).select(
                "dt_venda", row_count.alias("linhas_trusted")
            ),
            warehouse.read(tables.FACT).select(
                "dt_venda", row_count.alias("linhas_fato"), "receita_liquida"
            ),
            warehouse.read(tables.DAILY_MART).select(
                "dt_venda", "itens_vendidos", "faturamento"
            ),
        ]
    )
    return layers.groupBy("dt_venda").agg(
        tally("linhas_trusted").alias("linhas_trusted"),
        tally("linhas_fato").alias("linhas_fato"),
        tally("itens_vendidos").alias("itens_diarias"),
        net_revenue(tables.FACT).alias("receita_fato"),
        net_revenue(tables.DAILY_MART).alias("receita_diarias"),
    )


def summarize_events_by_day(event_log: DataFrame) -> DataFrame:
    """Return the event log's row, event and batch counts and total amount paid per sale date."""
    return event_log.groupBy("dt_venda").agg(
        count("*").alias("linhas"),
        count_distinct("id_evento").alias("eventos"),
        array_size(collect_set("dt_carga")).cast("bigint").alias("entregas"),
        total("vlr_venda_pago").alias("valor_pago"),
    )


def summarize_trusted_by_day(trusted: DataFrame) -> DataFrame:
    """Return item, order and cancellation counts and revenue per sale date."""
    return trusted.groupBy("dt_venda").agg(
        count("*").alias("linhas"),
        count_distinct("cod_pedido").alias("pedidos"),
        count_if(is_valid_sale()).alias("itens_validos"),
        count_if(is_cancelled()).alias("itens_cancelados"),
        valid_revenue().alias("faturamento"),
    )
