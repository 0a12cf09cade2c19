"""Reports based on exact order counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from balcao.functions.dates import month_start, year_month
from balcao.functions.numeric import as_total, percent, ratio, tally, total
from balcao.model.fact import ORDER_MARKER
from balcao.model.rules import filter_not_null, is_cancelled, filter_valid_sales
from balcao.operators.cube import exact_cube
from balcao.operators.frames import union_by_name


def compare_order_counts(fact: DataFrame) -> DataFrame:
    """Compare the sum of the fact table's order marker with the distinct order count, per SKU and overall.

    The overall counts match. Per SKU the marker undercounts, because it is set on only one item per order.
    """
    count_exprs = (
        count("*").alias("itens"),
        tally(ORDER_MARKER).alias("pedidos_marcador"),
        count_distinct("cod_pedido").alias("pedidos_distintos"),
    )
    per_sku = fact.groupBy(lit("sku").alias("nivel"), "cod_material").agg(*count_exprs)
    return union_by_name([per_sku, fact.agg(lit("total").alias("nivel"), *count_exprs)])


def compute_subtotals(trusted: DataFrame) -> DataFrame:
    """Cube valid sales by month, channel, brand and region, with exact distinct order and customer counts."""
    items = filter_valid_sales(trusted).select(
        month_start("dt_venda").alias("ano_mes"),
        col("des_canal_venda_final").alias("canal"),
        col("marca_ind").alias("marca"),
        "regiao",
        col("vlr_venda_pago").alias("faturamento"),
        lit(1).alias("itens"),
        "cod_pedido",
        "cpf_hash",
    )
    cube = exact_cube(
        items,
        fields=["ano_mes", "canal", "marca", "regiao"],
        level="nivel",
        sums=["faturamento", "itens"],
        distinct={"pedidos": "cod_pedido", "clientes": "cpf_hash"},
    )
    return cube.withColumns(
        {
            "ano_mes": year_month("ano_mes"),
            "faturamento": as_total("faturamento"),
            "ticket_medio": ratio("faturamento", "pedidos"),
        }
    )


def compute_cancellations_by_delivery_mode(trusted: DataFrame) -> DataFrame:
    """Count fully and partially cancelled orders and sum the cancelled value, by order month and delivery mode."""
    orders = (
        filter_not_null(trusted, "cod_pedido")
        .groupBy("cod_pedido")
        .agg(
            F.min("dt_venda").alias("dt_venda"),
            bool_or(col("flg_pedidos_pickup") == 1).alias("retirada"),
            bool_or(col("flg_pedidos_cd") == 1).alias("deposito"),
            count("*").alias("itens"),
            count_if(is_cancelled()).alias("cancelados"),
            total("vlr_venda_pago", is_cancelled()).alias("valor"),
        )
    )
    delivery_mode = (
        when(col("retirada"), "pickup").when(col("deposito"), "cd").otherwise("other")
    )
    cancelled_items = col("cancelados")
    summary = orders.groupBy(
        month_start("dt_venda").alias("ano_mes"), delivery_mode.alias("modalidade")
    ).agg(
        count("*").alias("pedidos"),
        count_if(cancelled_items == col("itens")).alias("cancelados_total"),
        count_if(cancelled_items.between(1, col("itens") - 1)).alias(
            "cancelados_parcial"
        ),
        total("valor").alias("valor_cancelado"),
    )
    cancellation_rate = percent(
        col("cancelados_total") + col("cancelados_parcial"), "pedidos"
    )
    return summary.withColumns(
        {"ano_mes": year_month("ano_mes"), "taxa_cancelamento_pct": cancellation_rate}
    )
