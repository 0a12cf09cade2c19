"""Category, brand and customer rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    row_number,
)

from balcao.functions.numeric import total
from balcao.functions.periods import Period
from balcao.model.metrics import compute_sales_metrics
from balcao.model.rules import filter_not_null, filter_valid_sales
from balcao.model.star import StarSchema
from balcao.operators.ranking import get_top_n_per_group


def rank_categories_by_ticket(star: StarSchema, region: str, month: int) -> DataFrame:
    """Rank categories by revenue per valid order for a region and calendar month, across all years.

    Reads order items, because neither averaging daily order values nor summing daily order counts is correct.
    """
    month_star = star.valid().where(F.month("dt_venda") == month)
    items = month_star.items("regiao", "categoria", "mes").where(
        (col("regiao") == region) & (col("mes") == month)
    )
    category_metrics = compute_sales_metrics(
        items, ["categoria"], ["faturamento", "pedidos", "ticket_medio"]
    )
    return category_metrics.withColumn("posicao", _rank_by("ticket_medio", "categoria"))


def rank_current_month_brands(monthly: DataFrame) -> DataFrame:
    """Rank brands in the monthly mart by current-month revenue, with revenue share and MoM and YoY change."""
    current_month = monthly.where(col("flg_mes_atual") == 1)
    output_cols = (
        "ano_mes",
        "marca",
        "faturamento",
        "share_marca_pct",
        "variacao_mom_pct",
        "variacao_yoy_pct",
    )
    return current_month.select(
        *output_cols, _rank_by("faturamento", "marca").alias("posicao")
    )


def get_top_customers(
    customers: DataFrame, favourite_category: str, limit: int
) -> DataFrame:
    """Return the customer mart's top identified customers by total spend for the given favourite category."""
    filtered = filter_not_null(customers, "cpf_hash").where(
        col("categoria_preferida") == favourite_category
    )
    top_n = get_top_n_per_group(
        filtered,
        ["categoria_preferida"],
        [desc("receita_total"), "cpf_hash"],
        limit,
        "posicao",
    )
    return top_n.select(
        "posicao",
        "cpf_hash",
        "receita_total",
        "pedidos_total",
        "marca_preferida",
        "segmento_recencia",
    )


def get_top_spenders(trusted: DataFrame, period: Period, limit: int) -> DataFrame:
    """Return the highest-spending identified customers in each category during the period."""
    spend = (
        filter_valid_sales(trusted, "cpf_hash", "categoria_final_nivel1")
        .where(period.holds("dt_venda"))
        .groupBy(col("categoria_final_nivel1").alias("categoria"), "cpf_hash")
        .agg(
            total("vlr_venda_pago").alias("receita"),
            count_distinct("cod_pedido").alias("pedidos"),
        )
    )
    top_n = get_top_n_per_group(
        spend, ["categoria"], [desc("receita"), "cpf_hash"], limit, "posicao"
    )
    return top_n.select("categoria", "posicao", "cpf_hash", "receita", "pedidos")


def _rank_by(measure: str, tiebreaker: str) -> Column:
    """Number rows by descending measure. Unpartitioned, so meant for reports with one row per brand or category."""
    return row_number().over(
        Window.orderBy(desc_nulls_last(measure), asc_nulls_last(tiebreaker))
    )
