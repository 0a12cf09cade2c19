"""Media mart: spend and attributed revenue by channel and campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from balcao.functions.dates import year_month
from balcao.functions.numeric import ratio, safe_divide, total
from balcao.model.channels import channel_label
from balcao.model.rules import filter_not_null, filter_valid_sales
from balcao.model.trusted import text_cleaning_expressions
from balcao.operators.frames import union_by_name
from balcao.operators.joins import lookup_join


def build_media_mart(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute spend, attributed revenue and ROI (revenue / spend) by month and channel label.

    ``sales`` is the daily mart or any rollup of it that retains month and channel label. Cost entries
    are labelled with the same rules as sales, and re-exported entries are deduplicated.
    """
    group_cols = ("ano_mes", "canal_semantico")
    cost_entries = _clean_cost_entries(costs).withColumn(
        "ano_mes", year_month("dt_custo")
    )
    revenue = filter_not_null(sales, "ano_mes").select(*group_cols, "faturamento")
    totals = (
        union_by_name([cost_entries, revenue])
        .groupBy(*group_cols)
        .agg(
            total("vlr_investimento").alias("investimento"),
            total("faturamento").alias("receita_atribuida"),
        )
    )
    return totals.withColumn("roi", ratio("receita_atribuida", "investimento"))


def compute_campaign_returns(trusted: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute spend, attributed revenue, attributed coupon revenue and ROI per campaign.

    Revenue for each day and channel label is allocated to campaigns in proportion to their spend, net of
    credits. Revenue with no matching spend is left unattributed.
    """
    join_keys = ["dia", "canal_semantico"]
    daily_spend = _clean_cost_entries(costs).groupBy(
        "cod_campanha", col("dt_custo").alias("dia"), "canal_semantico"
    )
    daily_spend = daily_spend.agg(total("vlr_investimento").alias("gasto"))
    sales = filter_valid_sales(trusted).select(
        col("dt_venda").alias("dia"),
        channel_label().alias("canal_semantico"),
        "des_cupom",
        "vlr_venda_pago",
    )
    has_spend = col("gasto") > 0
    channel_totals = union_by_name([sales, daily_spend]).groupBy(*join_keys)
    channel_totals = channel_totals.agg(
        total("gasto", has_spend).alias("gasto_da_celula"),
        total("vlr_venda_pago").alias("receita_atribuida"),
        total("vlr_venda_pago", col("des_cupom").isNotNull()).alias(
            "receita_com_cupom"
        ),
    )
    spend_share = when(has_spend, safe_divide("gasto", "gasto_da_celula")).otherwise(
        0.0
    )
    revenue_aggs = (
        F.sum(spend_share * col(name)).alias(name)
        for name in ("receita_atribuida", "receita_com_cupom")
    )
    campaigns = (
        lookup_join(daily_spend, channel_totals, join_keys)
        .groupBy("cod_campanha")
        .agg(total("gasto").alias("investimento"), *revenue_aggs)
    )
    return campaigns.withColumn("roi", safe_divide("receita_atribuida", "investimento"))


def _clean_cost_entries(costs: DataFrame) -> DataFrame:
    cleaned = filter_not_null(costs, "dt_custo").withColumn(
        "des_midia_canal", text_cleaning_expressions()["des_midia_canal"]
    )
    label = channel_label().alias("canal_semantico")
    return cleaned.select(
        "id_custo", "dt_custo", "cod_campanha", label, "vlr_investimento"
    ).distinct()
