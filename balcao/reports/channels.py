"""Revenue reports by channel, coupon and campaign."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, substring_index, when

from balcao.functions.columns import flag
from balcao.functions.numeric import percent, ratio, tally, total
from balcao.functions.periods import get_flag_periods
from balcao.model.channels import AI_LABEL, BRANDING_SOURCE, LABEL_SEPARATOR
from balcao.model.rules import filter_not_null, filter_valid_sales
from balcao.operators.series import share_of_total


def compute_revenue_by_channel(daily_mart: DataFrame) -> DataFrame:
    """Return revenue per channel label, with its share of gross revenue overall and within its channel group.

    Shares are computed over at most 36 rows, one per possible label.
    """
    channel_totals = daily_mart.groupBy("canal_semantico", "canal_agrupado").agg(
        total("receita_bruta").alias("receita_bruta"),
        total("faturamento").alias("faturamento"),
        tally("itens_vendidos").alias("itens_vendidos"),
    )
    with_overall_share = channel_totals.withColumn(
        "share_pct", share_of_total("receita_bruta", [])
    )
    return with_overall_share.withColumn(
        "share_no_canal_pct", share_of_total("receita_bruta", ["canal_agrupado"])
    )


def compare_ai_search_revenue(
    daily_mart: DataFrame, baseline_traffic_type: str
) -> DataFrame:
    """Compare monthly revenue from AI search with revenue from another traffic type."""
    traffic_type = substring_index("canal_semantico", LABEL_SEPARATOR, -1)
    monthly_revenue = (
        filter_not_null(daily_mart, "ano_mes")
        .groupBy("ano_mes")
        .agg(
            total("faturamento").alias("faturamento"),
            total("faturamento", traffic_type == AI_LABEL).alias("faturamento_ia"),
            total("faturamento", traffic_type == baseline_traffic_type).alias(
                "faturamento_comparado"
            ),
        )
    )
    share_columns = {
        f"share_{segment}_pct": percent(f"faturamento_{segment}", "faturamento")
        for segment in ("ia", "comparado")
    }
    return monthly_revenue.withColumns(share_columns)


def compute_revenue_by_coupon_and_channel(coupon_mart: DataFrame) -> DataFrame:
    """Aggregate the coupon mart into all-time sales per coupon and channel label."""
    totals = (
        filter_not_null(coupon_mart, "des_cupom")
        .groupBy("des_cupom", "canal_semantico")
        .agg(
            total("receita_liquida").alias("receita_liquida"),
            total("desconto_total").alias("desconto_total"),
            tally("pedidos").alias("pedidos"),
            F.min("ano_mes").alias("primeiro_mes"),
            F.max("ano_mes").alias("ultimo_mes"),
        )
    )
    return totals.select(
        "des_cupom",
        "canal_semantico",
        "receita_liquida",
        "desconto_total",
        "pedidos",
        ratio("receita_liquida", "pedidos").alias("ticket_medio"),
        share_of_total("receita_liquida", ["des_cupom"]).alias("share_canal_pct"),
        "primeiro_mes",
        "ultimo_mes",
    )


def compute_branding_revenue(trusted: DataFrame, run_date: date) -> DataFrame:
    """Return daily revenue, coupon revenue, order count and share of total daily revenue for branding campaigns."""
    is_branding = col("fonte_de_trafego_nivel_1") == BRANDING_SOURCE
    daily_totals = (
        filter_valid_sales(trusted)
        .groupBy("dt_venda")
        .agg(
            total("vlr_venda_pago", is_branding).alias("faturamento"),
            total("vlr_venda_pago", is_branding & col("des_cupom").isNotNull()).alias(
                "faturamento_com_cupom"
            ),
            count_distinct(when(is_branding, col("cod_pedido"))).alias("pedidos"),
            total("vlr_venda_pago").alias("faturamento_do_dia"),
        )
    )
    return daily_totals.select(
        "dt_venda",
        flag(get_flag_periods(run_date)["flg_ontem"].holds("dt_venda")).alias(
            "flg_ontem"
        ),
        "faturamento",
        "faturamento_com_cupom",
        "pedidos",
        percent("faturamento", "faturamento_do_dia").alias("share_dia_pct"),
    )
