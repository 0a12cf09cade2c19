"""Customer acquisition and retention analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, struct, when

from balcao.functions.dates import month_index, month_start, year_month
from balcao.functions.numeric import as_total, total, unrounded_percent
from balcao.model.rules import filter_valid_sales
from balcao.operators.joins import lookup_join
from balcao.operators.series import cumulative_sum


def build_cohorts(trusted: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and cohort age in months."""
    active_months = (
        filter_valid_sales(trusted, "cpf_hash")
        .groupBy("cpf_hash", month_start("dt_venda").alias("mes"))
        .agg(total("vlr_venda_pago").alias("receita"))
        .withColumn("coorte", F.min("mes").over(Window.partitionBy("cpf_hash")))
    )
    cohort_age = month_index("mes") - month_index("coorte")
    cohort_metrics = active_months.groupBy("coorte", cohort_age.alias("meses")).agg(
        count("*").alias("clientes"), total("receita").alias("receita")
    )
    cohort_size = cumulative_sum(
        when(col("meses") == 0, col("clientes")), ["coorte"], "meses"
    )
    return cohort_metrics.withColumn("tamanho_coorte", cohort_size).select(
        year_month("coorte").alias("coorte"),
        "meses",
        "clientes",
        "tamanho_coorte",
        unrounded_percent("clientes", "tamanho_coorte").alias("retencao_pct"),
        "receita",
        as_total(cumulative_sum("receita", ["coorte"], "meses")).alias(
            "receita_acumulada"
        ),
    )


def summarize_coupon_acquisition(
    trusted: DataFrame, repeat_window_days: int
) -> DataFrame:
    """Summarize new customers, discounts and repeat purchases by first-purchase coupon.

    The first purchase is the order with the smallest code on the customer's earliest sale date. A repeat
    purchase is a different order placed 1 to ``repeat_window_days`` days later, inclusive.
    """
    sales = filter_valid_sales(trusted, "cpf_hash", "cod_pedido")
    first_purchases = sales.groupBy("cpf_hash").agg(
        F.min(struct("dt_venda", "cod_pedido")).alias("primeira")
    )
    days_since_first = datediff("dt_venda", "primeira.dt_venda")
    same_order = col("cod_pedido") == col("primeira.cod_pedido")
    is_first = same_order & (days_since_first == 0)
    is_repeat = ~same_order & days_since_first.between(1, repeat_window_days)
    customers = (
        lookup_join(sales, first_purchases, ["cpf_hash"], "inner")
        .where(is_first | is_repeat)
        .groupBy("cpf_hash")
        .agg(
            F.min(when(is_first, col("des_cupom"))).alias("des_cupom"),
            total("vlr_venda_pago", is_first).alias("receita_inicial"),
            total("vlr_venda_desconto", is_first).alias("desconto_inicial"),
            bool_or(is_repeat).alias("recomprou"),
            total("vlr_venda_pago", is_repeat).alias("receita_recompra"),
        )
    )
    coupon_metrics = customers.groupBy("des_cupom").agg(
        count("*").alias("clientes_novos"),
        total("receita_inicial").alias("receita_inicial"),
        total("desconto_inicial").alias("desconto_inicial"),
        count_if("recomprou").alias("clientes_recompra"),
        total("receita_recompra").alias("receita_recompra"),
    )
    return coupon_metrics.withColumn(
        "recompra_pct", unrounded_percent("clientes_recompra", "clientes_novos")
    )
