"""Recency, frequency and monetary (RFM) measures per customer, scored against the whole customer base."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, greatest, lit, when

from balcao.functions.numeric import as_total, total
from balcao.model.rules import filter_valid_sales
from balcao.operators.ranking import with_running_totals
from balcao.session import materialize

MAX_SCORE = 5


def compute_rfm_measures(trusted: DataFrame, run_date: date) -> DataFrame:
    """Compute days since the last valid purchase, distinct orders and revenue per identified customer."""
    return (
        filter_valid_sales(trusted, "cpf_hash")
        .groupBy("cpf_hash")
        .agg(
            datediff(lit(run_date), F.max("dt_venda")).alias("dias"),
            count_distinct("cod_pedido").alias("pedidos"),
            total("vlr_venda_pago").alias("receita"),
        )
    )


def with_rfm_scores(measures: DataFrame) -> DataFrame:
    """Add a quintile score (1 to 5) per measure, based on the share of customers who rank strictly lower.

    Ties share a score. To avoid sorting customers, an exact cumulative count over each measure's distinct
    values finds the score thresholds (at most fifteen), which are then applied as literal comparisons.
    """
    customers = materialize(measures)
    ranking_exprs = {
        "nota_r": -col("dias"),
        "nota_f": col("pedidos"),
        "nota_m": col("receita"),
    }
    values = customers.select(
        *(as_total(expr).alias(name) for name, expr in ranking_exprs.items())
    )
    histogram = (
        values.unpivot([], list(ranking_exprs), "medida", "valor")
        .groupBy("medida", "valor")
        .count()
    )
    ranked = with_running_totals(
        histogram, ["medida"], ["valor"], {"clientes": col("count")}
    )
    quintile = F.expr(
        f"1 + {MAX_SCORE} * (running_clientes - count) div group_clientes"
    )
    thresholds = (
        ranked.groupBy("medida", quintile.alias("nota"))
        .agg(F.min("valor").alias("desde"))
        .collect()
    )
    scores = {name: lit(1) for name in ranking_exprs}
    for name, score, lower_bound in thresholds:
        scores[name] = greatest(
            scores[name], when(ranking_exprs[name] >= lit(lower_bound), score)
        )
    return customers.withColumns(scores)
