"""Churn risk: each customer's probability of moving into the inactive segment."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, lit, log1p, when

from balcao.functions.columns import flag
from balcao.learning.classifier import with_probability
from balcao.model.rules import AT_RISK_DAYS, filter_valid_sales
from balcao.session import materialize


def predict_inactivity_risk(
    trusted: DataFrame, cutoff: date, horizon_days: int = AT_RISK_DAYS
) -> DataFrame:
    """Return the probability of no purchase within the horizon, and the label, per customer known at ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed by the
    cutoff, so later sales affect only the ``inativo`` label.
    """
    purchase_days = materialize(
        filter_valid_sales(trusted, "cpf_hash")
        .select("cpf_hash", "dt_venda")
        .distinct()
    )
    training_df = _build_customer_snapshot(
        purchase_days, cutoff - timedelta(days=horizon_days), horizon_days
    )
    scoring_df = _build_customer_snapshot(purchase_days, cutoff, horizon_days)
    features = {
        name: log1p(name)
        for name in ("dias", "antiguidade", "compras", "compras_recentes")
    }
    scored = with_probability(
        training_df,
        scoring_df,
        {**features, "anos_parado": col("dias") / 365},
        "inativo",
    )
    return scored.select("cpf_hash", "dias", "inativo", "probabilidade")


def _build_customer_snapshot(
    purchase_days: DataFrame, snapshot_date: date, horizon_days: int
) -> DataFrame:
    days_ago = datediff(lit(snapshot_date), "dt_venda")
    customers = purchase_days.groupBy("cpf_hash").agg(
        F.min(when(days_ago >= 0, days_ago)).alias("dias"),
        F.max(days_ago).alias("antiguidade"),
        count_if(days_ago >= 0).alias("compras"),
        count_if(days_ago.between(0, horizon_days - 1)).alias("compras_recentes"),
        flag(~bool_or(days_ago.between(-horizon_days, -1))).alias("inativo"),
    )
    return customers.where(col("compras") > 0)
