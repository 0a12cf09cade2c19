"""Order cancellation risk, predicted from features available at order time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, floor, greatest, lit, log1p

from balcao.functions.columns import flag
from balcao.functions.numeric import total
from balcao.learning.classifier import with_probability
from balcao.model.rules import filter_not_null, is_cancelled
from balcao.session import materialize


def predict_cancellation_risk(trusted: DataFrame, scoring_start: date) -> DataFrame:
    """Train on orders before ``scoring_start`` and return the rest with predicted probability and actual label.

    Status, approval and invoicing are only known after the order is placed, so they are excluded to avoid leakage.
    """
    orders = materialize(
        filter_not_null(trusted, "cod_pedido")
        .groupBy("cod_pedido")
        .agg(
            F.min("dt_venda").alias("dt_venda"),
            F.min("des_canal_venda_final").alias("canal"),
            F.min("fonte_de_trafego_nivel_1").alias("fonte"),
            (count("des_cupom") > 0).alias("cupom"),
            bool_or(col("flg_pedidos_pickup") == 1).alias("retirada"),
            count("*").alias("itens"),
            total("vlr_venda_pago").alias("valor"),
            F.max(flag(is_cancelled())).alias("cancelado"),
        )
    )
    features = {
        **{name: col(name) for name in ("canal", "fonte", "cupom", "retirada")},
        **{name: _log_bucket(name) for name in ("itens", "valor")},
    }
    is_holdout = col("dt_venda") >= scoring_start
    scored = with_probability(
        orders.where(~is_holdout), orders.where(is_holdout), features, "cancelado"
    )
    return scored.select(
        "cod_pedido", "dt_venda", "canal", "cancelado", "probabilidade"
    )


def _log_bucket(column_name: str) -> Column:
    """Bucket ``log1p`` of the column in steps of 0.25, clamping negative inputs to 0."""
    return floor(4 * log1p(greatest(column_name, lit(0)))) / 4
