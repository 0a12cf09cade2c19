"""Order value distribution, which the average order value alone does not capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, percentile_approx

from balcao.functions.dates import month_start, year_month
from balcao.functions.numeric import total
from balcao.model.rules import filter_valid_sales

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# percentile_approx accuracy: the relative rank error is at most 1 / ACCURACY.
ACCURACY = 1_000


def estimate_order_value_quantiles(trusted: DataFrame) -> DataFrame:
    """Return the exact count, min and max and the approximate p50, p90 and p99 of order values by month and channel."""
    orders_df = (
        filter_valid_sales(trusted, "cod_pedido")
        .groupBy(
            month_start("dt_venda").alias("mes"), "des_canal_venda_final", "cod_pedido"
        )
        .agg(total("vlr_venda_pago").alias("valor"))
    )
    stats_df = orders_df.groupBy("mes", "des_canal_venda_final").agg(
        count("*").alias("pedidos"),
        F.min("valor").alias("minimo"),
        percentile_approx("valor", list(QUANTILES.values()), ACCURACY).alias("quantis"),
        F.max("valor").alias("maximo"),
    )
    quantile_cols = (
        get("quantis", index).alias(name) for index, name in enumerate(QUANTILES)
    )
    return stats_df.select(
        year_month("mes").alias("ano_mes"),
        "des_canal_venda_final",
        "pedidos",
        "minimo",
        *quantile_cols,
        "maximo",
    )
