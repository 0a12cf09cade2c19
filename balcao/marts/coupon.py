"""Coupon sales mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from balcao.functions.numeric import ratio, tally, total
from balcao.functions.periods import MONTH_FLAGS
from balcao.model.metrics import count_orders_in_slice
from balcao.model.star import StarSchema
from balcao.operators.slices import SLICE_COLUMN, KeySlices


def coupon_mart(star: StarSchema) -> DataFrame:
    """Aggregate valid sales by month, coupon, channel label and brand. Sales without a coupon are grouped under null.

    Items are pre-aggregated before the shuffle. Skewed groups are salted by order, so order counts remain additive.
    """
    month_cols = ("ano_mes", "ano", "mes", "nome_mes", *MONTH_FLAGS)
    group_cols = (*month_cols, "des_cupom", "canal_semantico", "marca")
    items = (
        star.valid()
        .items(*month_cols, "canal_semantico", "marca")
        .withColumn("_group", xxhash64(*group_cols))
    )
    group_slices = KeySlices(items, "_group")
    partial_totals = items.groupBy(
        "_group", *group_cols, group_slices.by("cod_pedido").alias(SLICE_COLUMN)
    ).agg(
        count_orders_in_slice().alias("pedidos"),
        total("receita_liquida").alias("receita_liquida"),
        total("desconto").alias("desconto_total"),
    )
    totals = partial_totals.groupBy(*group_cols).agg(
        tally("pedidos").alias("pedidos"),
        *(total(name).alias(name) for name in ("receita_liquida", "desconto_total"))
    )
    return totals.fillna(0, list(MONTH_FLAGS)).withColumn(
        "ticket_medio", ratio("receita_liquida", "pedidos")
    )
