"""Product sales mart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from balcao.functions.numeric import ratio, tally, total
from balcao.model.metrics import count_orders_in_slice
from balcao.model.rules import COMBO, INDIVIDUAL
from balcao.model.star import StarSchema
from balcao.operators.series import share_of_total
from balcao.operators.slices import SLICE_COLUMN, KeySlices
from balcao.sources.tables import PRODUCT_MART


def product_mart(star: StarSchema) -> DataFrame:
    """Aggregate valid sales by SKU, commercial cycle and month, split into individual and combo sales.

    The cycle code comes from the item, while the campaign name comes from the calendar dimension.
    Items are pre-aggregated before the shuffle. Hot SKUs are salted by order, so order counts remain additive.
    """
    valid_star = star.valid()
    sku_slices = KeySlices(valid_star.fact, "cod_material")
    items = valid_star.items("marca", "categoria", "des_ciclo", "ano_mes").withColumn(
        SLICE_COLUMN, sku_slices.by("cod_pedido")
    )
    sale_type = when(col("flg_combo") == 1, COMBO).otherwise(INDIVIDUAL)
    partial_totals = (
        items.withColumn("apresentacao_combo", sale_type)
        .groupBy(*PRODUCT_MART.grain, SLICE_COLUMN)
        .agg(
            count_orders_in_slice().alias("pedidos"),
            count("*").alias("itens_vendidos"),
            total("receita_liquida").alias("receita_liquida"),
            total("desconto").alias("desconto_total"),
        )
    )
    partition_cols = ["cod_material", "cod_ciclo"]
    totals = (
        partial_totals.repartition(*partition_cols)
        .groupBy(*PRODUCT_MART.grain)
        .agg(
            *(tally(name).alias(name) for name in ("pedidos", "itens_vendidos")),
            *(
                total(name).alias(name)
                for name in ("receita_liquida", "desconto_total")
            ),
        )
    )
    return totals.withColumns(
        {
            "ticket_medio": ratio("receita_liquida", "pedidos"),
            "share_apresentacao_pct": share_of_total("receita_liquida", partition_cols),
        }
    )
