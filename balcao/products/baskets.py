"""Market basket analysis to find candidates for new combos. A basket is the set of valid SKUs in an order."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_size, bool_or, col, lit

from balcao.functions.numeric import safe_divide
from balcao.model.rules import is_combo, filter_valid_sales
from balcao.operators.itemsets import find_frequent_itemsets, find_frequent_pairs
from balcao.session import materialize


class _Baskets(NamedTuple):
    members: DataFrame
    number: int


def find_pairs_bought_together(trusted: DataFrame, min_orders: int) -> DataFrame:
    """Return SKU pairs that co-occur in at least ``min_orders`` orders, with lift and confidence in each direction."""
    baskets = _build_baskets(trusted)
    pairs = find_frequent_pairs(baskets.members, min_orders).toDF(
        "sku_a", "sku_b", "pedidos", "pedidos_a", "pedidos_b"
    )
    support_b = safe_divide("pedidos_b", lit(baskets.number))
    with_confidence = pairs.withColumns(
        {
            "confianca_a_b": safe_divide("pedidos", "pedidos_a"),
            "confianca_b_a": safe_divide("pedidos", "pedidos_b"),
        }
    )
    return with_confidence.withColumn("lift", safe_divide("confianca_a_b", support_b))


def find_sets_bought_together(
    trusted: DataFrame, min_orders: int, min_support: Fraction, max_size: int
) -> DataFrame:
    """Return SKU itemsets that meet both ``min_orders`` and ``min_support``, with their combo order counts."""
    baskets = _build_baskets(trusted)
    min_support_count = max(min_orders, math.ceil(baskets.number * min_support))
    return find_frequent_itemsets(baskets.members, min_support_count, max_size).select(
        array_join("items", ",").alias("skus"),
        array_size("items").alias("tamanho"),
        col("baskets").alias("pedidos"),
        safe_divide("baskets", lit(baskets.number)).alias("suporte"),
        col("flagged").alias("pedidos_combo"),
    )


def _build_baskets(trusted: DataFrame) -> _Baskets:
    basket_items = materialize(
        filter_valid_sales(trusted, "cod_pedido", "cod_material")
        .groupBy(col("cod_pedido").alias("basket"), col("cod_material").alias("item"))
        .agg(bool_or(is_combo()).alias("flag"))
    )
    return _Baskets(basket_items, basket_items.select("basket").distinct().count())
