"""Customer sales mart."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit

from balcao.functions.numeric import ratio, tally, total
from balcao.model.rules import recency_segment
from balcao.model.star import StarSchema
from balcao.operators.ranking import best_by
from balcao.operators.slices import KeySlices
from balcao.sources.tables import CUSTOMER_MART

_CATEGORY_BRAND_COLUMNS = ("categoria", "marca")


def customer_mart(star: StarSchema, run_date: date) -> DataFrame:
    """Compute spend, frequency, preferences and recency per customer. Guests are grouped under a null hash.

    The preferred category and brand are the pair with the highest revenue. An order is counted once
    per category-brand pair it contains. Items are shuffled once for regular customers. Hot keys, such
    as placeholder customers, are also salted by order to distribute their items across all tasks.
    """
    valid_star = star.valid()
    customers = KeySlices(valid_star.fact, "cpf_hash").reduce(
        valid_star.items(*_CATEGORY_BRAND_COLUMNS), _aggregate_customer_totals
    )
    recency_days = datediff(lit(run_date), "ultima_compra")
    profile_exprs = {
        "id_cliente": col("cpf_hash"),
        "ticket_medio": ratio("receita_total", "pedidos_total"),
        "categoria_preferida": col("favorito.categoria"),
        "marca_preferida": col("favorito.marca"),
        "dias_desde_ultima_compra": recency_days,
        "segmento_recencia": recency_segment(recency_days),
    }
    return customers.withColumns(profile_exprs).select(*CUSTOMER_MART.columns)


def _aggregate_customer_totals(items: DataFrame) -> DataFrame:
    category_brand_totals = items.groupBy("cpf_hash", *_CATEGORY_BRAND_COLUMNS).agg(
        total("receita_liquida").alias("receita"),
        count_distinct("cod_pedido").alias("pedidos"),
        F.max("dt_venda").alias("ultima_compra"),
    )
    return category_brand_totals.groupBy("cpf_hash").agg(
        total("receita").alias("receita_total"),
        tally("pedidos").alias("pedidos_total"),
        F.max("ultima_compra").alias("ultima_compra"),
        best_by("receita", _CATEGORY_BRAND_COLUMNS).alias("favorito"),
    )
