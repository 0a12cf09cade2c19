"""Individual vs. combo product sales, filtered by commercial cycle or product name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    lit,
    when,
)

from balcao.functions.numeric import as_total, percent, total
from balcao.functions.text import tokenize_search_query, tokenize_for_search
from balcao.model.rules import COMBO, INDIVIDUAL, is_combo, filter_valid_sales
from balcao.operators.joins import LookupTable

TIE = "EMPATE"


def compute_sales_by_presentation(trusted: DataFrame) -> DataFrame:
    """Return each SKU's valid revenue and distinct orders for individual and combo sales, plus total distinct orders."""
    is_combo_sale = is_combo()
    per_order = (
        filter_valid_sales(trusted, "cod_material")
        .groupBy("cod_material", "cod_pedido")
        .agg(
            F.sum(when(~is_combo_sale, col("vlr_venda_pago"))).alias("individual"),
            F.sum(when(is_combo_sale, col("vlr_venda_pago"))).alias("combo"),
        )
    )
    presentations = ("individual", "combo")
    return per_order.groupBy("cod_material").agg(
        count("cod_pedido").alias("pedidos"),
        *(total(name).alias(f"receita_{name}") for name in presentations),
        *(
            count(when(col(name).isNotNull(), col("cod_pedido"))).alias(
                f"pedidos_{name}"
            )
            for name in presentations
        ),
    )


def compare_presentations(trusted: DataFrame, cycle: str) -> DataFrame:
    """Compare each SKU's individual and combo sales in a commercial cycle and label the one with higher revenue."""
    individual_revenue = col("receita_individual")
    combo_revenue = col("receita_combo")
    comparison_columns = {
        "share_combo_pct": percent(combo_revenue, individual_revenue + combo_revenue),
        "vencedor": when(combo_revenue > individual_revenue, COMBO)
        .when(combo_revenue < individual_revenue, INDIVIDUAL)
        .otherwise(TIE),
    }
    return (
        compute_sales_by_presentation(trusted.where(col("cod_ciclo") == cycle))
        .drop("pedidos")
        .withColumns(comparison_columns)
    )


def find_products(catalogue: DataFrame, query: str) -> DataFrame:
    """Return products whose name contains every token in ``query``, ignoring word order, case and accents."""
    missing_tokens = array_except(
        tokenize_search_query(query), tokenize_for_search("nome_produto")
    )
    return catalogue.where(array_size(missing_tokens) == 0)


def compute_matching_product_sales(
    trusted: DataFrame, catalogue: DataFrame, query: str
) -> DataFrame:
    """Return order counts and individual and combo revenue for products matching ``query``, with 0 if unsold."""
    matches = find_products(catalogue, query).select(
        "cod_material", "nome_produto", "marca"
    )
    product_lookup = LookupTable(matches, ["cod_material"])
    sales = compute_sales_by_presentation(product_lookup.attach(trusted, "left_semi"))
    return product_lookup.table.join(sales, "cod_material", "left").select(
        *product_lookup.table.columns,
        coalesce("pedidos", lit(0)).alias("pedidos"),
        *(
            as_total(name).alias(name)
            for name in ("receita_individual", "receita_combo")
        ),
    )
