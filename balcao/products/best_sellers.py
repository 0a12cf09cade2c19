"""ABC classification and top-N ranking of SKUs by revenue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, desc, lit, when

from balcao.functions.numeric import percent, total, unrounded_percent
from balcao.model.rules import filter_valid_sales
from balcao.operators.ranking import with_running_totals, get_top_n_per_group
from balcao.session import materialize

# A SKU gets the first class for which higher-ranked SKUs total less than this percentage of brand revenue.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def assign_abc_classes(trusted: DataFrame) -> DataFrame:
    """Rank each brand's SKUs with positive revenue and assign ABC classes by cumulative revenue share."""
    sku_revenue = (
        filter_valid_sales(trusted, "cod_material")
        .groupBy(col("marca_ind").alias("marca"), "cod_material")
        .agg(total("vlr_venda_pago").alias("receita"))
        .where(col("receita") > 0)
    )
    ranked = with_running_totals(
        sku_revenue,
        ["marca"],
        [desc("receita"), "cod_material"],
        {"skus": lit(1), "receita": col("receita")},
    )
    preceding_revenue = col("running_receita") - col("receita")
    class_exprs = [
        when(preceding_revenue * 100 < col("group_receita") * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked.select(
        *sku_revenue.columns,
        col("running_skus").cast("int").alias("posicao"),
        unrounded_percent("running_receita", "group_receita").alias(
            "share_acumulado_pct"
        ),
        coalesce(*class_exprs, lit(DEFAULT_ABC_CLASS)).alias("classe"),
    )


def get_top_skus_by_cycle_and_state(trusted: DataFrame, limit: int) -> DataFrame:
    """Return the top SKUs by revenue per commercial cycle and state, with their share of the group's total."""
    group_keys = ["cod_ciclo", "estado"]
    sku_sales = materialize(
        filter_valid_sales(trusted, "cod_ciclo", "uf", "cod_material")
        .withColumnRenamed("uf", "estado")
        .groupBy(*group_keys, "cod_material")
        .agg(
            total("vlr_venda_pago").alias("receita"),
            count_distinct("cod_pedido").alias("pedidos"),
        )
    )
    top_skus = get_top_n_per_group(
        sku_sales, group_keys, [desc("receita"), "cod_material"], limit, "posicao"
    )
    group_totals = sku_sales.groupBy(*group_keys).agg(
        total("receita").alias("receita_do_mercado")
    )
    share = percent("receita", "receita_do_mercado")
    return top_skus.join(group_totals, group_keys).select(
        *group_keys,
        "posicao",
        "cod_material",
        "receita",
        "pedidos",
        share.alias("share_pct"),
    )
