"""Stable product families, so that moving a SKU to another parent does not split its history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_distinct

from balcao.functions.numeric import total
from balcao.model.rules import filter_not_null, valid_revenue
from balcao.operators.components import connected_components, build_edges
from balcao.operators.joins import lookup_join
from balcao.session import materialize


def assign_product_families(trusted: DataFrame) -> DataFrame:
    """Assign each SKU a family: its connected component over shared parents, identified by the lowest SKU code."""
    by_sku_and_parent = filter_not_null(trusted, "cod_material").groupBy(
        "cod_material", "cod_material_pai"
    )
    sku_parent_revenue = materialize(
        by_sku_and_parent.agg(valid_revenue().alias("receita"))
    )
    components = connected_components(
        build_edges(sku_parent_revenue, "cod_material", "cod_material_pai")
    )
    with_family = lookup_join(
        sku_parent_revenue,
        components.withColumnRenamed("node", "cod_material"),
        ["cod_material"],
    ).withColumn("familia", coalesce("root", "cod_material"))
    family_totals = with_family.groupBy("familia").agg(
        count_distinct("cod_material").alias("skus"),
        count_distinct("cod_material_pai").alias("pais"),
        total("receita").alias("receita_familia"),
    )
    sku_families = with_family.select("cod_material", "familia").distinct()
    return lookup_join(sku_families, family_totals, ["familia"]).select(
        "cod_material", *family_totals.columns
    )
