"""SKU recommendations based on popularity within the product families and categories each customer buys from."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence

from balcao.model.rules import filter_valid_sales
from balcao.operators.frames import union_by_name
from balcao.operators.joins import LookupTable, lookup_join
from balcao.operators.ranking import (
    get_max_row_per_key,
    with_running_totals,
    get_top_n_per_group,
)
from balcao.operators.slices import KeySlices
from balcao.session import materialize

# Product hierarchy levels, broadest first: all SKUs, brand and category, and parent SKU within those.
LEVELS = (
    (),
    ("marca_ind", "categoria_final_nivel1"),
    ("marca_ind", "categoria_final_nivel1", "cod_material_pai"),
)
# Mixture weights: the probability that the next purchase is drawn from an earlier purchase's group at each level.
LEVEL_WEIGHTS = (0.7, 0.1, 0.2)


def recommend(
    history: DataFrame, top_n: int, weights: Sequence[float] = LEVEL_WEIGHTS
) -> DataFrame:
    """Return the ``top_n`` most likely SKUs in ``history`` that each customer has not yet purchased.

    Uses a mixture model: sample one of the customer's purchases, then a level, then a SKU from that purchase's
    group at that level in proportion to its buyer count. ``nota`` is the resulting probability, computed from
    all purchases of all customers. A group's contribution to the score is monotonic in popularity, so a customer
    who bought k of its SKUs only needs its k + ``top_n`` most popular as candidates. This gives the exact top N
    over all SKUs at a cost linear in the number of purchases, and no step collects all rows of a high-volume
    customer in one place.
    """
    sales = filter_valid_sales(history, "cpf_hash", "cod_material")
    customer_skus = materialize(sales.select("cpf_hash", "cod_material").distinct())
    sku_attributes = get_max_row_per_key(
        sales, ["cod_material"], ["dt_venda", *LEVELS[-1]]
    )
    buyer_counts = customer_skus.groupBy("cod_material").agg(
        count("*").alias("compradores")
    )
    catalogue = LookupTable(
        sku_attributes.join(buyer_counts, "cod_material"), ["cod_material"]
    )
    purchases = catalogue.attach(customer_skus)

    candidates_by_level, parent_lookup = [], None
    for group_cols, weight in zip(LEVELS, weights, strict=True):
        running_measures = {"lugar": lit(1), "compradores": col("compradores")}
        ranked = with_running_totals(
            catalogue.table,
            group_cols,
            [desc("compradores"), "cod_material"],
            running_measures,
        )
        ranked = LookupTable(
            ranked.withColumnRenamed("running_lugar", "lugar"),
            [*group_cols, "lugar"],
            null_safe=True,
        )
        affinities = purchases.groupBy("cpf_hash", *group_cols).agg(
            count("*").alias("compras")
        )
        affinities = ranked.attach(
            affinities.withColumn("lugar", lit(1).cast("bigint"))
        )
        if parent_lookup:
            affinities = lookup_join(affinities, *parent_lookup, null_safe=True)
        else:
            affinities = affinities.withColumns(
                {"total": col("compras"), "por_comprador": lit(0.0)}
            )
        # Score per buyer for a SKU in this group, accumulated over this level and all broader ones.
        score_per_buyer = col("por_comprador") + weight * col("compras") / col(
            "total"
        ) / col("group_compradores")
        candidate_limit = least(col("compras") + top_n, "group_lugar").alias("alcance")
        affinities = materialize(
            affinities.select(
                "cpf_hash",
                *group_cols,
                "total",
                score_per_buyer.alias("por_comprador"),
                candidate_limit
            )
        )
        parent_lookup = affinities.drop("alcance"), ["cpf_hash", *group_cols]
        level_candidates = ranked.attach(
            affinities.withColumn("lugar", explode(sequence(lit(1), "alcance")))
        )
        candidates_by_level.append(
            level_candidates.selectExpr(
                "cpf_hash", "cod_material", "por_comprador * compradores AS nota"
            )
        )

    def get_top_unpurchased(candidates: DataFrame) -> DataFrame:
        pairs = candidates.groupBy("cpf_hash", "cod_material")
        scored = pairs.agg(
            F.max("nota").alias("nota"), count("comprado").alias("comprado")
        ).where("comprado = 0")
        return get_top_n_per_group(
            scored, ["cpf_hash"], [desc("nota"), "cod_material"], top_n, "posicao"
        )

    # Scoring and ranking share a single shuffle by customer. Each purchase generates several candidate rows.
    customer_slices = KeySlices(customer_skus, "cpf_hash", weight=len(LEVELS) + 1)
    recommendations = customer_slices.reduce(
        union_by_name(
            [*candidates_by_level, customer_skus.withColumn("comprado", lit(True))]
        ),
        get_top_unpurchased,
    )
    return recommendations.select("cpf_hash", "posicao", "cod_material", "nota")
