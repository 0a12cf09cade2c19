"""Approximate distinct customer counts using theta sketches.

A theta sketch retains the smallest hashes of a set, so it is unaffected by duplicates, row order
or partitioning. It is exact until it reaches capacity, and supports both union and intersection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from balcao.functions.numeric import tally
from balcao.model.rules import filter_not_null, filter_valid_sales
from balcao.operators.ranking import with_running_totals
from balcao.session import materialize
from balcao.sketches.merging import merge_salt

# A sketch retains 2^14 hashes: at most 128 KiB, for a standard error of 0.8%.
LOG_SKETCH_SIZE = 14

# Date format of the period label at each rollup level.
PERIOD_FORMATS = {"dia": "yyyy-MM-dd", "mes": "yyyy-MM", "ano": "yyyy", "total": None}


def build_daily_customer_sketches(trusted: DataFrame) -> DataFrame:
    """Build an item count and a customer sketch per sale date and brand, excluding items with no customer ID."""
    grouped = filter_not_null(trusted, "cpf_hash").groupBy(
        "dt_venda", col("marca_ind").alias("marca")
    )
    return grouped.agg(count("*").alias("itens"), _customer_sketch().alias("esboco"))


def estimate_customers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each brand's distinct customers by day, month, year and overall, using only the daily sketches."""
    levels = [
        struct(
            lit(level).alias("nivel"),
            F.date_format("dt_venda", date_format).alias("periodo"),
        )
        for level, date_format in PERIOD_FORMATS.items()
    ]
    grouped = daily_sketches.select("*", inline(array(*levels))).groupBy(
        "nivel", "periodo", "marca"
    )
    return grouped.agg(
        tally("itens").alias("itens"),
        theta_sketch_estimate(_merged_sketch()).alias("clientes"),
    )


def estimate_brand_customer_overlap(trusted: DataFrame) -> DataFrame:
    """Estimate distinct customers for each pair of brands: per brand, in their union and in their intersection.

    Only the fully merged sketches, one per brand, are paired. The result has one row per pair.
    """
    sketches = (
        filter_valid_sales(trusted, "marca_ind", "cpf_hash")
        .select(col("marca_ind").alias("marca"), "cpf_hash", merge_salt())
        .groupBy("marca", "_branch")
        .agg(_customer_sketch().alias("esboco"))
        .groupBy("marca")
        .agg(_merged_sketch().alias("esboco"))
    )
    sketches = materialize(
        sketches.withColumn("clientes", theta_sketch_estimate("esboco"))
    )
    ranked_brands = with_running_totals(
        sketches.select("marca"), [], ["marca"], {"place": lit(1)}
    )
    rank_b = explode(sequence(col("running_place") + 1, "group_place")).alias(
        "running_place"
    )
    pair_keys = ranked_brands.where("running_place < group_place").select(
        col("marca").alias("marca_a"), rank_b
    )
    pairs = pair_keys.join(
        ranked_brands.selectExpr("running_place", "marca AS marca_b"), "running_place"
    )
    for side in "ab":
        pairs = pairs.join(
            sketches.toDF(*(f"{name}_{side}" for name in sketches.columns)),
            f"marca_{side}",
        )
    intersection_size = theta_sketch_estimate(
        theta_intersection("esboco_a", "esboco_b")
    )
    return pairs.select(
        "marca_a",
        "marca_b",
        "clientes_a",
        "clientes_b",
        theta_sketch_estimate(
            theta_union("esboco_a", "esboco_b", LOG_SKETCH_SIZE)
        ).alias("clientes_uniao"),
        least(intersection_size, "clientes_a", "clientes_b").alias("clientes_comuns"),
    )


def _customer_sketch() -> Column:
    # Hash the ID first, because theta sketches ignore empty strings.
    return theta_sketch_agg(xxhash64("cpf_hash"), LOG_SKETCH_SIZE)


def _merged_sketch() -> Column:
    return theta_union_agg("esboco", LOG_SKETCH_SIZE)
