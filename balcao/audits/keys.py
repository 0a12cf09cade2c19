"""Key integrity checks: grain, foreign keys, hashed keys and order consistency."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from balcao.functions.dates import month_start, year_month
from balcao.functions.numeric import as_total, tally, total
from balcao.model.dimensions import HASHED_DIMENSIONS, HashedDimension
from balcao.model.rules import has_item_key, filter_not_null, valid_revenue
from balcao.model.star import StarSchema
from balcao.operators.frames import union_by_name
from balcao.operators.joins import LookupTable, lookup_join, lookup_join_all
from balcao.semantic.dictionary import MART_SPECS
from balcao.sources.tables import DIMENSIONS, ITEM_KEY, TRUSTED, Table

# Attributes that must be consistent across all items of an order.
ORDER_ATTRIBUTES = {
    "datas": ("dt_venda",),
    "clientes": ("cpf_hash",),
    "canais": ("des_canal_venda_final",),
    "locais": ("uf", "des_cidade"),
}


def find_item_grain_violations(trusted: DataFrame) -> DataFrame:
    """Find order items with a duplicate key or a null key column, and the revenue added by exact duplicates.

    Violations are detected from the key columns alone, so only the affected rows are shuffled with all columns.
    """
    invalid_keys = (
        trusted.groupBy(*ITEM_KEY)
        .count()
        .where((col("count") > 1) | ~has_item_key())
        .drop("count")
    )
    variants = lookup_join(
        trusted, invalid_keys, ITEM_KEY, "left_semi", null_safe=True
    ).groupBy(*TRUSTED.columns)
    per_key = (
        variants.agg(count("*").alias("linhas"), valid_revenue().alias("receita"))
        .groupBy(*ITEM_KEY)
        .agg(
            tally("linhas").alias("linhas"),
            count("*").alias("variantes"),
            total("receita").alias("receita"),
            valid_revenue().alias("receita_sem_repeticao"),
        )
    )
    violation = (
        when(~has_item_key(), "null_key")
        .when(col("variantes") == 1, "repeated")
        .otherwise("conflicting")
    )
    duplicate_revenue = as_total(col("receita") - col("receita_sem_repeticao"))
    return per_key.select(
        *ITEM_KEY,
        violation.alias("problema"),
        "linhas",
        "variantes",
        "receita",
        duplicate_revenue.alias("receita_repetida"),
    )


def summarize_grain(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows, distinct keys and duplicate keys of each table."""
    summaries = union_by_name(
        _summarize_key_counts(table, df, table.grain) for table, df in tables.items()
    )
    return summaries.select("tabela", "linhas", "chaves", "chaves_repetidas")


def check_mart_grains(marts: Mapping[Table, DataFrame]) -> DataFrame:
    """Check each mart for uniqueness on its ``key`` and on the grain ``declared`` in the data dictionary.

    If the declared grain is not unique, queries that expect one row at that grain must aggregate.
    """
    declared_grains = {mart.table: mart.grain for mart in MART_SPECS}
    summaries = union_by_name(
        _summarize_key_counts(table, df, grain).withColumn("grao", lit(grain_type))
        for table, df in marts.items()
        for grain_type, grain in (
            ("key", table.grain),
            ("declared", declared_grains[table]),
        )
    )
    count_columns = (
        "linhas",
        "chaves",
        "chaves_repetidas",
        "chaves_nulas",
        "maior_grupo",
    )
    return summaries.select(
        "tabela",
        "grao",
        *count_columns,
        (col("chaves_repetidas") == 0).alias("confere"),
    )


def _summarize_key_counts(
    table: Table, df: DataFrame, grain: Sequence[str]
) -> DataFrame:
    key_counts = df.groupBy(*grain).count()
    return key_counts.agg(
        lit(table.name).alias("tabela"),
        tally("count").alias("linhas"),
        count("*").alias("chaves"),
        count_if(col("count") > 1).alias("chaves_repetidas"),
        count_if(expr(" OR ".join(f"{name} IS NULL" for name in grain))).alias(
            "chaves_nulas"
        ),
        coalesce(F.max("count"), lit(0)).alias("maior_grupo"),
    )


def find_orphan_fact_rows(star: StarSchema) -> DataFrame:
    """Count fact rows with a null or unmatched foreign key and sum their revenue, by dimension and month."""
    dimension_lookups = (
        (
            star.dimension(table)
            .select(*table.grain, lit(True).alias(table.name))
            .distinct(),
            table.grain,
        )
        for table in DIMENSIONS
    )
    items = lookup_join_all(
        star.fact,
        (partial(LookupTable, *lookup_args) for lookup_args in dimension_lookups),
    )
    findings = []
    for table in DIMENSIONS:
        is_null_key = col(table.grain[0]).isNull()
        is_unmatched = col(table.name).isNull()
        findings.append(
            struct(
                lit(table.name).alias("dimensao"),
                year_month("mes").alias("ano_mes"),
                count("*").alias("linhas"),
                count_if(is_null_key).alias("chaves_nulas"),
                count_if(is_unmatched & ~is_null_key).alias("orfas"),
                total("receita_liquida", is_unmatched).alias("receita_sem_dimensao"),
            )
        )
    monthly = (
        items.withColumn("mes", month_start("dt_venda"))
        .groupBy("mes")
        .agg(array(*findings).alias("achados"))
    )
    return monthly.select(inline("achados"))


def find_ambiguous_keys(trusted: DataFrame) -> DataFrame:
    """Find hashed keys with multiple attribute combinations, and the revenue that join fan-out would add."""

    def aggregate_variants(dimension: HashedDimension) -> DataFrame:
        variants = trusted.groupBy(*dimension.attributes).agg(
            count("*").alias("linhas"), valid_revenue().alias("receita")
        )
        dimension_name = lit(dimension.table.name).alias("dimensao")
        return variants.select(
            dimension_name, dimension.key().alias("chave"), "linhas", "receita"
        )

    per_key = (
        union_by_name(map(aggregate_variants, HASHED_DIMENSIONS))
        .groupBy("dimensao", "chave")
        .agg(
            count("chave").alias("variantes"),
            tally("linhas").alias("linhas"),
            total("receita").alias("receita"),
        )
    )
    fanout_revenue = as_total(col("receita") * (col("variantes") - 1))
    return per_key.where(col("variantes") > 1).withColumn(
        "receita_inflada", fanout_revenue
    )


def find_inconsistent_orders(items: DataFrame) -> DataFrame:
    """Find orders whose items differ in date, customer, channel or address, treating null as a distinct value.

    A cheap min/max aggregation identifies these orders, so the four distinct counts run only on their items.
    """
    attribute_columns = [
        column for columns in ORDER_ATTRIBUTES.values() for column in columns
    ]
    items = filter_not_null(items, "cod_pedido").select(
        "cod_pedido", *attribute_columns
    )
    attributes = struct(*attribute_columns)
    order_flags = items.groupBy("cod_pedido").agg(
        (F.min(attributes) != F.max(attributes)).alias("diverge")
    )
    inconsistent_orders = order_flags.where("diverge").select("cod_pedido")
    distinct_counts = (
        count_distinct(struct(*columns)).alias(name)
        for name, columns in ORDER_ATTRIBUTES.items()
    )
    inconsistent_items = lookup_join(
        items, inconsistent_orders, ["cod_pedido"], "left_semi"
    )
    return inconsistent_items.groupBy("cod_pedido").agg(
        count("*").alias("linhas"), *distinct_counts
    )
