"""Enrich dimensions with customer and product master data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from balcao.model.dimensions import BUSINESS_NAMES
from balcao.model.rules import filter_not_null
from balcao.operators.joins import lookup_join
from balcao.operators.ranking import get_max_row_per_key

ADDRESS_COLUMNS = ("regiao", "estado", "cidade")


def enrich_with_registered_address(
    customers: DataFrame, registry: DataFrame
) -> DataFrame:
    """Update each customer with their latest registered address that has a non-null state, if any.

    ``origem`` is the source of the address, and ``mudou`` indicates whether the state or city changed.
    """
    valid_records = filter_not_null(registry, "cpf_hash", "uf").withColumnsRenamed(
        BUSINESS_NAMES
    )
    latest_records = get_max_row_per_key(
        valid_records, ["cpf_hash"], ["ts_atualizacao", "id_registro", *ADDRESS_COLUMNS]
    )
    addresses = latest_records.select(
        "cpf_hash", "id_registro", struct(*ADDRESS_COLUMNS).alias("registrado")
    )
    enriched_customers = customers.join(addresses, "cpf_hash", "left").withColumn(
        "endereco", coalesce("registrado", struct(*ADDRESS_COLUMNS))
    )
    return enriched_customers.select(
        "cpf_hash",
        "endereco.*",
        when(col("registrado").isNull(), "last_order")
        .otherwise("registry")
        .alias("origem"),
        "id_registro",
        (
            struct("endereco.estado", "endereco.cidade") != struct("estado", "cidade")
        ).alias("mudou"),
    )


def enrich_with_catalogue_details(
    products: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add the product name and list price from the catalogue to the product dimension.

    ``situacao`` is ``unlisted`` if the SKU is missing from the catalogue, ``reclassified`` if its catalogue
    parent, brand or category differs from the sales data, and ``current`` otherwise.
    """
    hierarchy = struct("cod_material_pai", "marca", "categoria")
    catalogue_lookup = catalogue.select(
        "cod_material", "nome_produto", "vlr_preco_lista", hierarchy.alias("atual")
    )
    status = (
        when(col("atual").isNull(), "unlisted")
        .when(col("atual") != hierarchy, "reclassified")
        .otherwise("current")
    )
    return lookup_join(products, catalogue_lookup, ["cod_material"]).select(
        *products.columns, "nome_produto", "vlr_preco_lista", status.alias("situacao")
    )
