"""Identity resolution: grouping the customer hashes that belong to the same person."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, count_distinct, lit, sha2

from balcao.model.rules import filter_not_null
from balcao.operators.components import connected_components, build_edges
from balcao.operators.frames import union_by_name
from balcao.operators.joins import LookupTable, lookup_join
from balcao.session import materialize


def resolve_identities(raw_sales: DataFrame) -> DataFrame:
    """Map each customer hash to an identity: the connected component of hashes linked by shared CPFs or orders.

    The identity ID is the smallest hash in the component. The CPF is hashed during the scan with a random
    per-call salt, so the plaintext is never written to shuffle files or scratch storage.
    """
    cpf_token = sha2(
        concat(lit(secrets.token_hex()), col("cpf_consumidor_full").cast("string")), 256
    )
    identifiers = filter_not_null(raw_sales, "cpf_hash").select(
        "cpf_hash", "cod_pedido", cpf_token.alias("documento")
    )
    identifiers = materialize(identifiers.distinct())
    edges = union_by_name(
        build_edges(identifiers, "cpf_hash", match_key)
        for match_key in ("documento", "cod_pedido")
    )
    root_lookup = LookupTable(
        connected_components(edges).withColumnRenamed("node", "cpf_hash"), ["cpf_hash"]
    )

    def with_identity_id(df: DataFrame) -> DataFrame:
        return root_lookup.attach(df).withColumn(
            "id_identidade", coalesce("root", "cpf_hash")
        )

    identity_counts = (
        with_identity_id(identifiers)
        .groupBy("id_identidade")
        .agg(
            count_distinct("cpf_hash").alias("hashes"),
            count_distinct("cod_pedido").alias("pedidos"),
        )
    )
    hashes = with_identity_id(identifiers.select("cpf_hash").distinct())
    return lookup_join(hashes, identity_counts, ["id_identidade"]).select(
        "cpf_hash", "id_identidade", "hashes", "pedidos"
    )
