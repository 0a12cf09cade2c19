"""Customer address history as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from balcao.model.dimensions import BUSINESS_NAMES, LATEST_ORDER_COLUMNS
from balcao.model.enrichment import ADDRESS_COLUMNS
from balcao.model.rules import filter_not_null
from balcao.operators.ranking import get_max_row_per_key


def build_address_history(trusted: DataFrame) -> DataFrame:
    """Build each customer's address history, starting a new version when the address changes between sale dates.

    The end date is exclusive and equals the next version's start date. It is null for the current version.
    """
    _, *tiebreakers = LATEST_ORDER_COLUMNS
    latest_per_day = get_max_row_per_key(
        filter_not_null(trusted, "cpf_hash"), ["cpf_hash", "dt_venda"], tiebreakers
    )
    customer_window = Window.partitionBy("cpf_hash").orderBy("dt_venda")
    address = struct(*ADDRESS_COLUMNS)
    address_changed = ~address.eqNullSafe(lag(address).over(customer_window))
    changes = (
        latest_per_day.withColumnsRenamed(BUSINESS_NAMES)
        .withColumn("mudou", address_changed)
        .where("mudou")
    )
    versions = changes.select(
        "cpf_hash",
        row_number().over(customer_window).alias("versao"),
        *ADDRESS_COLUMNS,
        col("dt_venda").alias("dt_inicio"),
        lead("dt_venda").over(customer_window).alias("dt_fim"),
    )
    return versions.withColumn("atual", col("dt_fim").isNull())
