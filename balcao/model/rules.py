"""Business rules shared by batch loads, reports and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from balcao.functions.columns import ColumnOrName, as_column
from balcao.functions.numeric import total

# The order system's status for a cancelled item, and the two sale types.
CANCELLED_STATUS = "4. Cancelado"
INDIVIDUAL, COMBO = "INDIVIDUAL", "COMBO"

# Recency segments, and the maximum days since the last purchase for the first two.
ACTIVE = "Ativo"
AT_RISK = "Em risco"
INACTIVE = "Inativo"
ACTIVE_DAYS, AT_RISK_DAYS = 30, 90


def is_valid_sale() -> Column:
    """Check whether an item counts as revenue: both approved and invoiced, regardless of status."""
    return expr("flg_aprovada = 1 AND flg_faturada = 1")


def is_cancelled() -> Column:
    """Check whether the item's status exactly matches ``CANCELLED_STATUS``."""
    return col("status_oms") == CANCELLED_STATUS


def is_combo() -> Column:
    """Check whether a cleaned item was sold as part of a combo. The result is never null."""
    return col("apresentacao_combo").eqNullSafe(COMBO)


def has_item_key() -> Column:
    """Check that the order code and SKU, which form the item's join key, are both non-null."""
    return expr("cod_pedido IS NOT NULL AND cod_material IS NOT NULL")


def filter_valid_sales(df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep valid sales with no nulls in ``required_cols``."""
    return filter_not_null(df.where(is_valid_sale()), *required_cols)


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with no nulls in ``required_cols``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for column in required_cols:
        df = df.where(col(column).isNotNull())
    return df


def valid_revenue() -> Column:
    """Return an aggregate expression over trusted rows that sums the amount paid for valid sales."""
    return total("vlr_venda_pago", where=is_valid_sale())


def recency_segment(days_since_purchase: ColumnOrName) -> Column:
    """Map days since the last purchase to a CRM segment, or null if there was no purchase."""
    days = as_column(days_since_purchase)
    return (
        when(days <= ACTIVE_DAYS, ACTIVE)
        .when(days <= AT_RISK_DAYS, AT_RISK)
        .when(days > AT_RISK_DAYS, INACTIVE)
    )
