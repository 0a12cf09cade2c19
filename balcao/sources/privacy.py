"""Privacy rules applied by every batch load and stream, so erased or masked PII is not reintroduced."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from balcao.sources.erasures import nullify_erased_customers
from balcao.sources.warehouse import Warehouse

# CPF: eleven digits in groups of 3, 3, 3 and 2, with optional punctuation, that are not part of a longer number.
TAXPAYER_NUMBER_PATTERN = (
    "(?<![0-9])[0-9]{3}[.-]?[0-9]{3}[.-]?[0-9]{3}[.-]?[0-9]{2}(?![0-9])"
)
MASK = "[cpf]"
FREE_TEXT_COLUMNS = ("des_cupom", "des_midia_canal")

_MASKING_STATE = "masking"


def apply_privacy_rules(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Null out erased customers' hashes in cleaned rows and, if masking is enabled, mask taxpayer numbers."""
    return nullify_erased_customers(
        warehouse, mask_free_text(df) if warehouse.state(_MASKING_STATE) else df
    )


def record_masking(warehouse: Warehouse) -> None:
    """Enable free-text masking for all subsequent loads and streams."""
    if not warehouse.state(_MASKING_STATE):
        warehouse.save_state(_MASKING_STATE, {"columns": FREE_TEXT_COLUMNS})


def mask_free_text(df: DataFrame) -> DataFrame:
    """Replace each taxpayer number in the free-text columns with ``MASK``."""
    return df.withColumns(
        {
            name: regexp_replace(name, TAXPAYER_NUMBER_PATTERN, MASK)
            for name in get_free_text_columns(df)
        }
    )


def get_free_text_columns(df: DataFrame) -> list[str]:
    """Return the free-text columns present in ``df``."""
    return [name for name in FREE_TEXT_COLUMNS if name in df.columns]
