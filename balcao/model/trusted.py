"""The trusted layer: cleaned order items with sensitive raw columns removed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lower, upper

from balcao.functions.columns import flag
from balcao.functions.dates import from_utc_ntz
from balcao.functions.text import replace_values, trim_whitespace
from balcao.model.rules import filter_not_null, is_valid_sale
from balcao.sources.tables import TRUSTED

# Known placeholders and typos, mapped to their canonical values.
CAMPAIGN_REPLACEMENTS = {"SEM INFO": "REGULAR"}
MEDIUM_REPLACEMENTS = {"salesfoce": "salesforce"}

AMOUNT_COLUMNS = ("vlr_receita_faturada", "vlr_venda_pago", "vlr_venda_desconto")
ZERO_FILL_COLUMNS = ("flg_pedidos_cd", "flg_pedidos_pickup", *AMOUNT_COLUMNS)
EVENT_COLUMNS = ("id_evento", "ts_evento", "dt_carga")


def text_cleaning_expressions() -> dict[str, Column]:
    """Return the text cleaning expressions, keyed by column name."""
    return {
        "apresentacao_combo": upper(trim_whitespace("apresentacao_combo")),
        "des_ciclo": replace_values(
            trim_whitespace("des_ciclo"), CAMPAIGN_REPLACEMENTS
        ),
        "des_midia_canal": replace_values(
            lower(trim_whitespace("des_midia_canal")), MEDIUM_REPLACEMENTS
        ),
    }


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Clean raw sales, dropping rows without a sale date. Duplicates and rows with null keys are kept."""
    return _clean(filter_not_null(raw_df, "dt_venda"))


def clean_events(events_df: DataFrame) -> DataFrame:
    """Apply the trusted-layer cleaning rules to change events, including those without a sale date."""
    return _clean(
        events_df.withColumn("ts_evento", from_utc_ntz("ts_evento")), EVENT_COLUMNS
    )


def _clean(raw_df: DataFrame, leading_cols: Sequence[str] = ()) -> DataFrame:
    cleaning_exprs = {
        **text_cleaning_expressions(),
        **{name: coalesce(name, lit(0)) for name in ZERO_FILL_COLUMNS},
        "flg_valido": flag(is_valid_sale()),
    }
    if dict(raw_df.dtypes)["dt_hora_venda"] == "timestamp_ntz":
        cleaning_exprs["dt_hora_venda"] = from_utc_ntz("dt_hora_venda")
    # Select only declared columns, so a sensitive column added upstream cannot leak.
    return raw_df.withColumns(cleaning_exprs).selectExpr(
        *leading_cols, *TRUSTED.columns
    )
