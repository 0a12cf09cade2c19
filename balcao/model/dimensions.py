"""The five dimension tables. Each has exactly one row per key, so joins never fan out fact rows."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    quarter,
    substr,
    year,
)

from balcao.defaults import CALENDAR_DAYS_AHEAD, CALENDAR_START
from balcao.functions import dates
from balcao.functions.keys import surrogate_key
from balcao.functions.periods import Period, period_flags
from balcao.model.channels import UNKNOWN_MEDIUM, channel_group, channel_label
from balcao.model.rules import filter_not_null
from balcao.operators.ranking import get_max_row_per_key, get_most_common_per_key
from balcao.operators.series import build_date_spine
from balcao.sources.tables import (
    CALENDAR,
    CHANNELS,
    CUSTOMERS,
    GEOGRAPHY,
    PRODUCTS,
    Table,
)

# Default cycle code and campaign name for dates with no sales.
DEFAULT_CYCLE = {"cod_ciclo": "tbd", "des_ciclo": "REGULAR"}

# Length of the product code prefix, which is excluded from the product key.
CODE_PREFIX_LENGTH = 4

# A customer's location is the delivery address of their latest order. The address columns break ties.
LATEST_ORDER_COLUMNS = ("dt_venda", "dt_hora_venda", "uf", "des_cidade", "regiao")

# Maps trusted column names to the business names used in the dimensions.
BUSINESS_NAMES = {
    "marca_ind": "marca",
    "categoria_final_nivel1": "categoria",
    "uf": "estado",
    "des_cidade": "cidade",
}


def product_key() -> Column:
    """Return the surrogate key for a SKU and its parent, or null if either code is missing."""
    start_pos = lit(CODE_PREFIX_LENGTH + 1)
    return surrogate_key(
        substr("cod_material", start_pos), substr("cod_material_pai", start_pos)
    )


def channel_key() -> Column:
    """Return the non-null surrogate key for a channel, traffic source and cleaned medium."""
    return surrogate_key(*CHANNEL_DIMENSION.attributes, null_as_empty=True)


def place_key() -> Column:
    """Return the non-null surrogate key for a state and city, regardless of region."""
    return surrogate_key("uf", "des_cidade", null_as_empty=True)


@dataclass(frozen=True)
class HashedDimension:
    """A dimension whose surrogate key is a hash of selected attributes from the trusted table."""

    table: Table
    key: Callable[[], Column]
    attributes: tuple[str, ...]

    @property
    def key_name(self) -> str:
        return self.table.grain[0]

    def members(self, trusted: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the most frequent combination of attributes."""
        deduplicated = get_most_common_per_key(
            trusted, self.attributes, self.key(), self.key_name
        )
        return deduplicated.withColumnsRenamed(BUSINESS_NAMES)


PRODUCT_DIMENSION = HashedDimension(
    PRODUCTS,
    product_key,
    ("cod_material", "cod_material_pai", "marca_ind", "categoria_final_nivel1"),
)
CHANNEL_DIMENSION = HashedDimension(
    CHANNELS,
    channel_key,
    ("des_canal_venda_final", "fonte_de_trafego_nivel_1", "des_midia_canal"),
)
LOCATION_DIMENSION = HashedDimension(
    GEOGRAPHY, place_key, ("regiao", "uf", "des_cidade")
)
HASHED_DIMENSIONS = (PRODUCT_DIMENSION, CHANNEL_DIMENSION, LOCATION_DIMENSION)


def get_calendar_period(
    run_date: date, calendar_start: date = CALENDAR_START
) -> Period:
    """Return the date range covered by the calendar dimension as of ``run_date``."""
    return Period(calendar_start, run_date + timedelta(days=CALENDAR_DAYS_AHEAD))


def build_calendar_dimension(
    trusted: DataFrame, run_date: date, calendar_start: date = CALENDAR_START
) -> DataFrame:
    """Build one row per calendar date, with date attributes, the commercial cycle and the nine period flags."""
    period = get_calendar_period(run_date, calendar_start)
    # max() on strings requires a sort aggregate, so first reduce the input with a hash-based distinct.
    distinct_cycles = (
        trusted.where(period.holds("dt_venda"))
        .select("dt_venda", *DEFAULT_CYCLE)
        .distinct()
    )
    daily_cycles = distinct_cycles.groupBy("dt_venda").agg(
        *(F.max(name).alias(name) for name in DEFAULT_CYCLE)
    )
    day = col("dt_venda")
    attributes = {
        "id_tempo": dates.date_key(day),
        "ano": year(day),
        "mes": month(day),
        "trimestre": quarter(day),
        "dia": dayofmonth(day),
        "ano_mes": dates.year_month(day),
        "ano_semana": dates.iso_week(day),
        "nome_mes": dates.month_name(day),
        "dia_semana": dates.weekday_name(day),
        **period_flags(day, run_date),
    }
    date_spine = build_date_spine(trusted.sparkSession, period, "dt_venda")
    # Safe to broadcast: there is at most one row per day in the calendar period.
    calendar = date_spine.join(broadcast(daily_cycles), "dt_venda", "left").fillna(
        DEFAULT_CYCLE
    )
    return calendar.withColumns(attributes).select(*CALENDAR.columns)


def product_dimension(trusted: DataFrame) -> DataFrame:
    """Build the product dimension (SKU, parent, brand, category), excluding items with a null SKU or parent code."""
    return PRODUCT_DIMENSION.members(
        filter_not_null(trusted, "cod_material", "cod_material_pai")
    )


def get_latest_orders(items: DataFrame) -> DataFrame:
    """Return the date, time and address of the latest order for each identified customer."""
    return get_max_row_per_key(
        filter_not_null(items, "cpf_hash", "dt_venda"),
        ["cpf_hash"],
        LATEST_ORDER_COLUMNS,
    )


def customer_dimension(trusted: DataFrame) -> DataFrame:
    """Build the anonymized customer dimension, taking each customer's location from their latest order."""
    latest_orders = get_latest_orders(trusted).withColumnsRenamed(BUSINESS_NAMES)
    return latest_orders.withColumn("id_cliente", col("cpf_hash")).select(
        *CUSTOMERS.columns
    )


def channel_dimension(trusted: DataFrame) -> DataFrame:
    """Build the channel dimension (channel, traffic source, medium) with reporting labels."""
    label_exprs = {
        "canal_agrupado": channel_group(),
        "canal_semantico": channel_label(),
        "des_midia_canal": coalesce("des_midia_canal", lit(UNKNOWN_MEDIUM)),
    }
    return (
        CHANNEL_DIMENSION.members(trusted)
        .withColumns(label_exprs)
        .select(*CHANNELS.columns)
    )


def place_dimension(trusted: DataFrame) -> DataFrame:
    """Build the delivery location dimension (region, state, city)."""
    return LOCATION_DIMENSION.members(trusted)


def build_dimension(
    table: Table,
    trusted: DataFrame,
    run_date: date,
    calendar_start: date = CALENDAR_START,
) -> DataFrame:
    """Build the given dimension table from the trusted table."""
    if table is CALENDAR:
        return build_calendar_dimension(trusted, run_date, calendar_start)
    builders = {
        PRODUCTS: product_dimension,
        CUSTOMERS: customer_dimension,
        CHANNELS: channel_dimension,
        GEOGRAPHY: place_dimension,
    }
    return builders[table](trusted)
