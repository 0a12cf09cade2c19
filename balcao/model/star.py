"""Star schema: the sales fact table and its dimensions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from balcao.defaults import CALENDAR_START
from balcao.functions.periods import PERIOD_FLAGS
from balcao.model.dimensions import build_dimension
from balcao.model.fact import to_fact_rows
from balcao.model.rules import is_valid_sale
from balcao.operators.joins import LookupTable, lookup_join_all
from balcao.sources.tables import (
    CALENDAR,
    CHANNELS,
    CUSTOMERS,
    FACT,
    GEOGRAPHY,
    PRODUCTS,
    Table,
)
from balcao.sources.warehouse import Warehouse

CALENDAR_LABELS = (
    "ano",
    "mes",
    "nome_mes",
    "dia_semana",
    "trimestre",
    "ano_mes",
    "ano_semana",
    "des_ciclo",
    "cod_ciclo",
    *PERIOD_FLAGS,
)

# For each non-calendar dimension, maps output labels to their source columns.
LOOKUP_LABELS = {
    CHANNELS: {
        "canal_semantico": "canal_semantico",
        "canal_agrupado": "canal_agrupado",
    },
    PRODUCTS: {"marca": "marca", "categoria": "categoria"},
    GEOGRAPHY: {"regiao": "regiao", "estado": "estado", "cidade": "cidade"},
    CUSTOMERS: {"estado_cliente": "estado", "cidade_cliente": "cidade"},
}

LABELS = (
    *CALENDAR_LABELS,
    *(label for labels in LOOKUP_LABELS.values() for label in labels),
)


@dataclass(frozen=True)
class StarSchema:
    """Joins dimension attributes (labels) to fact rows, reading only the requested dimensions and columns."""

    fact: DataFrame
    dimension: Callable[[Table], DataFrame]

    @classmethod
    def stored(cls, warehouse: Warehouse) -> Self:
        """Load the star schema from the warehouse."""
        return cls(warehouse.read(FACT), warehouse.read)

    @classmethod
    def derived(
        cls, trusted: DataFrame, run_date: date, calendar_start: date = CALENDAR_START
    ) -> Self:
        """Build the star schema from trusted rows without persisting it. The fact table has no order marker."""
        build = partial(
            build_dimension,
            trusted=trusted,
            run_date=run_date,
            calendar_start=calendar_start,
        )
        return cls(to_fact_rows(trusted), cache(build))

    def where(self, condition: Column) -> Self:
        """Return a copy with the fact table filtered and the dimensions unchanged."""
        return replace(self, fact=self.fact.where(condition))

    def valid(self) -> Self:
        """Return a copy with the fact table filtered to valid sales."""
        return self.where(is_valid_sale())

    def items(self, *labels: str) -> DataFrame:
        """Return all fact rows with the given labels, which are null for unmatched dimension keys."""
        return self.label(self.fact, *labels)

    def label(self, df: DataFrame, *labels: str) -> DataFrame:
        """Left-join labels to any DataFrame that has the dimension keys (``dt_venda`` for the calendar)."""
        if unknown := sorted(set(labels) - set(LABELS)):
            raise ValueError(f"No dimension has {', '.join(unknown)}.")
        df = df.drop(*set(labels).intersection(df.columns))
        required_dims = [
            table
            for table, label_columns in LOOKUP_LABELS.items()
            if label_columns.keys() & labels
        ]
        df = lookup_join_all(
            df, (partial(self._labels_of, table, labels) for table in required_dims)
        )
        if calendar_labels := [label for label in labels if label in CALENDAR_LABELS]:
            # Safe to broadcast: the calendar has one row per day, regardless of sales volume.
            calendar_df = broadcast(
                self.dimension(CALENDAR).select("dt_venda", *calendar_labels)
            )
            df = df.join(calendar_df, "dt_venda", "left")
        return df

    def _labels_of(self, table: Table, labels: Sequence[str]) -> LookupTable:
        columns = [
            col(column).alias(label)
            for label, column in LOOKUP_LABELS[table].items()
            if label in labels
        ]
        dimension_df = self.dimension(table).select(*table.grain, *columns)
        # The customer dimension grows with sales volume; product, channel and geography do not.
        return LookupTable(dimension_df, table.grain, small_side=table is not CUSTOMERS)


def denormalize_items(star: StarSchema) -> DataFrame:
    """Join each order item to the labels of all five dimensions, for ad hoc queries that no mart covers."""
    id_cols = ("cod_pedido", "cod_material", "cpf_hash", "des_cupom", "dt_venda")
    measures = (
        "receita_liquida",
        "receita_bruta",
        "desconto",
        "flg_combo",
        "flg_valido",
        "flg_cancelado",
    )
    return star.items(*LABELS).select(*id_cols, *LABELS, *measures)
