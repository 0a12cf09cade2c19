"""Data dictionary: mart routing, metric rollup rules and allowed field values."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from balcao.functions.dates import MONTH_NAMES
from balcao.functions.periods import MONTH_FLAGS, YEAR_FLAGS
from balcao.marts.monthly import COMPARISONS, MONTH_COLUMNS
from balcao.model.channels import CHANNEL_GROUPS, all_channel_labels
from balcao.model.metrics import METRICS, RATIOS, Ratio
from balcao.model.rules import ACTIVE, AT_RISK, COMBO, INACTIVE, INDIVIDUAL
from balcao.model.star import LABELS
from balcao.sources import tables
from balcao.sources.tables import Table

# Allowed values for source columns, as defined by the business.
SOURCE_VALUES = {
    "apresentacao_combo": (INDIVIDUAL, COMBO),
    "des_ciclo": ("REGULAR", "NAMORADOS", "MAES", "NATAL", "PAIS"),
    "des_canal_venda_final": ("Site", "App", "Mktp Out", "Mktp In", "Mktp GB"),
    "fonte_de_trafego_nivel_1": (
        "1. Pagos",
        "2. Não Pagos",
        "3. CRM",
        "4. Brand Awareness",
        "5. Outros",
    ),
    "regiao": ("SUDESTE", "SUL", "NORDESTE", "CENTRO OESTE", "NORTE"),
}

# Allowed values for both source columns and labels derived by the model.
ALLOWED_VALUES = {
    **SOURCE_VALUES,
    "nome_mes": MONTH_NAMES,
    "trimestre": ("1", "2", "3", "4"),
    "canal_agrupado": CHANNEL_GROUPS,
    "canal_semantico": all_channel_labels(),
    "segmento_recencia": (ACTIVE, AT_RISK, INACTIVE),
}

# The metric that counts a mart's rows.
ROW_COUNT = "linhas"
# Alias for net revenue, regardless of its column name in each mart.
REVENUE = "faturamento"

# Fact table columns that a question may use in addition to the dimension labels.
FACT_FIELDS = (
    "dt_venda",
    "cod_material",
    "cod_material_pai",
    "cpf_hash",
    "des_cupom",
    "flg_combo",
    "flg_valido",
)


class UnsupportedQuestionError(ValueError):
    """Raised when a question references a metric or field that the data dictionary does not support."""


class ShareMetric(NamedTuple):
    """A summed measure as a percentage of its total, partitioned by the ``within`` fields."""

    measure: str
    within: tuple[str, ...]


class ChangeMetric(NamedTuple):
    """Percent change of a summed measure from the prior-period column ``earlier``, over rows where that is non-null."""

    measure: str
    earlier: str


@dataclass(frozen=True, eq=False)
class MartSpec:
    """A mart's queryable metrics and its documented ``grain``.

    ``sums`` are additive measures, with net revenue first; summed order and customer counts count an order once
    per mart row. ``ratios``, ``shares`` and ``changes`` are recomputed from summed components. ``means`` are
    unweighted averages of a stored ratio, so they are not equivalent to the overall ratio. A mart with a
    ``subject`` is selected only for questions that reference one of those fields or metrics.
    """

    table: Table
    answers: str
    grain: tuple[str, ...]
    sums: tuple[str, ...]
    ratios: Mapping[str, Ratio]
    shares: Mapping[str, ShareMetric] = field(default_factory=dict)
    changes: Mapping[str, ChangeMetric] = field(default_factory=dict)
    means: Mapping[str, str] = field(default_factory=dict)
    subject: tuple[str, ...] = ()

    @property
    def metrics(self) -> set[str]:
        return {
            ROW_COUNT,
            REVENUE,
            *self.sums,
            *self.ratios,
            *self.shares,
            *self.changes,
            *self.means,
        }

    @property
    def fields(self) -> set[str]:
        """Columns available for grouping and filtering: labels, dates and flags."""
        return {
            name
            for name, dtype in self.table.columns.items()
            if dtype in ("string", "date", "int")
        }

    def lacks(self, metrics: Collection[str], fields: Collection[str]) -> list[str]:
        return sorted((set(metrics) - self.metrics) | (set(fields) - self.fields))


_RATES = {
    name: RATIOS[name] for name in ("desconto_medio_pct", "taxa_cancelamento_pct")
}

DAILY = MartSpec(
    tables.DAILY_MART,
    "performance by day, week, cycle, channel, brand, category or region",
    grain=("dt_venda", "cod_ciclo", "canal_semantico", "marca", "categoria", "regiao"),
    sums=(
        "faturamento",
        "receita_bruta",
        "desconto_total",
        "pedidos",
        "clientes_distintos",
        "itens_vendidos",
        "pedidos_cancelados",
    ),
    ratios=_RATES,
    means={
        "media_ticket": "ticket_medio",
        "media_desconto": "desconto_medio_pct",
        "media_taxa_cancelamento": "taxa_cancelamento_pct",
    },
)
MONTHLY = MartSpec(
    tables.MONTHLY_MART,
    "brands by month, quarter or year, with their share and change",
    grain=("ano_mes", "marca"),
    sums=(
        "faturamento",
        "receita_bruta",
        "desconto_total",
        "pedidos",
        "clientes_distintos",
        "pedidos_cancelados",
    ),
    ratios={**_RATES, "ticket_medio": Ratio("faturamento", "pedidos")},
    shares={
        "share_marca_pct": ShareMetric(
            "faturamento", within=(*MONTH_COLUMNS, *MONTH_FLAGS, *YEAR_FLAGS)
        )
    },
    changes={
        change: ChangeMetric(metric, prior_col)
        for metric, _, prior_col, change in COMPARISONS
    },
    means={
        "media_share_marca": "share_marca_pct",
        "media_variacao_mom": "variacao_mom_pct",
        "media_variacao_yoy": "variacao_yoy_pct",
        "media_variacao_pedidos_mom": "variacao_pedidos_mom_pct",
        "media_variacao_pedidos_yoy": "variacao_pedidos_yoy_pct",
    },
)
CUSTOMER = MartSpec(
    tables.CUSTOMER_MART,
    "top customers, purchase frequency, favourites and recency",
    grain=("cpf_hash",),
    sums=("receita_total", "pedidos_total"),
    ratios={"ticket_medio": Ratio("receita_total", "pedidos_total")},
    subject=tuple(
        name for name in tables.CUSTOMER_MART.columns if name != "ticket_medio"
    ),
)
PRODUCT = MartSpec(
    tables.PRODUCT_MART,
    "SKUs by cycle or month, as single items and inside combos",
    grain=("cod_material", "cod_ciclo", "apresentacao_combo"),
    sums=("receita_liquida", "desconto_total", "pedidos", "itens_vendidos"),
    ratios={"ticket_medio": Ratio("receita_liquida", "pedidos")},
    shares={
        "share_apresentacao_pct": ShareMetric(
            "receita_liquida", within=("cod_material", "cod_ciclo")
        )
    },
    subject=(
        "cod_material",
        "cod_material_pai",
        "apresentacao_combo",
        "receita_liquida",
    ),
)
COUPON = MartSpec(
    tables.COUPON_MART,
    "coupons by channel, brand and month",
    grain=("des_cupom", "canal_semantico", "marca", "ano_mes"),
    sums=("receita_liquida", "desconto_total", "pedidos"),
    ratios={"ticket_medio": Ratio("receita_liquida", "pedidos")},
    subject=("des_cupom", "receita_liquida"),
)

# Marts in routing priority order.
MART_SPECS = (DAILY, MONTHLY, CUSTOMER, PRODUCT, COUPON)

# Marts count an order once per row it contributes to, so a rollup would understate average order value.
_FACT_PREFERRED_METRICS = ("ticket_medio",)


def find_missing_from_fact(
    metrics: Collection[str], fields: Collection[str]
) -> list[str]:
    """Return the metrics and fields that are not available from the fact table or its dimensions."""
    return sorted(
        (set(metrics) - set(METRICS)) | (set(fields) - {*LABELS, *FACT_FIELDS})
    )


def select_mart(metric: str, fields: Collection[str]) -> MartSpec | None:
    """Return the first eligible mart with the metric and all fields, or None if the fact table should be used."""
    supported_by_fact = not find_missing_from_fact([metric], fields)
    if supported_by_fact and metric in _FACT_PREFERRED_METRICS:
        return None
    candidates = (
        mart
        for mart in MART_SPECS
        if not mart.subject or {metric, *fields}.intersection(mart.subject)
    )
    best_match = min(candidates, key=lambda mart: len(mart.lacks([metric], fields)))
    missing = best_match.lacks([metric], fields)
    if missing and not supported_by_fact:
        raise UnsupportedQuestionError(
            f"No table answers this. The closest, {best_match.table.name} ({best_match.answers}), "
            f"lacks {', '.join(missing)}."
        )
    return None if missing else best_match
