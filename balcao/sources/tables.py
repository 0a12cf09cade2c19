"""Warehouse table definitions: layer, columns, grain and physical layout."""

from dataclasses import dataclass, replace

from balcao.functions.numeric import AMOUNT_TYPE, TOTAL_TYPE
from balcao.functions.periods import MONTH_FLAGS, PERIOD_FLAGS, YEAR_FLAGS
from balcao.sources import schemas
from balcao.sources.schemas import Columns


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a Parquet table in the warehouse.

    ``grain`` lists the columns expected to uniquely identify a row. Files are sorted by ``cluster_by``,
    so that filters on those columns skip row groups. ``stamp`` names the last-loaded timestamp column.
    """

    name: str
    layer: str
    columns: Columns
    grain: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    stamp: str | None = None

    @property
    def stored_columns(self) -> Columns:
        return {**self.columns, self.stamp: "timestamp"} if self.stamp else self.columns


def columns_of_type(dtype: str, *names: str) -> Columns:
    """Map each column name to the same data type."""
    return dict.fromkeys(names, dtype)


ITEM_KEY = ("cod_pedido", "cod_material")

TRUSTED = Table(
    "trusted_vendas",
    "trusted",
    {
        **columns_of_type(
            "string",
            "cod_un_negocio",
            *ITEM_KEY,
            "cod_material_pai",
            "apresentacao_combo"
        ),
        "dt_venda": "date",
        "dt_hora_venda": "timestamp",
        **columns_of_type(
            "string", "cod_ciclo", "des_ciclo", "marca_ind", "categoria_final_nivel1"
        ),
        **columns_of_type("string", "regiao", "uf", "des_cidade"),
        **columns_of_type(
            "string",
            "des_canal_venda_final",
            "fonte_de_trafego_nivel_1",
            "des_midia_canal",
            "des_cupom",
        ),
        **columns_of_type("int", "flg_pedidos_cd", "flg_pedidos_pickup"),
        "status_oms": "string",
        **columns_of_type("int", "flg_faturada", "flg_aprovada", "flg_valido"),
        **columns_of_type(
            AMOUNT_TYPE, "vlr_receita_faturada", "vlr_venda_pago", "vlr_venda_desconto"
        ),
        "cpf_hash": "string",
    },
    grain=ITEM_KEY,
    partition_by="dt_venda",
    cluster_by=ITEM_KEY,
    stamp="dt_atualizacao",
)

CALENDAR = Table(
    "dim_tempo",
    "semantic",
    {
        "id_tempo": "int",
        "dt_venda": "date",
        **columns_of_type("int", "ano", "mes", "trimestre", "dia"),
        **columns_of_type(
            "string",
            "ano_mes",
            "ano_semana",
            "nome_mes",
            "dia_semana",
            "cod_ciclo",
            "des_ciclo",
        ),
        **columns_of_type("int", *PERIOD_FLAGS),
    },
    grain=("id_tempo",),
    cluster_by=("id_tempo",),
)

PRODUCTS = Table(
    "dim_produto",
    "semantic",
    columns_of_type(
        "string", "id_produto", "cod_material", "cod_material_pai", "marca", "categoria"
    ),
    grain=("id_produto",),
)

CUSTOMERS = Table(
    "dim_cliente",
    "semantic",
    columns_of_type("string", "id_cliente", "cpf_hash", "regiao", "estado", "cidade"),
    grain=("id_cliente",),
)

CHANNELS = Table(
    "dim_canal",
    "semantic",
    {
        **columns_of_type(
            "string", "id_canal", "des_canal_venda_final", "canal_agrupado"
        ),
        **columns_of_type(
            "string", "fonte_de_trafego_nivel_1", "des_midia_canal", "canal_semantico"
        ),
    },
    grain=("id_canal",),
)

GEOGRAPHY = Table(
    "dim_geografia",
    "semantic",
    columns_of_type("string", "id_geografia", "regiao", "estado", "cidade"),
    grain=("id_geografia",),
)

FACT = Table(
    "fato_vendas",
    "semantic",
    {
        "id_tempo": "int",
        **columns_of_type(
            "string", "id_produto", "id_cliente", "id_canal", "id_geografia"
        ),
        **columns_of_type("string", *ITEM_KEY, "cod_material_pai", "cpf_hash"),
        "dt_venda": "date",
        **columns_of_type("string", "cod_ciclo", "des_ciclo", "status_oms"),
        **columns_of_type("string", "des_canal_venda_final", "marca_ind", "des_cupom"),
        **columns_of_type(
            AMOUNT_TYPE,
            "receita_liquida",
            "receita_bruta",
            "desconto",
            "receita_faturada",
        ),
        **columns_of_type("int", "quantidade_itens", "quantidade_pedidos"),
        **columns_of_type(
            "int",
            "flg_combo",
            "flg_faturada",
            "flg_aprovada",
            "flg_valido",
            "flg_cancelado",
        ),
        **columns_of_type("int", "flg_pedidos_cd", "flg_pedidos_pickup"),
    },
    grain=ITEM_KEY,
    partition_by="dt_venda",
    cluster_by=(*ITEM_KEY, "des_canal_venda_final", "marca_ind"),
    stamp="timestamp_atualizacao",
)

DAILY_MART = Table(
    "mart_vendas_diarias",
    "mart",
    {
        "dt_venda": "date",
        **columns_of_type("int", "ano", "mes"),
        **columns_of_type("string", "nome_mes", "dia_semana"),
        "trimestre": "int",
        **columns_of_type("string", "ano_mes", "ano_semana", "des_ciclo", "cod_ciclo"),
        **columns_of_type("int", *PERIOD_FLAGS),
        **columns_of_type(
            "string",
            "canal_semantico",
            "canal_agrupado",
            "marca",
            "categoria",
            "regiao",
            "estado",
        ),
        **columns_of_type(TOTAL_TYPE, "faturamento", "receita_bruta", "desconto_total"),
        **columns_of_type(
            "bigint",
            "pedidos",
            "clientes_distintos",
            "itens_vendidos",
            "pedidos_cancelados",
        ),
        **columns_of_type(
            "double", "ticket_medio", "desconto_medio_pct", "taxa_cancelamento_pct"
        ),
    },
    grain=("dt_venda", "canal_semantico", "marca", "categoria", "regiao", "estado"),
    partition_by="dt_venda",
    cluster_by=("canal_semantico", "marca", "regiao"),
)

MONTHLY_MART = Table(
    "mart_vendas_mensais",
    "mart",
    {
        "ano_mes": "string",
        **columns_of_type("int", "ano", "mes"),
        "nome_mes": "string",
        "trimestre": "int",
        "marca": "string",
        **columns_of_type("int", *MONTH_FLAGS, *YEAR_FLAGS),
        **columns_of_type(TOTAL_TYPE, "faturamento", "receita_bruta", "desconto_total"),
        **columns_of_type(
            "bigint", "pedidos", "clientes_distintos", "pedidos_cancelados"
        ),
        **columns_of_type("double", "ticket_medio", "desconto_medio_pct"),
        "faturamento_mes_anterior": TOTAL_TYPE,
        "variacao_mom_pct": "double",
        "pedidos_mes_anterior": "bigint",
        "variacao_pedidos_mom_pct": "double",
        "faturamento_ano_anterior": TOTAL_TYPE,
        "variacao_yoy_pct": "double",
        "pedidos_yoy_anterior": "bigint",
        "variacao_pedidos_yoy_pct": "double",
        "share_marca_pct": "double",
    },
    grain=("ano_mes", "marca"),
)

CUSTOMER_MART = Table(
    "mart_vendas_cliente",
    "mart",
    {
        **columns_of_type("string", "cpf_hash", "id_cliente"),
        "receita_total": TOTAL_TYPE,
        "pedidos_total": "bigint",
        "ticket_medio": "double",
        "ultima_compra": "date",
        **columns_of_type("string", "categoria_preferida", "marca_preferida"),
        "dias_desde_ultima_compra": "int",
        "segmento_recencia": "string",
    },
    grain=("cpf_hash",),
)

_PRODUCT_GRAIN = (
    "cod_material",
    "cod_material_pai",
    "marca",
    "categoria",
    "cod_ciclo",
    "des_ciclo",
    "ano_mes",
    "apresentacao_combo",
)
PRODUCT_MART = Table(
    "mart_vendas_produto",
    "mart",
    {
        **columns_of_type("string", *_PRODUCT_GRAIN),
        **columns_of_type("bigint", "pedidos", "itens_vendidos"),
        **columns_of_type(TOTAL_TYPE, "receita_liquida", "desconto_total"),
        **columns_of_type("double", "ticket_medio", "share_apresentacao_pct"),
    },
    grain=_PRODUCT_GRAIN,
)

COUPON_MART = Table(
    "mart_vendas_cupom",
    "mart",
    {
        "ano_mes": "string",
        **columns_of_type("int", "ano", "mes"),
        "nome_mes": "string",
        **columns_of_type("int", *MONTH_FLAGS),
        **columns_of_type("string", "des_cupom", "canal_semantico", "marca"),
        "pedidos": "bigint",
        **columns_of_type(TOTAL_TYPE, "receita_liquida", "desconto_total"),
        "ticket_medio": "double",
    },
    grain=("ano_mes", "des_cupom", "canal_semantico", "marca"),
)

DIMENSIONS = (CALENDAR, PRODUCTS, CUSTOMERS, CHANNELS, GEOGRAPHY)
MARTS = (DAILY_MART, MONTHLY_MART, CUSTOMER_MART, PRODUCT_MART, COUPON_MART)
CORE_TABLES = (TRUSTED, *DIMENSIONS, FACT, *MARTS)

CUSTOMER_SKETCHES = Table(
    "esbocos_de_clientes",
    "mart",
    {"dt_venda": "date", "marca": "string", "itens": "bigint", "esboco": "binary"},
    grain=("dt_venda", "marca"),
    cluster_by=("dt_venda", "marca"),
)

# Quarantine tables for rejected rows, with the rejection reason in `motivo`.

_REJECTION_COLUMNS = {"motivo": "string", "dt_execucao": "date"}
REJECTED_TRUSTED = Table(
    "rejeitos_trusted",
    "quarantine",
    {**TRUSTED.columns, **_REJECTION_COLUMNS},
    partition_by="dt_execucao",
)
REJECTED_FACT = Table(
    "rejeitos_fato",
    "quarantine",
    {**FACT.columns, **_REJECTION_COLUMNS},
    partition_by="dt_execucao",
)

_EVENT_COLUMNS = {
    "id_evento": "bigint",
    "ts_evento": "timestamp",
    "dt_carga": "date",
    **TRUSTED.columns,
}
REJECTED_EVENTS = Table(
    "rejeitos_eventos",
    "quarantine",
    {**_EVENT_COLUMNS, "motivo": "string"},
    grain=("id_evento",),
    partition_by="dt_carga",
)

# Suppression list: a digest of each erased customer's hash.
ERASED_CUSTOMERS = Table(
    "clientes_excluidos", "privacy", {"resumo": "string"}, grain=("resumo",)
)

# Text exports. Malformed lines may contain the taxpayer number, so they also stay in the raw layer.

_LINE_KEY = ("nome_arquivo", "id_linha")
IMPORTED_SALES = Table(
    "vendas_importadas",
    "raw",
    {
        "id_linha": "bigint",
        "nome_arquivo": "string",
        "resumo_linha": "bigint",
        **schemas.SALES,
    },
    grain=_LINE_KEY,
    cluster_by=_LINE_KEY,
)
SKIPPED_LINES = Table(
    "linhas_descartadas",
    "raw",
    {**schemas.EXPORT_LINES, "resumo_linha": "bigint", "situacao": "string"},
    grain=(*_LINE_KEY, "resumo_linha"),
    cluster_by=_LINE_KEY,
)

# Tables maintained by the streaming jobs.

EVENT_LOG = Table(
    "eventos_vendas",
    "trusted",
    _EVENT_COLUMNS,
    grain=("id_evento",),
    partition_by="dt_venda",
    cluster_by=ITEM_KEY,
)

# The trusted table with streaming lineage columns: the latest event applied to each row and,
# if the stream inserted the row, its source event. Batch loads leave these null.
STREAMED_TRUSTED = replace(
    TRUSTED,
    columns={
        **TRUSTED.columns,
        "id_evento": "bigint",
        "ts_evento": "timestamp",
        "id_evento_origem": "bigint",
        "ts_evento_origem": "timestamp",
    },
)

LIVE_ITEMS = Table(
    "itens_atuais",
    "live",
    {
        **columns_of_type("string", *ITEM_KEY, "des_canal_venda_final"),
        "dt_venda": "date",
        "flg_cancelado": "int",
        "receita_liquida": AMOUNT_TYPE,
    },
    grain=ITEM_KEY,
    partition_by="dt_venda",
)

LIVE_REVENUE = Table(
    "receita_diaria",
    "live",
    {
        "dt_venda": "date",
        "des_canal_venda_final": "string",
        **columns_of_type("bigint", "itens", "pedidos", "itens_cancelados"),
        "faturamento": TOTAL_TYPE,
    },
    grain=("dt_venda", "des_canal_venda_final"),
)

LIVE_ACTIVITY = Table(
    "atividade",
    "live",
    {
        "id_evento": "bigint",
        "dt_evento": "date",
        "hora": "timestamp",
        **columns_of_type("string", "des_canal_venda_final", "cod_pedido"),
        "flg_cancelado": "int",
    },
    grain=("id_evento",),
    partition_by="dt_evento",
    cluster_by=("id_evento",),
)

LIVE_HOURS = Table(
    "pedidos_por_hora",
    "live",
    {
        "dt_evento": "date",
        "hora": "timestamp",
        "des_canal_venda_final": "string",
        **columns_of_type("bigint", "eventos", "pedidos", "pedidos_cancelados"),
        "taxa_cancelamento_pct": "double",
    },
    grain=("hora", "des_canal_venda_final"),
    partition_by="dt_evento",
)

LIVE_MILESTONES = Table(
    "marcos_dos_itens",
    "live",
    {
        **columns_of_type("string", *ITEM_KEY),
        **columns_of_type(
            "timestamp",
            "ts_aprovado",
            "ts_faturado",
            "ts_cancelado",
            "ts_ultimo_evento",
        ),
        "dt_ultimo_evento": "date",
    },
    grain=ITEM_KEY,
    partition_by="dt_ultimo_evento",
)

LIVE_CUSTOMERS = Table(
    "dim_cliente_atual",
    "live",
    {
        "cpf_hash": "string",
        "dt_venda": "date",
        "dt_hora_venda": "timestamp",
        **columns_of_type("string", "uf", "des_cidade", "regiao"),
        "balde": "int",
    },
    grain=("cpf_hash",),
    partition_by="balde",
    cluster_by=("cpf_hash",),
)
