"""Test queries on a small synthetic dataset, with results computed by hand from the business rules rather than SQL."""

from datetime import date
from functools import partial

import pytest

from balcao.audits import queries as audits
from balcao.customers import queries as customers
from balcao.marts import queries as marts
from balcao.model import queries as model
from balcao.products import queries as products
from balcao.reports import queries as reports
from balcao.semantic import queries as semantic
from balcao.session import run_concurrently
from balcao.sources import raw
from tests.support import item, collect_sorted_rows, write_table

JULY = date(2023, 7, 10)
NOVEMBER = date(2023, 11, 15)
YESTERDAY = date(2023, 12, 30)
CRM = "Site - CRM"
BRANDING = "App - Brand Awareness"

APP_CHANNEL_FIELDS = {
    "des_canal_venda_final": "App",
    "fonte_de_trafego_nivel_1": "4. Brand Awareness",
}
ORDERS = {
    "P1": {
        "cpf_hash": "ana",
        "dt_venda": JULY,
        "cod_ciclo": "202201",
        "des_cupom": "OI",
    },
    "P2": {
        "cpf_hash": "bia",
        "dt_venda": NOVEMBER,
        "des_cupom": "OI",
        "cpf_consumidor_full": 1,
    },
    "P3": {
        "cpf_hash": "bia",
        "dt_venda": YESTERDAY,
        "regiao": "NORDESTE",
        "uf": "BA",
        **APP_CHANNEL_FIELDS,
    },
    "P4": {
        "cpf_hash": "BIA",
        "dt_venda": YESTERDAY,
        "cpf_consumidor_full": 1,
        "regiao": "Sul",
    },
}
CANCELLED_FIELDS = {
    "status_oms": "4. Cancelado",
    "flg_faturada": 0,
    "cod_material_pai": "PAI-3",
    "vlr_venda_desconto": None,
}


def make_sale(order: str, sku: int, paid: int, **changes) -> dict:
    return item(
        cod_pedido=order,
        cod_material=f"SKU-{sku}",
        vlr_venda_pago=paid,
        **ORDERS[order],
        **changes,
    )


def make_campaign_cost(
    number: int, campaign: str, day: date, amount: int, **channel_fields
) -> dict:
    channel_fields = channel_fields or {
        "des_canal_venda_final": "Site",
        "fonte_de_trafego_nivel_1": "3. CRM",
    }
    return {
        "id_custo": number,
        "cod_campanha": campaign,
        "dt_custo": day,
        "vlr_investimento": amount,
        **channel_fields,
    }


INPUT_TABLES = {
    raw.SALES.name: [
        make_sale("P1", 1, 30, vlr_venda_desconto=10),
        make_sale("P1", 1, 10, apresentacao_combo=" combo"),
        make_sale("P2", 1, 50),
        make_sale("P2", 2, 10),
        make_sale("P3", 1, 90),
        make_sale("P3", 2, 10),
        *[make_sale("P4", 3, 7, flg_pedidos_pickup=1, **CANCELLED_FIELDS)] * 2,
    ],
    raw.MEDIA_COSTS.name: [
        *[make_campaign_cost(1, "A", NOVEMBER, 15)] * 2,
        make_campaign_cost(2, "B", NOVEMBER, 8),
        make_campaign_cost(3, "B", NOVEMBER, -3),
        make_campaign_cost(4, "C", NOVEMBER, -4),
        make_campaign_cost(5, "A", date(2023, 12, 1), 10, **APP_CHANNEL_FIELDS),
    ],
    raw.CUSTOMER_REGISTRY.name: [
        {
            "id_registro": 1,
            "cpf_hash": "ana",
            "ts_atualizacao": "2023-02-01 00:00:00",
            "uf": "SC",
        },
        {
            "id_registro": 2,
            "cpf_hash": "ana",
            "ts_atualizacao": "2023-01-01 00:00:00",
            "uf": "RS",
        },
        {"id_registro": 3, "cpf_hash": "bia"},
    ],
    raw.PRODUCT_CATALOGUE.name: [
        {
            "cod_material": sku,
            "cod_material_pai": "PAI-1",
            "nome_produto": name,
            "marca": brand,
            "categoria": "CAT-1",
        }
        for sku, name, brand in [
            ("SKU-1", "NEVOA - Loção", "MARCA-1"),
            ("SKU-2", "Loção", "MARCA-2"),
        ]
    ],
    raw.METRIC_REQUESTS.name: [
        {"id_consulta": 1, "metrica": "ticket_medio", "agrupar_por": "canal_agrupado"},
        {"id_consulta": 2, "metrica": "itens_vendidos", "periodo": "flg_ontem"},
        {
            "id_consulta": 3,
            "metrica": "clientes_distintos",
            "filtro_campo": "estado",
            "filtro_valor": "PR",
        },
        {"id_consulta": 4, "metrica": "faturamento", "periodo": "flg_ly_ano"},
        {
            "id_consulta": 5,
            "metrica": "faturamento",
            "agrupar_por": "cpf_consumidor_full",
        },
    ],
}

# Maps each query to (columns to select, filter condition, expected rows).
EXPECTED_RESULTS = {
    marts.mart_vendas_produto: (
        "apresentacao_combo pedidos receita_liquida desconto_total share_apresentacao_pct",
        "ano_mes = '2023-07'",
        [("COMBO", 1, 10, 0, 25), ("INDIVIDUAL", 1, 30, 10, 75)],
    ),
    marts.mart_vendas_cupom: (
        "ano_mes des_cupom canal_semantico flg_ultimo_mes pedidos ticket_medio",
        "true",
        [
            ("2023-07", "OI", CRM, 0, 1, 40),
            ("2023-11", "OI", CRM, 1, 1, 60),
            ("2023-12", None, BRANDING, 0, 1, 100),
        ],
    ),
    marts.mart_valores_midia: (
        "ano_mes canal_semantico investimento receita_atribuida roi",
        "ano_mes > '2023-07'",
        [
            ("2023-11", CRM, 16, 60, 3.75),
            ("2023-12", BRANDING, 10, 100, 10),
            ("2023-12", CRM, 0, 0, None),
        ],
    ),
    marts.campaign_attribution: (
        "*",
        "true",
        [("A", 25, 45, 45, 1.8), ("B", 5, 15, 15, 3), ("C", -4, 0, 0, 0)],
    ),
    reports.channel_revenue: (
        "*",
        "true",
        [
            (BRANDING, "App", 100, 100, 2, 47.62, 100),
            (CRM, "Site", 110, 100, 6, 52.38, 100),
        ],
    ),
    reports.coupon_channel_revenue: (
        "*",
        "true",
        [("OI", CRM, 100, 10, 2, 50, 100, "2023-07", "2023-11")],
    ),
    reports.brand_awareness_revenue: (
        "*",
        "true",
        [
            (JULY, 0, 0, 0, 0, 0),
            (NOVEMBER, 0, 0, 0, 0, 0),
            (YESTERDAY, 1, 100, 0, 1, 100),
        ],
    ),
    reports.best_ticket_category: ("*", "true", [("CAT-1", 100, 1, 100, 1)]),
    reports.brand_share_this_month: (
        "*",
        "true",
        [("2023-12", "MARCA-1", 100, 100, 66.67, None, 1)],
    ),
    reports.top_spenders_last_month: ("*", "true", [("CAT-1", 1, "bia", 60, 1)]),
    reports.top_customers_by_favourite: (
        "*",
        "true",
        [
            (1, "bia", 160, 2, "MARCA-1", "Ativo"),
            (2, "ana", 40, 1, "MARCA-1", "Inativo"),
        ],
    ),
    reports.orders_via_marker: (
        "*",
        "true",
        [
            ("sku", "SKU-1", 4, 3, 3),
            ("sku", "SKU-2", 2, 0, 2),
            ("sku", "SKU-3", 2, 1, 1),
            ("total", None, 8, 4, 4),
        ],
    ),
    reports.fulfilment_cancellations: (
        "*",
        "ano_mes = '2023-12'",
        [("2023-12", "cd", 1, 0, 0, 0, 0), ("2023-12", "pickup", 1, 1, 0, 14, 100)],
    ),
    audits.audit_grain: (
        "*",
        "true",
        [
            ("P1", "SKU-1", "conflicting", 2, 2, 40, 0),
            ("P4", "SKU-3", "repeated", 2, 1, 0, 0),
        ],
    ),
    audits.audit_key_fanout: (
        "dimensao variantes linhas receita_inflada",
        "true",
        [("dim_geografia", 2, 6, 100)],
    ),
    audits.audit_allowed_values: (
        "*",
        "true",
        [("regiao", "Sul", 2, YESTERDAY, YESTERDAY)],
    ),
    audits.profile_amounts: (
        "linhas nulos zeros maximo soma media",
        "ano_mes = '2023-12' AND coluna LIKE 'vlr_venda%'",
        [(4, 0, 0, 90, 114, 28.5), (4, 2, 2, 0, 0, 0)],
    ),
    audits.profile_columns: (
        "*",
        "coluna = 'apresentacao_combo'",
        [("apresentacao_combo", 8, 0, 2, 0, 1, 10)],
    ),
    audits.profile_treatments: (
        "*",
        "true",
        [
            ("apresentacao_combo", " combo", "COMBO", 1),
            ("vlr_venda_desconto", None, "0", 2),
        ],
    ),
    customers.cohort_retention: (
        "*",
        "true",
        [
            ("2023-07", 0, 1, 1, 100, 40, 40),
            ("2023-11", 0, 1, 1, 100, 60, 60),
            ("2023-11", 1, 1, 1, 100, 100, 160),
        ],
    ),
    customers.coupon_acquisition: ("*", "true", [("OI", 2, 100, 10, 1, 100, 50)]),
    customers.customer_identity_groups: (
        "*",
        "true",
        [("BIA", "BIA", 2, 3), ("ana", "ana", 1, 1), ("bia", "BIA", 2, 3)],
    ),
    customers.customer_location_history: (
        "versao estado dt_inicio dt_fim atual",
        "cpf_hash = 'bia'",
        [(1, "PR", NOVEMBER, YESTERDAY, False), (2, "BA", YESTERDAY, None, True)],
    ),
    customers.recency_migration: (
        "*",
        "true",
        [("Em risco", "Inativo", 1, 0, 100), ("Sem compra", "Ativo", 1, 160, 100)],
    ),
    customers.rolling_active_customers: (
        "novos ativos em_risco inativos",
        "string(dt_referencia) IN ('2023-11-15', '2023-12-15', '2023-12-16')",
        [(0, 0, 1, 1), (0, 1, 0, 1), (1, 1, 0, 1)],
    ),
    products.single_vs_combo: (
        "cod_material share_combo_pct vencedor",
        "true",
        [("SKU-1", 25, "INDIVIDUAL")],
    ),
    products.product_name_search: (
        "cod_material pedidos receita_individual receita_combo",
        "true",
        [("SKU-1", 3, 170, 10)],
    ),
    products.sku_abc_classes: (
        "*",
        "true",
        [("MARCA-1", "SKU-1", 180, 1, 90, "A"), ("MARCA-1", "SKU-2", 20, 2, 100, "B")],
    ),
    products.top_skus_per_cycle: (
        "posicao cod_material receita share_pct",
        "cod_ciclo = '202317' AND estado = 'PR'",
        [(1, "SKU-1", 50, 83.33), (2, "SKU-2", 10, 16.67)],
    ),
    products.product_family_groups: (
        "*",
        "true",
        [
            ("SKU-1", "SKU-1", 2, 1, 200),
            ("SKU-2", "SKU-1", 2, 1, 200),
            ("SKU-3", "SKU-3", 1, 1, 0),
        ],
    ),
    semantic.metric_requests: (
        "*",
        "true",
        [
            (1, "App", "ok", 100),
            (1, "Site", "ok", 50),
            (2, None, "ok", 4),
            (3, None, "ok", 3),
        ]
        + [(4, None, "empty", None), (5, None, "refused", None)],
    ),
    model.dim_cliente_registry: (
        "cpf_hash estado origem id_registro mudou",
        "cpf_hash != 'BIA'",
        [("ana", "SC", "registry", 1, True), ("bia", "BA", "last_order", None, False)],
    ),
    model.dim_produto_catalogue: (
        "cod_material situacao",
        "true",
        [("SKU-1", "current"), ("SKU-2", "reclassified"), ("SKU-3", "unlisted")],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    data_dir = str(tmp_path_factory.mktemp("shop"))
    for table in (
        raw.SALES,
        raw.MEDIA_COSTS,
        raw.CUSTOMER_REGISTRY,
        raw.PRODUCT_CATALOGUE,
        raw.METRIC_REQUESTS,
    ):
        write_table(table.path(data_dir), INPUT_TABLES[table.name], table.columns)

    def run_query(query) -> tuple:
        columns, condition, _ = EXPECTED_RESULTS[query]
        return query, collect_sorted_rows(
            query(spark, data_dir).where(condition).select(*columns.split())
        )

    return dict(
        run_concurrently(
            spark, (partial(run_query, query) for query in EXPECTED_RESULTS)
        )
    )


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(results, query):
    assert results[query] == EXPECTED_RESULTS[query][-1]
