"""Tests for the data model's business rules, using small inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from balcao.marts.customer import customer_mart
from balcao.marts.daily import daily_mart
from balcao.marts.monthly import build_monthly_mart
from balcao.model import dimensions
from balcao.model.channels import all_channel_labels
from balcao.model.fact import build_sales_fact
from balcao.model.star import StarSchema, denormalize_items
from balcao.model.trusted import clean_sales
from balcao.reports.comparisons import (
    compute_sku_calendar_changes,
    compute_year_to_date,
)
from balcao.sources import raw
from tests.support import (
    assert_same_rows,
    make_df,
    item,
    make_trusted_df,
    collect_sorted_rows,
)

TODAY = date(2023, 12, 31)


def build_star_schema(spark, rows) -> StarSchema:
    return StarSchema.derived(make_trusted_df(spark, rows), TODAY)


def test_clean_sales_normalizes_values(spark):
    dirty_row = item(
        apresentacao_combo="\tcombo\N{NO-BREAK SPACE}",
        des_ciclo=" SEM INFO\n",
        des_midia_canal=" SalesFoce",
        flg_pedidos_cd=None,
        flg_faturada=None,
        vlr_venda_pago=None,
        vlr_venda_desconto=-1,
    )
    cleaned_columns = (
        "apresentacao_combo",
        "des_ciclo",
        "des_midia_canal",
        "flg_pedidos_cd",
        "flg_faturada",
        "flg_valido",
    )
    trusted_df = make_trusted_df(spark, [dirty_row, item(dt_venda=None)])
    cleaned_rows = collect_sorted_rows(
        trusted_df, *cleaned_columns, "vlr_venda_pago", "vlr_venda_desconto"
    )
    assert cleaned_rows == [("COMBO", "REGULAR", "salesforce", 0, None, 0, 0, -1)]


def test_clean_sales_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_sales(raw.SALES.load(spark, awkward_dir))
    assert_same_rows(clean_sales(cleaned_df), cleaned_df)


def test_clean_sales_drops_undeclared_columns(spark):
    cleaned_df = clean_sales(make_df(spark, [item()]).selectExpr("*", "'x' AS email"))
    assert not {"email", "cpf_consumidor_full", "vlr_receita_bruta_omni"} & set(
        cleaned_df.columns
    )


def test_channel_labels(spark):
    cases = {
        ("Site", "1. Pagos", "facebook_GOOGLE"): "Site - Google Pago",
        ("App", "1. Pagos", "facebook"): "App - Facebook Pago",
        ("Mktp Novo", "1. Pagos", "chatgpt"): "Marketplace - Outros Pago",
        ("site", "1. Pagos", None): "Outros - Outros Pago",
        ("Site", "2. Não Pagos", "google"): "Site - Google Orgânico",
        ("Site", "2. Não Pagos", "bing"): "Site - Orgânico",
        ("Site", "2. Nao Pagos", "google"): "Site - Outros",
        ("App", "3. CRM", "google"): "App - CRM",
        ("App", "4. Brand Awareness", ""): "App - Brand Awareness",
        (None, None, " Perplexity "): "Outros - IA",
    }
    rows = [
        item(**dict(zip(dimensions.CHANNEL_DIMENSION.attributes, values, strict=True)))
        for values in cases
    ]
    channel_df = dimensions.channel_dimension(make_trusted_df(spark, rows))
    actual = collect_sorted_rows(
        channel_df,
        "des_canal_venda_final",
        "fonte_de_trafego_nivel_1",
        "canal_semantico",
    )
    assert set(actual) == {
        (channel, source, label) for (channel, source, _), label in cases.items()
    }
    assert set(cases.values()) <= set(all_channel_labels())


def test_dimension_key_collisions_do_not_duplicate_fact_rows(spark):
    rows = [
        item(
            cod_material="SKU-1",
            cod_material_pai="PAI-23",
            marca_ind="A",
            regiao="SUL",
            des_midia_canal=None,
        ),
        item(
            cod_material="SKU-12",
            cod_material_pai="PAI-3",
            marca_ind="B",
            regiao="NORTE",
            des_midia_canal="",
        ),
        item(
            cod_material="SKU-12",
            cod_material_pai="PAI-3",
            marca_ind="B",
            regiao="NORTE",
        ),
        item(cod_material_pai=None, regiao="NORTE", dt_venda="2021-12-31"),
    ]
    labels = collect_sorted_rows(
        denormalize_items(build_star_schema(spark, rows)), "marca", "regiao", "ano_mes"
    )
    assert labels == [(None, "NORTE", None), *[("B", "NORTE", "2023-12")] * 3]


def test_customer_location_comes_from_latest_order(spark):
    rows = [
        item(dt_venda="2023-01-01", dt_hora_venda="2023-12-31 00:00:00", uf="SP"),
        item(dt_hora_venda=None, uf="TO"),
        item(uf=None),
        item(uf="AC", des_cidade=None),
        item(cpf_hash=None),
    ]
    assert collect_sorted_rows(
        dimensions.customer_dimension(make_trusted_df(spark, rows))
    ) == [("aa", "aa", "SUL", "AC", None)]


def test_fact_records_revenue_for_valid_items_and_marks_each_order_once(spark):
    rows = [
        item(cod_material="SKU-2", vlr_venda_desconto=3),
        item(flg_aprovada=0),
        item(cod_pedido=None),
    ]
    fact_df = build_sales_fact(make_trusted_df(spark, rows))
    assert collect_sorted_rows(
        fact_df,
        "cod_pedido",
        "cod_material",
        "receita_liquida",
        "receita_bruta",
        "quantidade_pedidos",
    ) == [
        (None, "SKU-1", 10, 10, 1),
        ("PED-1", "SKU-1", 0, 0, 1),
        ("PED-1", "SKU-2", 10, 13, 0),
    ]


def test_daily_metrics(spark):
    rows = [
        item(vlr_venda_pago=30, vlr_venda_desconto=10),
        item(cod_material="SKU-2"),
        item(
            cod_pedido="PED-2", status_oms="4. Cancelado", flg_faturada=0, cpf_hash="bb"
        ),
        item(cod_pedido="PED-3", vlr_venda_pago="0.01", cpf_hash=None),
        item(cod_pedido=None),
    ]
    mart_df = daily_mart(build_star_schema(spark, rows))
    assert collect_sorted_rows(mart_df, *mart_df.columns[-10:]) == [
        (Decimal("50.01"), Decimal("60.01"), 10, 3, 2, 5, 1, 25.01, 16.66, 33.33)
    ]


def test_mom_change_skips_missing_months_in_monthly_mart_but_not_in_calendar_comparison(
    spark,
):
    rows = [item(dt_venda="2023-01-05"), item(dt_venda="2023-03-05", vlr_venda_pago=15)]
    monthly_df = build_monthly_mart(daily_mart(build_star_schema(spark, rows)))
    calendar_changes_df = compute_sku_calendar_changes(make_trusted_df(spark, rows))
    assert collect_sorted_rows(monthly_df, "ano_mes", "variacao_mom_pct") == [
        ("2023-01", None),
        ("2023-03", 50),
    ]
    assert collect_sorted_rows(calendar_changes_df, "ano_mes", "variacao_mom_pct") == [
        ("2023-01", None),
        ("2023-03", None),
    ]


def test_recency_boundaries(spark):
    last_purchases = [
        "2024-01-02",
        "2023-12-01",
        "2023-11-30",
        "2023-10-02",
        "2023-10-01",
    ]
    mart_df = customer_mart(
        build_star_schema(
            spark, [item(cpf_hash=day, dt_venda=day) for day in last_purchases]
        ),
        TODAY,
    )
    segments = collect_sorted_rows(
        mart_df, "dias_desde_ultima_compra", "segmento_recencia"
    )
    assert segments == [
        (-2, "Ativo"),
        (30, "Ativo"),
        (31, "Em risco"),
        (90, "Em risco"),
        (91, "Inativo"),
    ]


@pytest.mark.parametrize(
    ("run_date", "last_years_totals"),
    [(date(2024, 3, 1), [0, 1, 1, 3]), (date(2025, 3, 1), [0, 0, 4, 28])],
)
def test_year_to_date_across_leap_day(spark, run_date, last_years_totals):
    amount_by_date = {
        "2023-02-28": 1,
        "2023-03-01": 2,
        "2024-02-28": 4,
        "2024-02-29": 8,
        "2024-03-01": 16,
    }
    trusted_df = make_trusted_df(
        spark,
        [
            item(dt_venda=day, vlr_venda_pago=amount)
            for day, amount in amount_by_date.items()
        ],
    )
    last_days = collect_sorted_rows(
        compute_year_to_date(trusted_df, run_date), "dt_venda", "acumulado_ano_ly"
    )[-4:]
    assert [total for _, total in last_days] == last_years_totals


def test_unknown_dimension_attribute_raises(spark):
    with pytest.raises(ValueError, match="cor"):
        build_star_schema(spark, [item()]).items("cor")
