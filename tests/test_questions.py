"""Tests for querying a loaded warehouse: metric dictionary, metric queries, SQL views, scan pruning and the CLI."""

import re
from datetime import date

import pytest

from balcao import cli
from balcao.marts.daily import daily_mart
from balcao.marts.monthly import build_monthly_mart
from balcao.model.fact import build_sales_fact
from balcao.model.queries import load_cleaned_sales
from balcao.model.star import StarSchema
from balcao.plans.full_load import full_load
from balcao.plans.run import RunContext
from balcao.reports import queries as reports
from balcao.semantic import dictionary
from balcao.semantic.dictionary import UnsupportedQuestionError, select_mart
from balcao.semantic.measure import (
    Question,
    ask,
    aggregate_from_mart,
    aggregate_from_fact,
)
from balcao.sources import raw, tables
from balcao.sources.warehouse import Warehouse
from tests.support import make_df, item, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("asked"))
    sales_path = raw.SALES.path(awkward_dir)
    cli.main(
        [
            "full-load",
            "--warehouse",
            root,
            "--input",
            sales_path,
            "--run-date",
            "2023-12-31",
        ],
        spark,
    )
    return Warehouse(spark, root)


def count_plan_operators(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("metric", "field", "mart"),
    [
        ("faturamento", "marca", dictionary.DAILY),
        ("share_marca_pct", "trimestre", dictionary.MONTHLY),
        ("variacao_yoy_pct", "marca", dictionary.MONTHLY),
        ("faturamento", "cod_material", dictionary.PRODUCT),
        ("ticket_medio", "categoria", None),
        ("itens_vendidos", "cidade", None),
        ("pedidos", "des_cupom", dictionary.COUPON),
        ("ticket_medio", "segmento_recencia", dictionary.CUSTOMER),
    ],
)
def test_selects_mart_for_metric_and_field(metric, field, mart):
    assert select_mart(metric, [field]) is mart


@pytest.mark.parametrize(
    "field", ["cpf_consumidor_full", "Marca", "marca; DROP TABLE x"]
)
def test_rejects_unknown_and_forbidden_fields(loaded, field):
    question = Question(["faturamento"], by=[field])
    with pytest.raises(UnsupportedQuestionError, match=field):
        ask(loaded, question)
    with pytest.raises(UnsupportedQuestionError, match=field):
        aggregate_from_fact(StarSchema.stored(loaded), question)


@pytest.mark.parametrize(
    "mart", dictionary.MART_SPECS, ids=lambda mart: mart.table.name
)
def test_aggregating_at_mart_grain_matches_stored_values(loaded, mart):
    result_df = aggregate_from_mart(
        loaded.read(mart.table),
        mart,
        Question(sorted(mart.metrics), by=mart.table.grain),
    )
    common_columns = [name for name in result_df.columns if name in mart.table.columns]
    assert collect_sorted_rows(result_df, *common_columns) == collect_sorted_rows(
        loaded.read(mart.table), *common_columns
    )


def test_average_order_value_share_and_growth_match_hand_computed_values(
    spark, warehouse
):
    other_brand = {
        "marca_ind": "MARCA-2",
        "categoria_final_nivel1": "CAT-2",
        "cod_material": "SKU-3",
    }
    rows = [
        item(vlr_venda_pago=30, des_cupom="DEZ"),
        item(vlr_venda_pago=20, cod_material="SKU-2"),
        item(vlr_venda_pago=10, cod_pedido="PED-2", apresentacao_combo="COMBO"),
        item(vlr_venda_pago=99, cod_pedido="PED-3", flg_aprovada=0),
        item(vlr_venda_pago=20, cod_pedido="PED-4", **other_brand),
        item(
            vlr_venda_pago=40,
            cod_pedido="PED-5",
            dt_venda="2023-11-20",
            cod_ciclo="202316",
        ),
    ]
    full_load(warehouse, make_df(spark, rows), RunContext(date(2023, 12, 31)))

    def query_metrics(metrics: str, group_by: str, **filters) -> list[tuple]:
        return collect_sorted_rows(
            ask(warehouse, Question(metrics.split(), group_by.split(), filters))
        )

    avg_order_values = query_metrics(
        "faturamento ticket_medio", "categoria", regiao="SUL", mes=12
    )
    assert avg_order_values == [("CAT-1", 60, 30), ("CAT-2", 20, 20)]
    brand_metrics = query_metrics(
        "share_marca_pct variacao_mom_pct", "marca", flg_mes_atual=1
    )
    assert brand_metrics == [("MARCA-1", 75, 50), ("MARCA-2", 25, None)]
    assert query_metrics("share_marca_pct", "ano_mes", marca="MARCA-2") == [
        ("2023-12", 25)
    ]
    presentation_shares = query_metrics(
        "share_apresentacao_pct",
        "apresentacao_combo",
        cod_material="SKU-1",
        cod_ciclo="202317",
    )
    assert presentation_shares == [("COMBO", 25), ("INDIVIDUAL", 75)]
    assert query_metrics("faturamento", "canal_semantico", des_cupom="DEZ") == [
        ("Site - CRM", 30)
    ]


def test_mart_matches_fact_revenue_but_overcounts_orders(loaded):
    question = Question(
        ["faturamento", "pedidos"], where={"regiao": "NORDESTE", "flg_ano_atual": 1}
    )
    ((mart_revenue, mart_orders),) = collect_sorted_rows(ask(loaded, question))
    ((fact_revenue, fact_orders),) = collect_sorted_rows(
        aggregate_from_fact(StarSchema.stored(loaded), question)
    )
    assert mart_revenue == fact_revenue and mart_orders > fact_orders > 0


def test_top_n_query_matches_sql_on_views(spark, loaded):
    loaded.register_views()
    expected_df = spark.sql(
        "SELECT estado, sum(faturamento) AS receita FROM mart_vendas_diarias "
        "WHERE marca IS NULL GROUP BY estado ORDER BY receita DESC LIMIT 2"
    )
    assert collect_sorted_rows(
        ask(loaded, Question(["faturamento"], ["estado"], {"marca": None}, top=2))
    ) == collect_sorted_rows(expected_df)


def test_date_filtered_daily_mart_prunes_fact_and_uses_broadcast_joins(loaded):
    plan = get_query_plan(
        daily_mart(StarSchema.stored(loaded).where("dt_venda >= DATE '2023-12-18'"))
    )
    assert re.search(r"PartitionFilters: .*dt_venda#\d+ >= 2023-12-18", plan)
    assert (
        count_plan_operators(plan, "BroadcastHashJoin"),
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, "Expand"),
    ) == (4, 1, 0)
    assert "des_cupom" not in plan


def test_monthly_growth_metrics_share_one_window_operator(loaded):
    assert (
        count_plan_operators(
            get_query_plan(
                build_monthly_mart(loaded.read(tables.DAILY_MART)).drop(
                    "share_marca_pct"
                )
            ),
            "Window",
        )
        == 1
    )


def test_ranking_pushes_down_filters_and_limits_before_shuffle(spark, awkward_dir):
    plan = get_query_plan(reports.top_spenders_last_month(spark, awkward_dir))
    assert (
        "EqualTo(flg_aprovada,1)" in plan
        and "GreaterThanOrEqual(dt_venda,2023-11-01)" in plan
    )
    assert "des_midia_canal" not in plan and "row_number(), 10, Partial" in plan


def test_order_marker_shuffles_only_fact_columns_and_sorts_on_three_keys(loaded):
    plan = get_query_plan(build_sales_fact(loaded.read(tables.TRUSTED)))
    (shuffle_input,), (sort_order,) = re.findall(
        r"\) Exchange\n(.*)", plan
    ), re.findall(r"\) Sort\n.*\n(.*)", plan)
    assert "des_midia_canal" not in shuffle_input and sort_order.count("ASC") == 3


def test_scorecard_scans_only_flagged_years(spark, awkward_dir):
    plan = get_query_plan(reports.period_scorecard(spark, awkward_dir))
    assert (
        "GreaterThanOrEqual(dt_venda,2022-01-01), LessThanOrEqual(dt_venda,2023-12-31)"
        in plan
    )


def test_cleaning_does_not_read_taxpayer_id(spark, awkward_dir):
    assert "cpf_consumidor_full" not in get_query_plan(
        load_cleaned_sales(spark, awkward_dir)
    )


@pytest.mark.parametrize("check", cli.AUDITS)
def test_cli_audit_writes_report(spark, loaded, tmp_path, check):
    report_path = str(tmp_path / "report")
    cli.main(
        [
            "audit",
            check,
            "--warehouse",
            loaded.root,
            "--run-date",
            "2023-12-31",
            "--output",
            report_path,
        ],
        spark,
    )
    report_rows = collect_sorted_rows(spark.read.parquet(report_path))
    assert report_rows == collect_sorted_rows(
        cli.AUDITS[check](loaded, RunContext(date(2023, 12, 31)))
    )
    assert bool(report_rows) == (check != "rebuild")


def test_cli_ask_prints_result(spark, loaded, capsys):
    cli.main(
        ["ask", "faturamento", "--where", "flg_ontem=1", "--warehouse", loaded.root],
        spark,
    )
    ((revenue,),) = collect_sorted_rows(
        ask(loaded, Question(["faturamento"], where={"flg_ontem": 1}))
    )
    assert revenue > 0 and str(revenue) in capsys.readouterr().out


def test_cli_exits_with_clear_error_messages(spark, loaded, tmp_path):
    with pytest.raises(SystemExit, match="lacks roi"):
        cli.main(["ask", "roi", "--warehouse", loaded.root], spark)
    with pytest.raises(SystemExit, match="has not been written"):
        cli.main(["ask", "faturamento", "--warehouse", str(tmp_path)], spark)
    with pytest.raises(SystemExit, match="flg_ontem is of type int"):
        cli.main(
            [
                "ask",
                "faturamento",
                "--where",
                "flg_ontem=sim",
                "--warehouse",
                loaded.root,
            ],
            spark,
        )
    with pytest.raises(SystemExit, match="does not exist"):
        cli.main(
            ["ingest", "--input", str(tmp_path / "absent"), "--warehouse", loaded.root],
            spark,
        )
