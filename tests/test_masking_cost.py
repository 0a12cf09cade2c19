"""Tests that masking shuffles only the rows it may change and that optimized ratios remain exact."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from balcao.functions.numeric import percent
from balcao.operators.joins import LookupTable
from balcao.plans import masking
from balcao.plans.full_load import full_load
from balcao.plans.run import RunContext
from balcao.sources.tables import FACT, TRUSTED
from tests.support import (
    assert_same_rows,
    make_df,
    item,
    get_query_plan,
    collect_sorted_rows,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_regular_lookup(spark, large_scale_plans, how):
    df = spark.range(40).selectExpr("nullif(id div 2, 0) AS key", "id")
    lookup = LookupTable(
        spark.range(3).selectExpr("nullif(id, 0) AS key", "id AS found"),
        ["key"],
        null_safe=True,
    )
    assert_same_rows(lookup.attach_to_few(df, how), lookup.attach(df, how))


def test_fact_rows_with_unchanged_channel_bypass_join(
    spark, warehouse, large_scale_plans, monkeypatch
):
    # The taxpayer number is made up for the test.
    media = ["sms 111.222.333-44", "sms [cpf]", "email"]
    sales = [
        item(cod_pedido=f"PED-{n}", des_midia_canal=medium)
        for n, medium in enumerate(media)
    ]
    full_load(
        warehouse,
        make_df(spark, sales),
        RunContext(date(2023, 12, 31)),
        [TRUSTED, FACT],
    )
    captured_dfs = []
    monkeypatch.setattr(
        warehouse, "replace", lambda table, rows, dates: captured_dfs.append(rows)
    )
    masking._mask_fact(warehouse)
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(captured_dfs[0])
    channel_keys = dict(collect_sorted_rows(captured_dfs[0], "cod_pedido", "id_canal"))
    assert channel_keys["PED-0"] == channel_keys["PED-1"] != channel_keys["PED-2"]


def test_ratios_are_exact_around_integer_cents_overflow_boundary(spark):
    magnitudes = [
        "0.01",
        "2",
        "3",
        "200",
        "922337203685.47",
        "922337203685.48",
        "92233720368547758.08",
    ]
    amounts = [
        sign * Decimal(magnitude) for magnitude in magnitudes for sign in (1, -1)
    ]
    explode_expr = (
        f"explode(cast(array({', '.join(map(str, amounts))}) AS array<decimal(28,2)>))"
    )
    pairs_df = (
        spark.range(1)
        .selectExpr(f"{explode_expr} AS a")
        .selectExpr("a", f"{explode_expr} AS b")
    )
    with localcontext(prec=60):
        for a, b, actual in pairs_df.select("a", "b", percent("a", "b")).collect():
            assert (
                actual
                == float((100 * a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) * 1000)
                / 1000
            )
