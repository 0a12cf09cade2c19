"""Tests that the marts rebuilt on every refresh count distinct orders without shuffling one row per order."""

import re
from datetime import date

import pytest

from balcao.marts.coupon import coupon_mart
from balcao.marts.product import product_mart
from balcao.model.star import StarSchema
from balcao.model.trusted import clean_sales
from balcao.operators.slices import TASK_ROWS_SETTING
from tests.support import make_df, item, get_query_plan, settings, collect_sorted_rows


@pytest.mark.parametrize("task_rows", ["4", "1000"])
@pytest.mark.parametrize("mart", [coupon_mart, product_mart])
def test_orders_are_shuffled_as_sets_and_counted_once_across_tasks_and_slices(
    spark, mart, task_rows
):
    sales = [
        item(
            cod_pedido=f"PED-{n % 8}" if n % 8 else None,
            dt_venda=f"2023-12-{10 + n % 3}",
        )
        for n in range(24)
    ]
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        mart_df = mart(
            StarSchema.derived(clean_sales(make_df(spark, sales)), date(2023, 12, 31))
        )
    assert not any(
        "cod_pedido" in columns
        for columns in re.findall(r"\) Exchange\n(.*)", get_query_plan(mart_df))
    )
    assert collect_sorted_rows(mart_df, "pedidos", "receita_liquida") == [(7, 240)]
