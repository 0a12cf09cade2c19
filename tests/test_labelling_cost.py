"""Test that joining items to dimensions and aggregating them avoids unnecessary shuffles."""

from datetime import date

import pytest

from balcao.marts.daily import daily_mart
from balcao.model.star import StarSchema
from balcao.model.trusted import clean_sales
from balcao.operators import joins
from tests.support import make_df, item, get_query_plan, settings, collect_sorted_rows


@pytest.fixture
def star(spark) -> StarSchema:
    return StarSchema.derived(
        clean_sales(make_df(spark, [item(), item(cod_material="SKU-2")])),
        date(2023, 12, 31),
    )


def test_product_dimension_above_auto_threshold_is_broadcast_up_to_size_limit(
    spark, star, monkeypatch
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "SortMergeJoin" not in get_query_plan(star.items("marca"))
        assert "SortMergeJoin" in get_query_plan(star.items("estado_cliente"))
        monkeypatch.setattr(joins, "SMALL_SIDE_BYTES", 20)
        assert "SortMergeJoin" in get_query_plan(star.items("marca"))


def test_daily_mart_shuffles_non_skewed_dates_once(star):
    mart = daily_mart(star)
    assert get_query_plan(mart).count("REPARTITION_BY_NUM") == 1
    assert collect_sorted_rows(
        mart, "pedidos", "clientes_distintos", "itens_vendidos"
    ) == [(1, 1, 2)]
