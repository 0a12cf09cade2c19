"""Compare sketch estimates with exact results on edge-case data and on enough generated rows to saturate the sketches."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import DataFrame

from balcao.model.queries import load_cleaned_sales
from balcao.model.rules import filter_valid_sales
from balcao.sketches import queries
from balcao.sketches.customers import (
    estimate_customers_by_period,
    estimate_brand_customer_overlap,
    build_daily_customer_sketches,
)
from balcao.sketches.heavy_hitters import find_heavy_hitters
from balcao.sketches.tickets import QUANTILES, estimate_order_value_quantiles
from tests.support import collect_sorted_rows


@pytest.fixture(params=["awkward", "generated"])
def sales(spark, awkward_dir, request) -> DataFrame:
    if request.param == "awkward":
        return load_cleaned_sales(spark, awkward_dir)
    return spark.range(240_000, numPartitions=6).selectExpr(
        "date_add(DATE '2022-12-30', int(id % 5)) AS dt_venda",
        "string(id div 2) AS cod_pedido",
        "if(id % 3 = 0, '', string(pmod(hash(id), 90000))) AS cpf_hash",
        "if(id = 7, 'rara', string(id % 4 % 3)) AS marca_ind",
        "string(bit_count(id)) AS des_cupom",
        "nullif(string(id % 2), '0') AS des_canal_venda_final",
        "CAST(hash(id, 1) / 1e5 AS decimal(18,2)) AS vlr_venda_pago",
        "1 AS flg_aprovada",
        "1 AS flg_faturada",
    )


def is_within_tolerance(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(0.05 * (scale or exact), 2)


def test_estimates_distinct_customers_by_period(sales):
    customers_by_group = defaultdict(list)
    for day, brand, customer in collect_sorted_rows(
        sales.where("cpf_hash IS NOT NULL"), "dt_venda", "marca_ind", "cpf_hash"
    ):
        for level, period in (
            ("dia", str(day)),
            ("mes", str(day)[:7]),
            ("ano", str(day.year)),
            ("total", None),
        ):
            customers_by_group[level, period, brand].append(customer)
    rollup = collect_sorted_rows(
        estimate_customers_by_period(build_daily_customer_sketches(sales))
    )
    assert {row[:3]: row[3] for row in rollup} == {
        key: len(customers) for key, customers in customers_by_group.items()
    }
    assert all(
        is_within_tolerance(row[4], len(set(customers_by_group[row[:3]])))
        for row in rollup
    )

    rollup_with_duplicates = collect_sorted_rows(
        estimate_customers_by_period(
            build_daily_customer_sketches(sales.union(sales).repartition(5))
        )
    )
    assert [row[4] for row in rollup_with_duplicates] == [row[4] for row in rollup]


def test_estimates_brand_customer_overlap(sales):
    customers_by_brand = defaultdict(set)
    for brand, customer in collect_sorted_rows(
        filter_valid_sales(sales, "marca_ind", "cpf_hash"), "marca_ind", "cpf_hash"
    ):
        customers_by_brand[brand].add(customer)
    overlaps = collect_sorted_rows(estimate_brand_customer_overlap(sales))
    assert [row[:2] for row in overlaps] == list(
        combinations(sorted(customers_by_brand), 2)
    )
    for a, b, estimate_a, estimate_b, union_estimate, overlap_estimate in overlaps:
        union_size = len(customers_by_brand[a] | customers_by_brand[b])
        assert (
            is_within_tolerance(estimate_a, len(customers_by_brand[a]))
            and is_within_tolerance(estimate_b, len(customers_by_brand[b]))
            and is_within_tolerance(union_estimate, union_size)
        )
        assert is_within_tolerance(
            overlap_estimate,
            len(customers_by_brand[a] & customers_by_brand[b]),
            union_size,
        ) and 0 <= overlap_estimate <= min(estimate_a, estimate_b)
    assert (
        collect_sorted_rows(
            estimate_brand_customer_overlap(sales.union(sales).repartition(5))
        )
        == overlaps
    )


def test_estimates_order_value_quantiles(sales):
    order_totals = defaultdict(Counter)
    columns = ("dt_venda", "des_canal_venda_final", "cod_pedido", "vlr_venda_pago")
    for day, channel, order_id, amount_paid in collect_sorted_rows(
        filter_valid_sales(sales, "cod_pedido"), *columns
    ):
        order_totals[str(day)[:7], channel][order_id] += amount_paid
    quantile_rows = collect_sorted_rows(estimate_order_value_quantiles(sales))
    assert {row[:2] for row in quantile_rows} == order_totals.keys()
    for month, channel, count, min_value, *estimates, max_value in quantile_rows:
        values = sorted(order_totals[month, channel].values())
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_finds_heavy_hitters(sales):
    columns = ["cpf_hash", "des_cupom", "cod_pedido"]
    row_count = sales.count()
    exact_counts = Counter(
        (name, value)
        for name in columns
        for (value,) in collect_sorted_rows(sales, name)
        if value is not None
    )
    heavy_hitters = {
        (name, value): count
        for name, value, count in collect_sorted_rows(
            find_heavy_hitters(sales, columns, 0.005)
        )
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * row_count
    } <= heavy_hitters.keys()
    assert all(
        exact_counts[key] >= 0.0025 * row_count >= abs(count - exact_counts[key])
        for key, count in heavy_hitters.items()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_customer_rollup,
        queries.approx_brand_overlap,
        queries.approx_ticket_quantiles,
        queries.approx_heavy_hitters,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
