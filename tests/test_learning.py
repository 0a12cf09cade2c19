"""Evaluate the models on held-out sales and test their behaviour on sparse or edge-case data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from balcao.customers.rfm import compute_rfm_measures
from balcao.functions.periods import Period
from balcao.learning import queries
from balcao.learning.cancellation import predict_cancellation_risk
from balcao.learning.forecast import forecast_by_brand
from balcao.learning.inactivity import predict_inactivity_risk
from balcao.learning.recommendations import LEVEL_WEIGHTS, LEVELS, recommend
from balcao.learning.segments import with_segments
from balcao.model.queries import load_cleaned_sales
from balcao.model.rules import filter_valid_sales
from tests.support import (
    item,
    run_sql,
    get_sample_dir,
    make_trusted_df,
    collect_sorted_rows,
)


def table(df) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return rank_sum / positives / (len(labels) - positives)


def compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        centroids = rng.choice(points, 1)
        while len(centroids) < num_clusters:
            min_distances = compute_squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, 1, p=min_distances / min_distances.sum()),
                ]
            )
        for _ in range(30):
            assignments = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["awkward", "sf0.001", "sf0.01"])
def test_segments_are_close_to_best_kmeans_clustering(spark, awkward_dir, data):
    customers = table(
        queries.customer_clusters(
            spark, awkward_dir if data == "awkward" else get_sample_dir(data)
        )
    )
    log_features = np.log1p(
        customers[["dias", "pedidos", "receita"]].astype(float).clip(lower=0).to_numpy()
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segment = customers["segmento"].to_numpy()
    assert set(segment) == set(range(5))
    distances = compute_squared_distances(
        points, np.array([points[segment == n].mean(axis=0) for n in range(5)])
    )
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert distances[
        np.arange(len(points)), segment
    ].sum() <= 1.25 * compute_best_kmeans_cost(points, 5)


@pytest.mark.parametrize("amounts", [[7], [7, 8], [1, 2, 3, 4, 10**9]])
def test_few_distinct_rfm_profiles_each_get_a_segment(spark, amounts):
    rows = [
        item(cpf_hash=f"{amount}-{i}", vlr_venda_pago=amount)
        for amount in amounts
        for i in range(3)
    ]
    segments = with_segments(
        compute_rfm_measures(make_trusted_df(spark, rows), date(2023, 12, 31)), 5
    )
    assert sorted(set(collect_sorted_rows(segments, "segmento", "receita"))) == list(
        enumerate(amounts)
    )


def test_inactivity_risk_beats_recency_baseline_and_ignores_sales_after_cutoff(spark):
    sales = load_cleaned_sales(spark, get_sample_dir("sf0.01"))
    cutoff = date(2023, 10, 2)
    scored = table(queries.inactivity_risk_model(spark, get_sample_dir("sf0.01")))
    offsets = defaultdict(list)
    for customer, day in collect_sorted_rows(
        filter_valid_sales(sales, "cpf_hash"), "cpf_hash", "dt_venda"
    ):
        offsets[customer].append((day - cutoff).days)
    assert list(
        scored[["cpf_hash", "dias", "inativo"]].itertuples(index=False, name=None)
    ) == [
        (
            customer,
            -max(day for day in days if day <= 0),
            int(not any(1 <= day <= 90 for day in days)),
        )
        for customer, days in offsets.items()
        if min(days) <= 0
    ]
    labels = scored["inativo"]
    probabilities = scored["probabilidade"]
    assert compute_roc_auc(labels, probabilities) > compute_roc_auc(
        labels, scored["dias"]
    )
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)
    scored_at_cutoff = table(
        predict_inactivity_risk(sales.where(col("dt_venda") <= cutoff), cutoff)
    )
    assert np.allclose(
        scored_at_cutoff["probabilidade"], probabilities, rtol=0, atol=1e-9
    )


def test_cancellation_risk_beats_channel_baseline_without_target_leakage(spark):
    data_dir = get_sample_dir("sf0.01")
    split_date = date(2023, 7, 1)
    scored = table(queries.cancellation_risk_model(spark, data_dir))
    orders = run_sql(
        """SELECT cod_pedido, min(dt_venda) AS dt_venda, min(des_canal_venda_final) AS canal,
                  max(if(status_oms = '4. Cancelado', 1, 0)) AS cancelado
           FROM tb_vendas WHERE dt_venda IS NOT NULL AND cod_pedido IS NOT NULL GROUP BY 1 ORDER BY 1""",
        data_dir,
    ).to_pandas()
    training = orders[orders["dt_venda"] < split_date]
    holdout = orders[orders["dt_venda"] >= split_date]
    assert scored[orders.columns].to_numpy().tolist() == holdout.to_numpy().tolist()
    base_rate = training["cancelado"].mean()
    channel_rates = (
        scored["canal"]
        .map(training.groupby("canal")["cancelado"].mean())
        .fillna(base_rate)
    )
    labels = scored["cancelado"]
    probabilities = scored["probabilidade"]
    assert compute_roc_auc(labels, probabilities) > compute_roc_auc(
        labels, channel_rates
    )
    assert ((probabilities - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()

    in_training = col("cod_pedido").isin(training["cod_pedido"].tolist())
    outcome_columns = (
        "status_oms",
        "flg_aprovada",
        "flg_faturada",
        "flg_valido",
        "vlr_receita_faturada",
    )
    masked_df = load_cleaned_sales(spark, data_dir).withColumns(
        {c: when(in_training, col(c)) for c in outcome_columns}
    )
    assert np.allclose(
        table(predict_cancellation_risk(masked_df, split_date))["probabilidade"],
        probabilities,
        rtol=0,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 1.5), ("sf0.01", 1.5), ("sf0.1", 1.0)]
)
def test_forecast_error_is_within_tolerance_of_prior_year_mean_baseline(
    spark, scale, allowed
):
    forecast = table(queries.revenue_forecast(spark, get_sample_dir(scale))).astype(
        {"realizado": float}
    )
    assert (
        len(forecast) == 31 * forecast["marca"].nunique()
        and (forecast["previsao"] >= 0).all()
    )
    errors = {
        name: (forecast[name] - forecast["realizado"]).abs().sum()
        for name in ("previsao", "referencia")
    }
    assert errors["previsao"] <= allowed * errors["referencia"]

    december = Period.month(date(2023, 12, 1))
    history_df = load_cleaned_sales(spark, get_sample_dir(scale)).where(
        col("dt_venda") < december.first
    )
    assert np.allclose(
        table(forecast_by_brand(history_df, december))["previsao"],
        forecast["previsao"],
        rtol=1e-9,
    )


def test_new_brand_forecast_uses_mean_of_available_history(spark):
    rows = [item(dt_venda=f"2023-11-{day}", vlr_venda_pago=73) for day in range(21, 31)]
    rows += [item(dt_venda="2023-12-01"), item(marca_ind="NOVA")]
    forecast = forecast_by_brand(
        make_trusted_df(spark, rows), Period.day(date(2023, 12, 1))
    )
    assert collect_sorted_rows(forecast) == [("MARCA-1", date(2023, 12, 1), 10, 2, 73)]


def test_four_year_old_sale_affects_forecast(spark):
    baseline_rows = [
        item(dt_venda=day.date(), vlr_venda_pago=100)
        for day in pd.date_range("2019-11-01", "2023-11-30")
    ]
    spike = item(dt_venda="2019-12-01", vlr_venda_pago=10_000)
    period = Period.day(date(2023, 12, 1))
    baseline, with_spike = (
        forecast_by_brand(make_trusted_df(spark, rows), period).first()
        for rows in (baseline_rows, [*baseline_rows, spike])
    )
    assert baseline.previsao == 100 < with_spike.previsao


def get_purchases_by_customer(sales) -> dict[str, set[str]]:
    purchases = defaultdict(set)
    for customer, sku in collect_sorted_rows(
        filter_valid_sales(sales, "cpf_hash", "cod_material").select(
            "cpf_hash", "cod_material"
        )
    ):
        purchases[customer].add(sku)
    return purchases


def validate_recommendations(
    recommendations, purchases: dict[str, set[str]]
) -> dict[str, set[str]]:
    catalogue = set().union(*purchases.values())
    rankings = defaultdict(list)
    for customer, *recommendation in collect_sorted_rows(recommendations):
        rankings[customer].append(recommendation)
    assert rankings.keys() <= purchases.keys()
    recommended = {
        customer: {sku for _, sku, _ in rankings[customer]} for customer in purchases
    }
    for customer, purchased_skus in purchases.items():
        scores = [score for _, _, score in rankings[customer]]
        assert [rank for rank, _, _ in rankings[customer]] == list(
            range(1, len(recommended[customer]) + 1)
        )
        assert len(recommended[customer]) == min(
            5, len(catalogue) - len(purchased_skus)
        )
        assert (
            recommended[customer] <= catalogue
            and not recommended[customer] & purchased_skus
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return recommended


def test_recommendation_hit_rate_beats_popularity_baseline(spark):
    sales = load_cleaned_sales(spark, get_sample_dir("sf0.1"))
    in_training = col("dt_venda") <= date(2023, 9, 30)
    purchases = get_purchases_by_customer(sales.where(in_training))
    holdout = get_purchases_by_customer(sales.where(~in_training))
    recommended = validate_recommendations(
        queries.sku_recommendations(spark, get_sample_dir("sf0.1")), purchases
    )
    buyer_counts = Counter(sku for skus in purchases.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline = {
        customer: set(
            islice((sku for sku in best_sellers if sku not in purchases[customer]), 5)
        )
        for customer in purchases
    }
    hits, baseline_hits = (
        sum(bool(predictions[customer] & holdout[customer]) for customer in purchases)
        for predictions in (recommended, baseline)
    )
    assert hits > baseline_hits


def test_recommendations_match_exact_top_k_using_all_items_of_large_order(spark):
    def get_attributes(n: int) -> dict:
        return {
            "cod_material_pai": f"PAI-{n // 4}",
            "marca_ind": f"MARCA-{n // 24}",
            "categoria_final_nivel1": None,
        }

    purchases = {
        "bulk": set(range(0, 96, 2)),
        **{f"c{n}": {n, n * n % 96, n // 9} for n in range(96)},
    }
    rows = [
        item(cpf_hash=customer, cod_material=f"{n:02}", **get_attributes(n))
        for customer, skus in purchases.items()
        for n in skus
    ]
    buyer_counts, expected = Counter(n for skus in purchases.values() for n in skus), []
    for customer, skus in purchases.items():
        scores = Counter()
        for purchased_sku in skus:
            for level, weight in zip(LEVELS, LEVEL_WEIGHTS, strict=True):
                group = [
                    n
                    for n in buyer_counts
                    if all(
                        get_attributes(n)[name] == get_attributes(purchased_sku)[name]
                        for name in level
                    )
                ]
                group_total = sum(buyer_counts[n] for n in group)
                scores.update(
                    {
                        n: weight * buyer_counts[n] / group_total / len(skus)
                        for n in group
                        if n not in skus
                    }
                )
        expected += [
            (customer, rank, score)
            for rank, (_, score) in enumerate(scores.most_common(5), start=1)
        ]
    actual = collect_sorted_rows(
        recommend(make_trusted_df(spark, rows), 5), "cpf_hash", "posicao", "nota"
    )
    assert actual == [
        (customer, rank, pytest.approx(score))
        for customer, rank, score in sorted(expected)
    ]


def test_recommends_remaining_skus_when_customer_bought_most_of_catalogue(
    spark, awkward_dir, either_scale
):
    sales = load_cleaned_sales(spark, awkward_dir)
    recommended = validate_recommendations(
        recommend(sales, 5), get_purchases_by_customer(sales)
    )
    assert (
        min(map(len, recommended.values())) < 5 == max(map(len, recommended.values()))
    )


@pytest.mark.parametrize(
    ("query", "estimate", "highest"),
    [
        (queries.inactivity_risk_model, "probabilidade", 1),
        (queries.cancellation_risk_model, "probabilidade", 1),
        (queries.revenue_forecast, "previsao", 1e9),
        (queries.customer_clusters, "segmento", 4),
        (queries.sku_recommendations, "nota", 1e9),
    ],
)
def test_models_handle_edge_case_and_empty_sales(
    spark, awkward_dir, empty_dir, query, estimate, highest
):
    estimates = table(query(spark, awkward_dir))[estimate]
    assert len(estimates) > 0 and estimates.between(0, highest).all()
    assert collect_sorted_rows(query(spark, empty_dir)) == []
