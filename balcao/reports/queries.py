"""Entry points that run the business reports on a data directory.

Each query derives only the data it needs. With a loaded warehouse, pass the stored marts to the reports instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.defaults import CALENDAR_START, LOAD_DATE
from balcao.functions.periods import Period, get_flag_periods
from balcao.marts.coupon import coupon_mart
from balcao.marts.daily import daily_mart
from balcao.marts.monthly import with_changes_and_share
from balcao.marts.queries import mart_vendas_cliente
from balcao.model.fact import with_order_marker
from balcao.model.metrics import compute_metrics_by_label
from balcao.model.queries import load_cleaned_sales, build_sales_star
from balcao.reports import channels, comparisons, orders, rankings
from balcao.sources.tables import ITEM_KEY


def yesterday_vs_last_year(
    spark: SparkSession,
    data_dir: str,
    channel_group: str = "Site",
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Compare yesterday's revenue and orders for a channel group with the same day last year."""
    periods = get_flag_periods(run_date)
    date_filter = periods["flg_ontem"].holds("dt_venda") | periods[
        "flg_ly_ontem"
    ].holds("dt_venda")
    daily = daily_mart(
        build_sales_star(spark, data_dir, run_date).where(date_filter),
        ["faturamento", "pedidos"],
    )
    return comparisons.compare_yesterday_to_last_year(daily, channel_group)


def period_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return KPIs for the nine flagged periods per channel group."""
    return comparisons.build_scorecard(build_sales_star(spark, data_dir, run_date))


def revenue_trend(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return monthly revenue since the calendar start date, with month-over-month and cumulative change."""
    return comparisons.compute_monthly_trend(
        load_cleaned_sales(spark, data_dir), Period(CALENDAR_START, run_date)
    )


def calendar_aligned_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's change from the previous calendar month and from the same month a year earlier."""
    return comparisons.compute_sku_calendar_changes(load_cleaned_sales(spark, data_dir))


def year_to_date_vs_last_year(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Compare month-to-date and year-to-date revenue per brand with the same point last year."""
    return comparisons.compute_year_to_date(
        load_cleaned_sales(spark, data_dir), run_date
    )


def cycle_vs_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's commercial cycles with the same cycles a year earlier."""
    return comparisons.compare_cycles_to_last_year(load_cleaned_sales(spark, data_dir))


def best_ticket_category(
    spark: SparkSession,
    data_dir: str,
    region: str = "NORDESTE",
    month: int = 12,
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Rank categories by average order value for the given region and month."""
    return rankings.rank_categories_by_ticket(
        build_sales_star(spark, data_dir, run_date), region, month
    )


def brand_share_this_month(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return each brand's share of the current month's revenue."""
    grain = ["ano_mes", "flg_mes_atual", "marca"]
    monthly = compute_metrics_by_label(
        build_sales_star(spark, data_dir, run_date), grain, ["faturamento"]
    )
    return rankings.rank_current_month_brands(with_changes_and_share(monthly))


def top_customers_by_favourite(
    spark: SparkSession,
    data_dir: str,
    category: str = "CAT-1",
    limit: int = 10,
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Return the highest-spending customers with the given favourite category."""
    return rankings.get_top_customers(
        mart_vendas_cliente(spark, data_dir, run_date), category, limit
    )


def top_spenders_last_month(
    spark: SparkSession, data_dir: str, limit: int = 10, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return last month's highest-spending customers in each category."""
    return rankings.get_top_spenders(
        load_cleaned_sales(spark, data_dir),
        get_flag_periods(run_date)["flg_ultimo_mes"],
        limit,
    )


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net revenue per channel label."""
    grain = ["canal_semantico", "canal_agrupado"]
    metrics = ["receita_bruta", "faturamento", "itens_vendidos"]
    return channels.compute_revenue_by_channel(
        compute_metrics_by_label(build_sales_star(spark, data_dir), grain, metrics)
    )


def ai_search_vs_organic(
    spark: SparkSession,
    data_dir: str,
    traffic: str = "Google Orgânico",
    run_date: date = LOAD_DATE,
) -> DataFrame:
    """Compare the contributions of AI search and organic search to monthly revenue."""
    monthly = compute_metrics_by_label(
        build_sales_star(spark, data_dir, run_date),
        ["ano_mes", "canal_semantico"],
        ["faturamento"],
    )
    return channels.compare_ai_search_revenue(monthly, traffic)


def coupon_channel_revenue(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return the revenue and discount attributed to each coupon on each channel."""
    return channels.compute_revenue_by_coupon_and_channel(
        coupon_mart(build_sales_star(spark, data_dir, run_date))
    )


def brand_awareness_revenue(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return daily revenue attributed to branding campaigns, with and without coupons."""
    return channels.compute_branding_revenue(
        load_cleaned_sales(spark, data_dir), run_date
    )


def orders_via_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare marker-based and distinct order counts, per SKU and overall."""
    return orders.compare_order_counts(
        with_order_marker(load_cleaned_sales(spark, data_dir).select(*ITEM_KEY))
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of revenue, orders and customers by month, channel, brand and region."""
    return orders.compute_subtotals(load_cleaned_sales(spark, data_dir))


def fulfilment_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full and partial cancellations per month and delivery mode."""
    return orders.compute_cancellations_by_delivery_mode(
        load_cleaned_sales(spark, data_dir)
    )
