"""Period-over-period sales comparisons by day, month, cycle and year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    datediff,
    explode,
    greatest,
    lit,
    when,
    year,
)

from balcao.functions.dates import month_index, month_start, year_month
from balcao.functions.numeric import as_total, percent_change, ratio, tally, total
from balcao.functions.periods import PERIOD_FLAGS, Period, add_months
from balcao.functions.text import matches_fully
from balcao.model.channels import CHANNEL_GROUPS
from balcao.model.metrics import (
    RATIOS,
    pre_aggregate,
    get_distinct_count_columns,
    compute_sales_metrics,
)
from balcao.model.rules import filter_valid_sales
from balcao.model.star import StarSchema
from balcao.operators.frames import create_values_df, union_by_name
from balcao.operators.series import (
    cumulative_sum,
    build_date_spine,
    fill_missing_days,
    lag_by_periods,
    lag_by_rows,
)
from balcao.sources.tables import CALENDAR

# A cycle code is a year followed by a two-digit number, so subtracting 100 gives the prior year's cycle.
CYCLE_CODE_PATTERN = "[0-9]{6}"
CYCLE_CODES_PER_YEAR = 100


def compare_yesterday_to_last_year(
    daily_mart: DataFrame, channel_group: str
) -> DataFrame:
    """Compare yesterday's revenue and orders year over year for a channel group, overall and by brand and category."""
    is_yesterday = col("flg_ontem") == 1
    is_yesterday_ly = col("flg_ly_ontem") == 1
    sales = daily_mart.where(
        (col("canal_agrupado") == channel_group) & (is_yesterday | is_yesterday_ly)
    )
    unpivoted = sales.selectExpr(
        "*",
        "stack(3, 'total', NULL, 'marca', marca, 'categoria', categoria) AS (nivel, valor)",
    )
    total_placeholder = create_values_df(daily_mart.sparkSession, "nivel", ["total"])
    totals = (
        union_by_name([unpivoted, total_placeholder])
        .groupBy("nivel", "valor")
        .agg(
            total("faturamento", is_yesterday).alias("faturamento_ontem"),
            total("faturamento", is_yesterday_ly).alias("faturamento_ly"),
            tally("pedidos", is_yesterday).alias("pedidos_ontem"),
            tally("pedidos", is_yesterday_ly).alias("pedidos_ly"),
        )
    )
    return totals.withColumns(
        {
            f"variacao_{name}_pct": percent_change(f"{name}_ontem", f"{name}_ly")
            for name in ("faturamento", "pedidos")
        }
    )


def build_scorecard(star: StarSchema) -> DataFrame:
    """Compute KPIs for each flagged period and channel group, with exact order and customer counts."""
    group_keys = ["periodo", "canal_agrupado"]
    count_metrics = [
        "pedidos",
        "clientes_distintos",
        "pedidos_validos",
        "pedidos_cancelados",
    ]
    matching_periods = array_compact(
        array(*(when(col(name) == 1, name) for name in PERIOD_FLAGS))
    )
    flagged_dates = star.dimension(CALENDAR).where(greatest(*PERIOD_FLAGS) == 1)
    date_range = Period(
        *flagged_dates.agg(F.min("dt_venda"), F.max("dt_venda")).first()
    )
    items = star.where(date_range.holds("dt_venda")).items(
        "canal_agrupado", *PERIOD_FLAGS
    )
    orders = pre_aggregate(
        items,
        ["canal_agrupado", *PERIOD_FLAGS, *get_distinct_count_columns(count_metrics)],
    )
    metrics = compute_sales_metrics(
        orders.withColumn("periodo", explode(matching_periods)),
        group_keys,
        ["faturamento", *count_metrics],
    )
    all_periods = create_values_df(star.fact.sparkSession, "periodo", PERIOD_FLAGS)
    period_channel_grid = all_periods.withColumn(
        "canal_agrupado", explode(lit(list(CHANNEL_GROUPS)))
    )
    zero_filled = (
        period_channel_grid.join(metrics, group_keys, "left")
        .fillna(0, count_metrics)
        .withColumn("faturamento", as_total("faturamento"))
    )
    return zero_filled.withColumn(
        "ticket_medio", RATIOS["ticket_medio"].column()
    ).withColumnRenamed("clientes_distintos", "clientes")


def compute_monthly_trend(trusted: DataFrame, period: Period) -> DataFrame:
    """Return revenue for every month in the period, its running total and change vs. the previous and first months."""
    sales = (
        filter_valid_sales(trusted)
        .where(period.holds("dt_venda"))
        .select("dt_venda", "vlr_venda_pago")
    )
    monthly_revenue = (
        union_by_name(
            [sales, build_date_spine(trusted.sparkSession, period, "dt_venda")]
        )
        .groupBy(month_start("dt_venda").alias("mes"))
        .agg(total("vlr_venda_pago").alias("faturamento"))
    )
    first_month_revenue = when(
        col("mes") == period.first.replace(day=1), col("faturamento")
    )
    with_baselines = monthly_revenue.withColumns(
        {
            "acumulado": cumulative_sum("faturamento", [], "mes"),
            "anterior": lag_by_rows("faturamento", [], ["mes"], 1),
            "primeiro": cumulative_sum(first_month_revenue, [], "mes"),
        }
    )
    return with_baselines.select(
        year_month("mes").alias("ano_mes"),
        "faturamento",
        as_total("acumulado").alias("faturamento_acumulado"),
        percent_change("faturamento", "anterior").alias("variacao_mom_pct"),
        percent_change("faturamento", "primeiro").alias("variacao_acumulada_pct"),
    )


def compute_sku_calendar_changes(trusted: DataFrame) -> DataFrame:
    """Compute each SKU's MoM and YoY revenue change, lagging by calendar month to handle gaps in the series."""
    monthly_revenue = (
        filter_valid_sales(trusted, "cod_material")
        .groupBy("cod_material", month_start("dt_venda").alias("mes"))
        .agg(total("vlr_venda_pago").alias("faturamento"))
        .withColumn("indice", month_index("mes"))
    )
    with_baselines = monthly_revenue.select(
        "cod_material",
        year_month("mes").alias("ano_mes"),
        "faturamento",
        lag_by_periods("faturamento", ["cod_material"], "indice", 1).alias(
            "faturamento_mes_anterior"
        ),
        lag_by_periods("faturamento", ["cod_material"], "indice", 12).alias(
            "faturamento_ano_anterior"
        ),
    )
    return with_baselines.withColumns(
        {
            "variacao_mom_pct": percent_change(
                "faturamento", "faturamento_mes_anterior"
            ),
            "variacao_yoy_pct": percent_change(
                "faturamento", "faturamento_ano_anterior"
            ),
        }
    )


def compute_year_to_date(trusted: DataFrame, run_date: date) -> DataFrame:
    """Return each brand's MTD and YTD revenue for each day of the year through ``run_date``, with prior-year values."""
    current_year = Period.year(run_date)
    two_year_period = Period(add_months(current_year.first, -12), current_year.last)
    daily_revenue = (
        filter_valid_sales(trusted)
        .where(two_year_period.holds("dt_venda"))
        .groupBy(col("marca_ind").alias("marca"), "dt_venda")
        .agg(total("vlr_venda_pago").alias("faturamento"))
    )
    period_keys = {
        "acumulado_mes": month_start("dt_venda"),
        "acumulado_ano": year("dt_venda"),
    }
    running_totals = fill_missing_days(
        daily_revenue, ["marca"], "dt_venda", "faturamento", two_year_period
    ).withColumns(
        {
            name: as_total(cumulative_sum("faturamento", ["marca", key], "dt_venda"))
            for name, key in period_keys.items()
        }
    )
    # Missing days are filled, so a one-year lag is 365 rows, or 366 across a leap day.
    spans_leap_day = datediff("dt_venda", F.add_months("dt_venda", -12)) == 366
    prior_year_columns = {
        f"{name}_ly": when(
            spans_leap_day, lag_by_rows(name, ["marca"], ["dt_venda"], 366)
        ).otherwise(lag_by_rows(name, ["marca"], ["dt_venda"], 365))
        for name in period_keys
    }
    year_to_date = running_totals.withColumns(prior_year_columns).where(
        Period(current_year.first, run_date).holds("dt_venda")
    )
    return year_to_date.withColumn(
        "variacao_ano_pct", percent_change("acumulado_ano", "acumulado_ano_ly")
    )


def compare_cycles_to_last_year(trusted: DataFrame) -> DataFrame:
    """Compare each brand's sales per commercial cycle with the same cycle of the prior year."""
    cycle_sales = (
        filter_valid_sales(trusted)
        .where(matches_fully("cod_ciclo", CYCLE_CODE_PATTERN))
        .groupBy("cod_ciclo", col("marca_ind").alias("marca"))
        .agg(
            total("vlr_venda_pago").alias("faturamento"),
            count_distinct("cod_pedido").alias("pedidos"),
            count_distinct("dt_venda").alias("dias"),
        )
        .withColumn("indice", col("cod_ciclo").cast("int"))
    )
    prior_year_columns = {
        f"{name}_ly": lag_by_periods(name, ["marca"], "indice", CYCLE_CODES_PER_YEAR)
        for name in ("faturamento", "pedidos")
    }
    with_baselines = cycle_sales.withColumns(
        {"faturamento_por_dia": ratio("faturamento", "dias"), **prior_year_columns}
    )
    return with_baselines.drop("indice").withColumn(
        "variacao_pct", percent_change("faturamento", "faturamento_ly")
    )
