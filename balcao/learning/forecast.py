"""Month-ahead forecast of daily revenue per brand."""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

from balcao.functions.numeric import as_total, safe_divide, total
from balcao.functions.periods import Period
from balcao.model.rules import filter_valid_sales
from balcao.session import materialize

LEVEL_DAYS = 365
# Half-life of the exponentially decaying sample weights, so old sales contribute without dominating the fit.
HALF_LIFE_DAYS = 365
# Ridge penalty, equivalent to this many observed days with zero effect. It keeps the forecast near the baseline
# level when history is short, and gives a zero coefficient to months missing from the history.
PRIOR_DAYS = 7

# Offsets of the calendar effects in the coefficient vector, followed by its length.
_BASE = 0
_TREND = 1
_WEEKDAYS = 2
_MONTHS = 9
_COEFFICIENTS = 21


def forecast_by_brand(trusted: DataFrame, period: Period) -> DataFrame:
    """Return daily actual, naive baseline and forecast revenue over ``period`` for each brand with earlier sales.

    ``referencia`` is the mean daily revenue of the preceding year. ``previsao`` is the brand's level times a
    calendar factor for trend, weekday and month. The factor is pooled across brands so that small brands
    benefit from the data of large ones. It is fitted on a square-root scale to target the typical day and
    prevent a few outlier orders from dominating a month's factor.
    """
    training_end = period.first - timedelta(days=1)
    last_year = Period(period.first - timedelta(days=LEVEL_DAYS), training_end)
    daily_revenue = materialize(
        filter_valid_sales(trusted, "marca_ind")
        .where(col("dt_venda") <= period.last)
        .groupBy(col("marca_ind").alias("marca"), "dt_venda")
        .agg(total("vlr_venda_pago").alias("realizado"))
    )
    is_training = col("dt_venda") <= training_end
    year_total = total("realizado", last_year.holds("dt_venda"))
    first_sale = F.min("dt_venda")
    days_on_sale = least(datediff(lit(period.first), first_sale), lit(LEVEL_DAYS))
    brands = (
        daily_revenue.where(is_training)
        .groupBy("marca")
        .agg(
            first_sale.alias("inicio"),
            safe_divide(year_total, lit(LEVEL_DAYS)).alias("referencia"),
            greatest(safe_divide(year_total, days_on_sale), lit(0.0)).alias("nivel"),
        )
    )
    date_spine = brands.withColumn(
        "dt_venda", explode(sequence("inicio", lit(period.last)))
    )
    series = date_spine.join(daily_revenue, ["marca", "dt_venda"], "left").withColumn(
        "realizado", as_total("realizado")
    )
    factor = _fit_calendar_factor(
        series.where(is_training & (col("nivel") > 0)), period
    )
    forecast = F.round(col("nivel") * factor, 2)
    return series.where(~is_training).select(
        "marca", "dt_venda", "realizado", "referencia", forecast.alias("previsao")
    )


def _fit_calendar_factor(history: DataFrame, period: Period) -> Column:
    """Fit a ridge regression on all days of ``history`` and return the factor as an expression of ``dt_venda``.

    The features depend only on the date, so Spark aggregates the history into sufficient statistics per
    weekday and month (at most 84 rows), from which the driver builds the normal equations.
    """
    days_ahead = datediff("dt_venda", lit(period.first))
    trend = days_ahead / LEVEL_DAYS
    weight = F.pow(2.0, days_ahead / HALF_LIFE_DAYS)
    weekday = dayofweek("dt_venda") + (_WEEKDAYS - 1)
    month = F.month("dt_venda") + (_MONTHS - 1)
    sqrt_ratio = sqrt(greatest(safe_divide("realizado", "nivel"), lit(0.0)))
    daily_deviations = history.groupBy("dt_venda").agg(
        (F.sum(sqrt_ratio * col("nivel")) / F.sum("nivel") - 1).alias("desvio")
    )
    terms = (1, trend, trend * trend, col("desvio"), trend * col("desvio"))
    sufficient_stats = daily_deviations.groupBy(weekday, month).agg(
        *(F.sum(weight * term) for term in terms)
    )

    normal_matrix = PRIOR_DAYS * np.eye(_COEFFICIENTS)
    rhs = np.zeros(_COEFFICIENTS)
    for weekday_idx, month_idx, sum_w, sum_wx, sum_wxx, sum_wy, sum_wxy in sorted(
        sufficient_stats.collect()
    ):
        indicator_indices = [_BASE, weekday_idx, month_idx]
        normal_matrix[np.ix_(indicator_indices, indicator_indices)] += sum_w
        normal_matrix[indicator_indices, _TREND] += sum_wx
        normal_matrix[_TREND, indicator_indices] += sum_wx
        normal_matrix[_TREND, _TREND] += sum_wxx
        rhs[indicator_indices] += sum_wy
        rhs[_TREND] += sum_wxy
    coefficients = lit(np.linalg.solve(normal_matrix, rhs).tolist())
    fitted = (
        1
        + coefficients[_BASE]
        + coefficients[_TREND] * trend
        + coefficients[weekday]
        + coefficients[month]
    )
    return greatest(fitted, lit(0.0)) ** 2
