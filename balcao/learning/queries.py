"""Entry points that train the models on a data directory, holding out the latest sales to evaluate predictions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from balcao.customers.rfm import compute_rfm_measures
from balcao.defaults import LOAD_DATE
from balcao.functions.periods import Period, add_months
from balcao.learning.cancellation import predict_cancellation_risk
from balcao.learning.forecast import forecast_by_brand
from balcao.learning.inactivity import predict_inactivity_risk
from balcao.learning.recommendations import recommend
from balcao.learning.segments import with_segments
from balcao.model.queries import load_cleaned_sales
from balcao.model.rules import AT_RISK_DAYS


def customer_clusters(
    spark: SparkSession, data_dir: str, segments: int = 5, run_date: date = LOAD_DATE
) -> DataFrame:
    """Cluster customers into segments by recency, frequency and monetary value."""
    return with_segments(
        compute_rfm_measures(load_cleaned_sales(spark, data_dir), run_date), segments
    )


def inactivity_risk_model(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return each customer's predicted probability of no purchase in the last 90 days, with the actual outcome."""
    return predict_inactivity_risk(
        load_cleaned_sales(spark, data_dir), run_date - timedelta(days=AT_RISK_DAYS)
    )


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Return the cancellation probability of each order in the last six months, with the actual outcome."""
    return predict_cancellation_risk(
        load_cleaned_sales(spark, data_dir), add_months(run_date, -5).replace(day=1)
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Forecast the current month's daily revenue per brand from earlier sales, alongside the actuals."""
    return forecast_by_brand(
        load_cleaned_sales(spark, data_dir), Period.month(run_date)
    )


def sku_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5, run_date: date = LOAD_DATE
) -> DataFrame:
    """Recommend unpurchased SKUs to each customer, using sales up to three months before the run date."""
    history = load_cleaned_sales(spark, data_dir).where(
        col("dt_venda") <= add_months(run_date, -3)
    )
    return recommend(history, count)
