"""Entry points that run the customer analyses against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balcao.customers import acquisition, identity, locations, recency, rfm
from balcao.defaults import CALENDAR_START, LOAD_DATE
from balcao.functions.periods import Period, add_months
from balcao.model.queries import load_cleaned_sales
from balcao.sources import raw


def recency_migration(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Summarise customer migration between recency segments over the last three months."""
    return recency.compute_segment_migration(
        load_cleaned_sales(spark, data_dir), add_months(run_date, -3), run_date
    )


def rolling_active_customers(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Count new, active, at-risk and inactive customers for each day since the calendar start."""
    return recency.compute_daily_customer_base(
        load_cleaned_sales(spark, data_dir), Period(CALENDAR_START, run_date)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return rfm.with_rfm_scores(
        rfm.compute_rfm_measures(load_cleaned_sales(spark, data_dir), run_date)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since acquisition."""
    return acquisition.build_cohorts(load_cleaned_sales(spark, data_dir))


def coupon_acquisition(
    spark: SparkSession, data_dir: str, repeat_days: int = 90
) -> DataFrame:
    """Count the new customers acquired through each coupon and how many of them buy again."""
    return acquisition.summarize_coupon_acquisition(
        load_cleaned_sales(spark, data_dir), repeat_days
    )


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's address history from their orders, with validity dates."""
    return locations.build_address_history(load_cleaned_sales(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer hashes into identities using shared taxpayer numbers and orders."""
    return identity.resolve_identities(raw.SALES.load(spark, data_dir))
