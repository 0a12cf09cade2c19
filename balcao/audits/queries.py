"""Entry points that run the audits and profiles against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from balcao.audits import keys, privacy, profiles, reconciliation, values
from balcao.defaults import LOAD_DATE, LOOKBACK_DAYS, REFRESH_DATE
from balcao.marts.daily import daily_mart
from balcao.marts.monthly import build_monthly_mart
from balcao.model.dimensions import get_calendar_period
from balcao.model.queries import load_cleaned_sales, build_sales_star
from balcao.model.trusted import clean_sales
from balcao.plans.merges import compute_merged_trusted
from balcao.plans.queries import build_loaded_warehouse, build_refreshed_warehouse
from balcao.plans.run import RunContext
from balcao.sources import raw
from balcao.sources.tables import DIMENSIONS, FACT, MARTS, TRUSTED


def audit_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values in the trusted table that the data dictionary does not allow."""
    return values.find_unknown_source_values(load_cleaned_sales(spark, data_dir))


def audit_dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored dimension and mart labels that the data dictionary does not allow, after a full load."""
    return values.find_unknown_labels(
        build_loaded_warehouse(spark, data_dir).read_all(DIMENSIONS + MARTS)
    )


def audit_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order items that violate the grain of one row per order and SKU."""
    return keys.find_item_grain_violations(load_cleaned_sales(spark, data_dir))


def audit_star_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and duplicate keys in the stored dimension and fact tables after a full load."""
    star_tables = [*DIMENSIONS, FACT]
    return keys.summarize_grain(
        build_loaded_warehouse(spark, data_dir, [TRUSTED, *star_tables]).read_all(
            star_tables
        )
    )


def audit_mart_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored mart for uniqueness on its key and its declared grain after a load and a refresh."""
    return keys.check_mart_grains(
        build_refreshed_warehouse(spark, data_dir).read_all(MARTS)
    )


def refresh_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fact table and daily mart with a rebuild from the trusted table after a load and a refresh."""
    return reconciliation.differences_from_rebuild(
        build_refreshed_warehouse(spark, data_dir), RunContext(REFRESH_DATE)
    )


def audit_foreign_keys(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Count fact rows with no matching dimension row, by dimension and month."""
    return keys.find_orphan_fact_rows(build_sales_star(spark, data_dir, run_date))


def audit_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hashed keys that map to multiple products, channels or locations."""
    return keys.find_ambiguous_keys(load_cleaned_sales(spark, data_dir))


def audit_order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose items differ in date, customer, channel or address."""
    return keys.find_inconsistent_orders(raw.SALES.load(spark, data_dir))


def audit_distinct_overcount(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Measure how much the monthly mart overcounts distinct orders and customers."""
    star = build_sales_star(spark, data_dir, run_date)
    return reconciliation.compare_summed_and_distinct_counts(
        build_monthly_mart(daily_mart(star)), star
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue across the trusted table, fact table and four marts after a load and a refresh."""
    return reconciliation.reconcile_revenue_by_layer(
        build_refreshed_warehouse(spark, data_dir), get_calendar_period(REFRESH_DATE)
    )


def refresh_drift(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2023, 12, 1),
    run_date: date = REFRESH_DATE,
) -> DataFrame:
    """Report order items sold on or after ``since`` that differ between the source and the merged trusted table."""
    recent_sales = raw.RECENT_SALES.load(spark, data_dir)
    merged = compute_merged_trusted(
        load_cleaned_sales(spark, data_dir), recent_sales, RunContext(run_date)
    )
    in_date_range = col("dt_venda") >= since
    return reconciliation.find_drifted_items(
        clean_sales(recent_sales).where(in_date_range), merged.where(in_date_range)
    )


def late_change_profile(
    spark: SparkSession, data_dir: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Profile the delay from sale to change arrival, to check that the lookback window is long enough."""
    return reconciliation.profile_change_delays(
        raw.FEED.load(spark, data_dir), lookback_days
    )


def audit_forbidden_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored tables contain the CPF or the discarded amount column after a full load."""
    return privacy.check_forbidden_columns(
        build_loaded_warehouse(spark, data_dir), raw.SALES.path(data_dir)
    )


def audit_cpf_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose CPF leaks into free text or does not match its hash."""
    return privacy.find_cpf_exposure(raw.SALES.load(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, and blank or padded strings in every raw column."""
    return profiles.column_profile(raw.SALES.load(spark, data_dir))


def profile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four raw amount columns by month."""
    return profiles.amount_profile(raw.SALES.load(spark, data_dir))


def profile_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw strings and nulls that cleaning changes."""
    return profiles.profile_cleaning_changes(raw.SALES.load(spark, data_dir))
