"""Silver tables and gold reports as named jobs.

Each job writes its table through the process-wide ``Lakehouse`` for the
input folder: the first job builds and stores the silver layer, and every
later job reads the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.plans.lake import Lakehouse


def _silver(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Lakehouse.shared(spark, source_dir).silver_table(name)


def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Lakehouse.shared(spark, source_dir).report(name)


def silver_staging_mobile_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the staging table: every field cleaned, one latest record per customer."""
    return _silver(spark, source_dir, "silver_staging_mobile_customers")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the location dimension."""
    return _silver(spark, source_dir, "silver_locations")


def silver_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the device dimension."""
    return _silver(spark, source_dir, "silver_devices")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer fact with surrogate keys."""
    return _silver(spark, source_dir, "silver_customers")


def silver_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the service dimension."""
    return _silver(spark, source_dir, "silver_services")


def silver_service_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the numbered service combinations with their members."""
    return _silver(spark, source_dir, "silver_service_groups")


def silver_map_customer_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer-to-service-group bridge."""
    return _silver(spark, source_dir, "silver_map_customer_services")


def silver_payment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one row per usable payment entry."""
    return _silver(spark, source_dir, "silver_payment_history")


def arpu_by_plan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average monthly bill per plan type."""
    return _gold(spark, source_dir, "arpu_by_plan_type")


def revenue_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total monthly billing per city and country."""
    return _gold(spark, source_dir, "revenue_by_location")


def highest_revenue_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, total and average bill per age band."""
    return _gold(spark, source_dir, "highest_revenue_segment")


def customer_distribution_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per city and country."""
    return _gold(spark, source_dir, "customer_distribution_by_location")


def age_distribution_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per exact age and plan."""
    return _gold(spark, source_dir, "age_distribution_by_plan")


def age_distribution_by_country_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per exact age, country and carrier."""
    return _gold(spark, source_dir, "age_distribution_by_country_operator")


def distribution_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per carrier."""
    return _gold(spark, source_dir, "distribution_by_operator")


def credit_score_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per credit band."""
    return _gold(spark, source_dir, "credit_score_segmentation")


def popular_device_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per device brand."""
    return _gold(spark, source_dir, "popular_device_brands")


def device_brand_preference_by_country_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per device brand, country and carrier."""
    return _gold(spark, source_dir, "device_brand_preference_by_country_operator")


def device_brand_preference_by_plan_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per device brand and plan."""
    return _gold(spark, source_dir, "device_brand_preference_by_plan_type")


def popular_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per service."""
    return _gold(spark, source_dir, "popular_services")


def popular_service_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per service combination."""
    return _gold(spark, source_dir, "popular_service_combinations")


def payment_issues_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with a payment that did not succeed."""
    return _gold(spark, source_dir, "payment_issues_percentage")


def customers_with_pending_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with at least one pending payment."""
    return _gold(spark, source_dir, "customers_with_pending_payments")


def credit_score_payments_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean payment failure rate per credit band."""
    return _gold(spark, source_dir, "credit_score_payments_correlation")


def new_customers_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers per registration month."""
    return _gold(spark, source_dir, "new_customers_over_time")


def customer_acquisition_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers per registration month and carrier."""
    return _gold(spark, source_dir, "customer_acquisition_by_operator")


def customer_status_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of customers per status."""
    return _gold(spark, source_dir, "customer_status_distribution")


def highest_revenue_service_combination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, total and mean bill per service combination."""
    return _gold(spark, source_dir, "highest_revenue_service_combination")


def mean_median_revenue_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and exact median bill per plan and carrier."""
    return _gold(spark, source_dir, "mean_median_revenue_comparison")
