"""Further analyses over the stored silver tables, as named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators.sketches import approx_quantiles
from cellflow.plans import insights
from cellflow.plans.lake import Lakehouse
from cellflow.sources.tables import read_feed, read_sessions


def _s(spark: SparkSession, source_dir: str):
    return Lakehouse.shared(spark, source_dir).silver()


def customer_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer payment counts by outcome, total amount and date range."""
    return insights.customer_payment_summary(_s(spark, source_dir))


def monthly_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and amount per month and outcome."""
    return insights.monthly_payment_totals(_s(spark, source_dir)).orderBy("month", "outcome")


def revenue_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holders and total bill per individual service."""
    return insights.revenue_by_service(_s(spark, source_dir)).orderBy(F.col("total_revenue").desc_nulls_last())


def service_pair_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding each pair of services together."""
    return insights.service_pair_cooccurrence(_s(spark, source_dir)).orderBy(F.col("n_customers").desc())


def frequent_service_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service sets held by at least five percent of mapped customers."""
    return insights.frequent_service_sets(_s(spark, source_dir)).orderBy(F.col("n_customers").desc())


def operator_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's share of customers within each country."""
    return insights.operator_share_by_country(_s(spark, source_dir)).orderBy("country", F.col("share_pct").desc())


def credit_score_failure_pearson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of credit score and payment failure rate."""
    return insights.credit_score_failure_pearson(_s(spark, source_dir))


def cumulative_customer_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers per month with the running total."""
    monthly = Lakehouse.shared(spark, source_dir).report("new_customers_over_time")
    return insights.cumulative_customer_growth(monthly).orderBy("month")


def customer_profile_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one wide row per customer for downstream analysis."""
    lake = Lakehouse.shared(spark, source_dir)
    wide = insights.customer_profile_wide(lake.silver(), read_sessions(spark, source_dir))
    return lake.store_result(wide, "gold", "customer_profile_wide")


def approx_bill_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile bill per plan and carrier."""
    customers = _s(spark, source_dir).customers.where(F.col("monthly_bill_usd").isNotNull())
    q = approx_quantiles(F.col("monthly_bill_usd"), [0.5, 0.9])
    return customers.groupBy("plan_type", "operator").agg(F.count(F.lit(1)).alias("n_bills"), q.alias("q")).select(
        "plan_type", "operator", "n_bills", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def service_bundle_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of inactive or suspended customers per service combination."""
    return insights.service_bundle_churn_rate(_s(spark, source_dir)).orderBy(F.col("churn_rate").desc_nulls_last())


def payment_recovery_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose failed or declined payments are followed by a successful one, with days to recovery."""
    return insights.payment_recovery(_s(spark, source_dir).payments)


def churn_by_registration_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of inactive or suspended customers per registration month."""
    return insights.churn_by_registration_cohort(_s(spark, source_dir)).orderBy("cohort_month")


def arpu_by_city_and_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly bill per city and plan type."""
    return insights.arpu_by_city_and_plan(_s(spark, source_dir)).orderBy("country", "city", "plan_type")


def device_model_popularity_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per device model within each plan type, with the model's share of the plan."""
    return insights.device_model_popularity_by_plan(_s(spark, source_dir)).orderBy(
        F.col("plan_type").asc_nulls_last(), F.col("n_customers").desc()
    )


def churn_drivers_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per carrier and credit band, to see where weak credit and carrier overlap."""
    lake = Lakehouse.shared(spark, source_dir)
    return insights.churn_drivers_by_operator(lake.silver(), lake.refs.score_bands).orderBy(F.col("churn_rate").desc())


def payment_arrears_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with unsettled payments and the amounts due by age on the day of the latest load."""
    as_of = read_feed(spark, source_dir).agg(F.to_date(F.max("ingestion_timestamp"))).first()[0]
    return insights.payment_arrears(_s(spark, source_dir).payments, as_of)
