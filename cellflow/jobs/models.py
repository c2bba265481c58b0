"""Model and segmentation jobs over the stored silver tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators.models import train_churn, train_payment_failure
from cellflow.operators.segments import kmeans_fixed_point, standardize
from cellflow.plans import insights
from cellflow.plans.lake import Lakehouse
from cellflow.sources.store import read_stored


def churn_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the churn model on non-holdout customers, store it, and write every customer's score."""
    lake = Lakehouse.shared(spark, source_dir)
    s = lake.silver()
    model, scored = train_churn(s.customers, s.payments, keep=lambda df: lake.store_result(df, "work", "churn_examples"))
    model.write().overwrite().save(lake.path("models", "churn_risk"))
    return lake.store_result(scored.select("customer_id", "churn_probability"), "gold", "churn_risk_scores")


def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the payment failure model on non-holdout entries, store it, and write every customer's score."""
    lake = Lakehouse.shared(spark, source_dir)
    s = lake.silver()
    model, scored, _ = train_payment_failure(s.customers, s.payments)
    model.write().overwrite().save(lake.path("models", "payment_failure"))
    return lake.store_result(scored.select("customer_id", "failure_probability"), "gold", "payment_failure_scores")


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four customer segments by standardized monthly bill and data allowance."""
    s = Lakehouse.shared(spark, source_dir).silver()
    features = ["monthly_bill_usd", "monthly_data_gb"]
    points = s.customers.where(F.col("monthly_bill_usd").isNotNull() & F.col("monthly_data_gb").isNotNull()).select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in features]
    )
    segmented = kmeans_fixed_point(standardize(points, features), features, k=4)
    return segmented.select("customer_id", "segment")


def revenue_at_risk_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly billing per plan and carrier weighted by each customer's churn probability."""
    lake = Lakehouse.shared(spark, source_dir)
    try:
        scores = read_stored(spark, lake.path("gold", "churn_risk_scores"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        scores = churn_risk_model(spark, source_dir)
    return insights.revenue_at_risk(lake.silver().customers, scores).orderBy(F.col("revenue_at_risk").desc_nulls_last())
