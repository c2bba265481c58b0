"""Customer risk models trained and scored with Spark MLlib.

Features come from silver tables only. Missing numeric values are filled with
the training mean and flagged, categorical values are one-hot encoded (an
unseen or missing category gets its own slot), and a logistic regression is
fit on the training customers. Scoring is a distributed ``transform`` over
every customer, so the score is defined (never NULL) for each of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.payments import is_issue_status

NUMERIC_PROFILE = ["credit_score", "monthly_bill_usd", "monthly_data_gb", "age", "credit_limit", "data_usage_current_month"]
CATEGORICAL_PROFILE = ["plan_type", "operator"]


def customer_profile_features(customers: DataFrame, *more: Column) -> DataFrame:
    """Per-customer profile columns as doubles (NULL where unknown) plus categorical text and ``more`` columns."""
    return customers.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_PROFILE],
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL_PROFILE],
        *more,
    )


def payment_behaviour_features(payments: DataFrame) -> DataFrame:
    """Per-customer payment outcome counts and rates."""
    status = F.col("status")
    agg = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_payments"),
        F.count_if(is_issue_status(status)).cast("double").alias("n_issue_payments"),
        F.count_if(F.lower(F.trim(status)) == "pending").cast("double").alias("n_pending_payments"),
    )
    return agg.withColumn("issue_rate", F.col("n_issue_payments") / F.col("n_payments"))


def build_pipeline(numeric: list[str], categorical: list[str], label: str = "label") -> Pipeline:
    imputed = [f"{c}__filled" for c in numeric]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCols=categorical, outputCols=[f"{c}__idx" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical], outputCols=[f"{c}__vec" for c in categorical], handleInvalid="keep"),
        VectorAssembler(
            inputCols=imputed + [f"{c}__missing" for c in numeric] + [f"{c}__vec" for c in categorical],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def with_missing_flags(df: DataFrame, numeric: list[str]) -> DataFrame:
    return df.withColumns({f"{c}__missing": F.col(c).isNull().cast("double") for c in numeric})


def positive_probability(model: PipelineModel, df: DataFrame, out_col: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out_col, vector_to_array(F.col("probability"))[1])


def holdout(customer_id: Column, folds: int = 5) -> Column:
    """True for evaluation customers (id divisible by ``folds``), never used in training."""
    return (customer_id % folds) == 0


def roc_auc(df: DataFrame, score: str, label: str) -> float | None:
    """Area under the ROC curve of ``score`` against ``label`` (None without both classes)."""
    labels = df.select(F.countDistinct(label)).first()[0]
    if labels < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(df.withColumn(label, F.col(label).cast("double")))


def churn_examples(customers: DataFrame, payments: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Every customer with features and a churn label (1 inactive/suspended, 0 active, NULL otherwise)."""
    pay = payment_behaviour_features(payments)
    numeric = NUMERIC_PROFILE + ["n_payments", "n_issue_payments", "n_pending_payments", "issue_rate"]
    status = F.lower(F.col("status"))
    label = F.when(status.isin("inactive", "suspended"), 1.0).when(status == "active", 0.0)
    base = customer_profile_features(customers, label.alias("label")).join(pay, "customer_id", "left")
    return with_missing_flags(base, numeric), numeric, CATEGORICAL_PROFILE


def train_churn(customers: DataFrame, payments: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> tuple[PipelineModel, DataFrame]:
    """Fit on labelled non-holdout customers; return the model and all customers scored.

    Fitting reads the examples several times; ``keep`` may store them and return the stored table.
    """
    examples, numeric, categorical = churn_examples(customers, payments)
    examples = keep(examples)
    train = examples.where(F.col("label").isNotNull() & ~holdout(F.col("customer_id")))
    model = build_pipeline(numeric, categorical).fit(train)
    scored = positive_probability(model, examples, "churn_probability")
    return model, scored


def failure_examples(customers: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame, list[str], list[str]]:
    """(payment entries with profile features and an issue label, customer features)."""
    features = with_missing_flags(customer_profile_features(customers), NUMERIC_PROFILE)
    entries = payments.where(F.col("status").isNotNull()).select(
        "customer_id", is_issue_status(F.col("status")).cast("double").alias("label")
    )
    return entries.join(features, "customer_id"), features, NUMERIC_PROFILE, CATEGORICAL_PROFILE


def train_payment_failure(customers: DataFrame, payments: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on non-holdout payment entries; return the model, scored customers and scored entries."""
    entries, features, numeric, categorical = failure_examples(customers, payments)
    model = build_pipeline(numeric, categorical).fit(entries.where(~holdout(F.col("customer_id"))))
    scored_customers = positive_probability(model, features, "failure_probability")
    scored_entries = entries.join(scored_customers.select("customer_id", "failure_probability"), "customer_id")
    return model, scored_customers, scored_entries
