import math

from pyspark.sql import functions as F

from cellflow.jobs.models import churn_risk_model
from cellflow.operators.models import train_churn, train_payment_failure
from cellflow.operators.segments import kmeans_fixed_point, standardize
from cellflow.plans.lake import Lakehouse
from tests.helpers import counted


def test_kmeans_fixed_point(spark):
    # Made-up points: four loose clouds plus a few stragglers.
    rows = [(i, float((i % 4) * 10 + (i * 37 % 11) / 5.0), float((i % 4 > 1) * 8 + (i * 53 % 13) / 6.0)) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id bigint, a double, b double")
    seg = kmeans_fixed_point(standardize(df, ["a", "b"]), ["a", "b"], k=4).collect()
    assert {r.segment for r in seg} == {0, 1, 2, 3}
    centres = {}
    for j in range(4):
        members = [r for r in seg if r.segment == j]
        centres[j] = (sum(r.a for r in members) / len(members), sum(r.b for r in members) / len(members))
    for r in seg:
        d = {j: math.dist((r.a, r.b), c) for j, c in centres.items()}
        assert d[r.segment] <= min(d.values()) * (1 + 1e-9) + 1e-12


def test_models_score_every_customer(spark, tiny):
    s = Lakehouse.shared(spark, tiny).silver()
    n = s.customers.count()
    _, churn = train_churn(s.customers, s.payments)
    _, failure, _ = train_payment_failure(s.customers, s.payments)
    for df, col in [(churn, "churn_probability"), (failure, "failure_probability")]:
        stats = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        assert stats.n == n and 0.0 <= stats.lo and stats.hi <= 1.0


def test_churn_examples_are_joined_once(spark, tiny, monkeypatch):
    silver, reads = Lakehouse.shared(spark, tiny).silver(), spark.sparkContext.accumulator(0)
    n = silver.payments.count()
    monkeypatch.setattr(silver, "payments", counted(silver.payments, reads))
    churn_risk_model(spark, tiny).count()
    assert reads.value == n


def test_models_reach_holdout_auc(spark, data_root):
    from cellflow.operators.models import holdout, roc_auc

    s = Lakehouse.shared(spark, f"{data_root}/sf0.01").silver()
    _, churn = train_churn(s.customers, s.payments)
    labelled = churn.where(F.col("label").isNotNull() & holdout(F.col("customer_id")))
    assert labelled.count() >= 500
    assert roc_auc(labelled, "churn_probability", "label") >= 0.68
    _, _, entries = train_payment_failure(s.customers, s.payments)
    held = entries.where(holdout(F.col("customer_id")))
    assert held.count() >= 2000
    assert roc_auc(held, "failure_probability", "label") >= 0.64


def test_kmeans_job_reaches_fixed_point(spark, tiny):
    from cellflow.jobs.models import customer_kmeans_segments

    seg = customer_kmeans_segments(spark, tiny).toPandas()
    customers = Lakehouse.shared(spark, tiny).silver().customers.select(
        "customer_id", F.col("monthly_bill_usd").cast("double").alias("a"), F.col("monthly_data_gb").cast("double").alias("b")
    ).dropna().toPandas()
    for c in ("a", "b"):
        customers[c] = (customers[c] - customers[c].mean()) / customers[c].std(ddof=0)
    df = customers.merge(seg, on="customer_id")
    assert len(df) == len(customers) == len(seg)
    assert set(df["segment"]) == {0, 1, 2, 3}
    centres = df.groupby("segment")[["a", "b"]].mean()
    for row in df.itertuples():
        d = {j: math.dist((row.a, row.b), (c.a, c.b)) for j, c in centres.iterrows()}
        assert d[row.segment] <= min(d.values()) * (1 + 1e-9) + 1e-12
