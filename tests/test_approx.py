"""Approximate jobs checked against exact brute-force answers computed with pandas."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from cellflow.jobs import engagement, insights
from cellflow.plans.lake import Lakehouse
from cellflow.sources.tables import read_sessions


def _exact_quantile(values: np.ndarray, q: float) -> float:
    """x_k with k = max(1, ceil(q * n)) over the ascending values."""
    values = np.sort(values)
    k = max(1, math.ceil(q * len(values)))
    return values[min(k, len(values)) - 1]


def _norm_text(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else v.strip(" ").lower())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def src(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_viewers_within_bound(spark, src):
    sessions = read_sessions(spark, src).toPandas()
    sessions["day"] = sessions["started_at"].dt.tz_localize(None).dt.date if sessions["started_at"].dt.tz is None else sessions["started_at"].dt.tz_convert("UTC").dt.date
    sessions["ct"] = _norm_text(sessions["content_type"])
    exact = sessions.groupby(["day", "ct"], dropna=False)["customer_id"].nunique()
    got = {(r.day, r.content_type): r.est_viewers for r in engagement.approx_distinct_viewers_daily(spark, src).collect()}
    assert len(got) == len(exact)
    for (day, ct), n in exact.items():
        est = got[(day, None if (isinstance(ct, float) and math.isnan(ct)) else ct)]
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_watch_time_quantiles_within_rank_bound(spark, src):
    sessions = read_sessions(spark, src).toPandas().drop_duplicates("session_id")
    sessions = sessions[sessions["watch_time_minutes"].notna()]
    sessions["ct"] = _norm_text(sessions["content_type"])
    rows = {r.content_type: r for r in engagement.approx_watch_time_quantiles(spark, src).collect()}
    for ct, group in sessions.groupby("ct", dropna=False):
        key = None if (isinstance(ct, float) and math.isnan(ct)) else ct
        values = group["watch_time_minutes"].to_numpy()
        r = rows[key]
        assert r.n_sessions == len(values)
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _exact_quantile(values, q - 0.01) <= est <= _exact_quantile(values, min(1.0, q + 0.01))


def test_bill_quantiles_within_rank_bound(spark, src):
    customers = Lakehouse.shared(spark, src).silver().customers.select("plan_type", "operator", "monthly_bill_usd").toPandas()
    customers = customers[customers["monthly_bill_usd"].notna()]
    customers["bill"] = customers["monthly_bill_usd"].astype(float)
    rows = {(r.plan_type, r.operator): r for r in insights.approx_bill_quantiles(spark, src).collect()}
    groups = customers.fillna({"plan_type": "\\0", "operator": "\\0"}).groupby(["plan_type", "operator"])
    assert len(rows) == groups.ngroups
    for (plan, op), group in groups:
        key = (None if plan == "\\0" else plan, None if op == "\\0" else op)
        values = group["bill"].to_numpy()
        r = rows[key]
        assert r.n_bills == len(values)
        assert _exact_quantile(values, 0.49) <= r.p50 <= _exact_quantile(values, 0.51)
        assert _exact_quantile(values, 0.89) <= r.p90 <= _exact_quantile(values, 0.91)


def test_heavy_viewers_bounds(spark, src):
    sessions = read_sessions(spark, src).select("session_id", "customer_id").toPandas().drop_duplicates("session_id")
    total = len(sessions)
    counts = sessions.dropna(subset=["customer_id"]).groupby("customer_id").size()
    got = {r.customer_id: r.est_sessions for r in engagement.approx_heavy_viewers(spark, src).collect()}
    for cid, n in counts.items():
        if n >= 0.01 * total:
            assert int(cid) in got
        if n < 0.005 * total:
            assert int(cid) not in got
        if int(cid) in got:
            assert abs(got[int(cid)] - n) <= 0.001 * total


def test_distinct_estimates_of_small_large_and_empty_groups(spark):
    from pyspark.sql import functions as F

    from cellflow.operators.sketches import approx_distinct

    rows = [("big", i) for i in range(5000)] + [("small", i % 14) for i in range(100)] + [(None, 1), (None, 2), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.n for r in df.groupBy("g").agg(approx_distinct(F.col("v")).alias("n")).collect()}
    assert got["small"] == 14 and got[None] == 2 and got["empty"] == 0
    assert abs(got["big"] - 5000) <= 0.05 * 5000
