"""Whole-pipeline invariants over the smallest stored tables and the odd-rows copy."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cellflow.jobs import cleaning, quality
from cellflow.plans import gold
from cellflow.plans.lake import Lakehouse
from cellflow.plans.refresh import refresh
from cellflow.sources.tables import read_feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lake(request, spark, data_root):
    return Lakehouse(spark, os.path.join(data_root, request.param))


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_layer_invariants(lake):
    s = lake.silver()
    n = s.customers.count()
    assert n == s.staging.count() == s.staging.select("customer_id").distinct().count()
    for name, col in [("age_distribution_by_plan", "customer_count"), ("distribution_by_operator", "customer_count"),
                      ("credit_score_segmentation", "customer_count"), ("customer_status_distribution", "count")]:
        assert _total(lake.report(name), col) == n, name
    assert _total(lake.report("popular_service_combinations"), "total_customers") == s.customer_map.count()
    for df, key in [(s.customers, "customer_id"), (s.devices, "device_id"), (s.locations, "location_id"), (s.services, "service_id")]:
        assert df.where(F.col(key).isNull()).count() == 0
        assert df.select(key).distinct().count() == df.count()
        if key != "customer_id":
            assert sorted(r[0] for r in df.select(key).collect()) == list(range(1, df.count() + 1))
    assert s.customer_map.select("customer_id").distinct().count() == s.customer_map.count()


def test_staging_dedup_matches_pandas(lake):
    feed = read_feed(lake.spark, lake.source_dir).select("customer_id", "record_uuid", "ingestion_timestamp").toPandas()
    feed = feed[feed.customer_id.notna()].copy()
    feed["null_uuid"] = feed.record_uuid.isna()
    feed = feed.sort_values(["customer_id", "ingestion_timestamp", "null_uuid", "record_uuid"], ascending=[True, False, True, True])
    expected = feed.groupby("customer_id").head(1)
    got = lake.silver().staging.select("customer_id", "record_uuid", "ingestion_timestamp").toPandas()
    merged = expected.merge(got, on="customer_id", suffixes=("", "_got"))
    assert len(merged) == len(expected) == len(got)
    assert (merged.record_uuid.fillna("~") == merged.record_uuid_got.fillna("~")).all()
    assert (merged.ingestion_timestamp == merged.ingestion_timestamp_got).all()


def test_reports_from_the_shared_summary_equal_separate_ones(lake):
    """Also with customers whose place or device is unknown, and with few bills."""
    s = lake.silver()
    unknown = F.col("customer_id") % 5 == 0
    customers = s.customers.withColumns(
        {
            "location_id": F.when(~unknown, F.col("location_id")),
            "device_id": F.when(F.col("customer_id") % 7 == 0, -1).otherwise(F.col("device_id")),
            "monthly_bill_usd": F.when(F.col("customer_id") % 3 == 0, F.col("monthly_bill_usd")),
        }
    )
    alone = replace(s, customers=lake.store_result(customers, "work", "some_unknown"))
    together = replace(alone, summary=lake.store_result(gold.customer_summary(alone), "work", "summary"))
    from_summary = 0
    for name in gold.GOLD_REPORTS:
        got, want = (gold.BUILDERS[name](x, lake.refs.score_bands, lake.run_ts) for x in (together, alone))
        if "some_unknown" not in str(got.inputFiles()):
            from_summary += 1
            assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name
    assert from_summary >= 14


def test_refresh_counts(lake):
    written = refresh(lake)
    assert len(written) == 30
    assert written[0] == ("bronze", "bronze_mobile_customers", read_feed(lake.spark, lake.source_dir).count())
    assert sum(1 for w in written if w[0] == "gold") == 21


def test_key_checks_pass(spark, tiny):
    rows = quality.silver_key_checks(spark, tiny).collect()
    assert len(rows) == 8 and all(r.failures == 0 for r in rows)


def test_profile_matches_pandas(spark, data_root):
    src = os.path.join(data_root, "odd")
    got = {r.column_name: r for r in quality.data_quality_profile(spark, src).collect()}
    pdf = read_feed(spark, src).toPandas()
    assert len(got) == 26
    for col in pdf.columns:
        values = pdf[col]
        assert got[col].n_rows == len(pdf)
        assert got[col].n_null == int(values.isna().sum()), col
        assert got[col].n_distinct == values.dropna().nunique(), col
        if values.dtype == object and col != "ingestion_timestamp":
            assert got[col].n_blank == int(values.dropna().map(lambda v: v.strip(" ") == "").sum()), col


def test_duplicate_versions_match_pandas(spark, data_root):
    src = os.path.join(data_root, "odd")
    got = {r.customer_id: (r.n_rows, r.n_versions) for r in quality.duplicate_customer_versions(spark, src).collect()}
    pdf = read_feed(spark, src).select("customer_id", "record_uuid").toPandas().dropna(subset=["customer_id"])
    agg = pdf.groupby("customer_id").agg(n=("record_uuid", "size"), v=("record_uuid", "nunique"))
    expected = {int(k): (int(r.n), int(r.v)) for k, r in agg[agg.n > 1].iterrows()}
    assert got == expected


def test_category_audit_sums(spark, data_root):
    src = os.path.join(data_root, "odd")
    n = read_feed(spark, src).count()
    audit = cleaning.category_mapping_audit(spark, src)
    sums = {r.field: r.total for r in audit.groupBy("field").agg(F.sum("n_rows").alias("total")).collect()}
    assert sums == {f: n for f in ["country", "city", "operator", "plan_type", "device_brand"]}


def test_quarantine_splits_every_row(spark, data_root):
    src = os.path.join(data_root, "odd")
    lake = Lakehouse.shared(spark, src)
    quarantined = quality.quarantine_invalid_records(spark, src).count()
    clean = spark.read.parquet(lake.path("quality", "screened_records") + "/outcome=clean").count()
    assert quarantined + clean == read_feed(spark, src).count()
    assert quarantined > 0


def test_refresh_stops_before_later_layers(spark, tiny):
    lake = Lakehouse(spark, tiny)
    broken_bronze = read_feed(spark, tiny).drop("payment_history")
    with pytest.raises(Exception):
        refresh(lake, layers=("silver", "gold"), bronze=broken_bronze)
    assert not os.path.exists(lake.path("gold", "arpu_by_plan_type").removeprefix("file:"))


def test_gold_only_refresh_reads_stored_silver(spark, tiny):
    refresh(Lakehouse(spark, tiny), layers=("silver",), bronze=read_feed(spark, tiny))
    gold_lake = Lakehouse(spark, tiny)
    written = refresh(gold_lake, layers=("gold",))
    assert [w[0] for w in written] == ["gold"] * 21
    assert not os.path.exists(gold_lake.path("silver", "silver_customers").removeprefix("file:"))


def test_command_line_lists_and_runs_jobs(capsys):
    from cellflow.__main__ import job_table, main

    assert {"arpu_by_plan_type", "medallion_refresh", "streaming_engagement_daily"} <= set(job_table())
    assert main(["--list"]) == 0
    assert "silver_customers" in capsys.readouterr().out.split()
