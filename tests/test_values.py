"""Worked examples with known answers, dense keys at size, fresh results and session settings."""

import os
import shutil
import time
from decimal import Decimal

from pyspark.sql import functions as F

from cellflow.functions.numbers import age_in_range, rounded_mean, to_money
from cellflow.functions.payments import parsed_history
from cellflow.jobs import layers
from cellflow.operators.keys import dense_ids
from cellflow.session import build_session
from cellflow.sources.job_state import input_files


def copy_tables(source, target, but=None):
    """Copy the files alone: the source folder may be read-only, its copy must not be."""
    os.mkdir(target)
    for name in os.listdir(source):
        if name != but:
            shutil.copyfile(f"{source}/{name}", f"{target}/{name}")


def test_numbers_are_rounded_once(spark):
    cases = [("17.99999999999", None, "18.000000"), ("110.4", None, "110.400000"), ("18.5", 19, "18.500000"), ("0.00000049999999999", None, "0.000000"), ("0.0000005", None, "0.000001"), ("-0.0000005", None, "-0.000001"), ("1e2", 100, "100.000000"), ("12,5", None, None)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    rows = df.select("i", age_in_range(F.col("t")).alias("age"), to_money(F.col("t")).alias("money")).orderBy("i").collect()
    assert [(r.age, r.money) for r in rows] == [(a, m and Decimal(m)) for _, a, m in cases]


def test_means_are_rounded_once(spark):
    """Means just below, at and above half a cent, positive and negative."""
    cases = {"below": ["499.999999"] + ["0"] * 99_999, "half": ["0.005"], "minus": ["-0.01", "0"], "third": ["1", "0", "0"], "none": [None], "large": ["999999999999.999999"] * 3}
    rows = [(name, v and Decimal(v)) for name, values in cases.items() for v in values]
    means = spark.createDataFrame(rows, "name string, v decimal(18,6)").groupBy("name").agg(rounded_mean(F.col("v")).alias("mean"))
    assert {r.name: str(r["mean"]) for r in means.collect()} == {"below": "0.00", "half": "0.01", "minus": "-0.01", "third": "0.33", "none": "None", "large": "1000000000000.00"}


def test_inputs_are_listed_without_reading_them(spark, tiny):
    files = input_files(spark, tiny, "customer_records")
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan and "content" not in plan and files.count() == 1 and files.first().file_size == os.path.getsize(f"{tiny}/customer_records.parquet")


def test_histories_must_be_one_json_value(spark):
    cases = {"[1]": True, "[]": True, "[{'a': 1}]": True, "[1] [2]": False, "[] x]": False, "[1], [2]": False, "[1],'w':[2]": False, "[1": False, "[oops]": False}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.ok for r in df.select("t", parsed_history(F.col("t")).isNotNull().alias("ok")).collect()} == cases


def test_dense_keys_of_many_rows_with_other_columns(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("name"), F.rand().alias("other"))
    ids = dense_ids(rows, ["name"], "key", partitions=8)
    assert ids.agg(F.min("key"), F.max("key"), F.count_distinct("key")).first() == (1, 300_000, 300_000)
    assert ids.orderBy("name").select("key").limit(500).collect() == [(i,) for i in range(1, 501)]


def test_reports_follow_changed_input_and_carry_their_own_time(spark, tiny, scratch):
    copy_tables(tiny, f"{scratch}/in")
    feed = spark.read.parquet(f"{tiny}/customer_records.parquet")
    first = layers.distribution_by_operator(spark, f"{scratch}/in").collect()
    time.sleep(1.1)
    again = layers.distribution_by_operator(spark, f"{scratch}/in").collect()
    assert again[0].report_generated_at > first[0].report_generated_at
    counts = [r.customer_count for r in again]
    assert counts == sorted(counts)
    more = feed.where("customer_id is not null").limit(50).withColumn("customer_id", F.col("customer_id") + 10**12)
    copy_tables(tiny, f"{scratch}/more", but="customer_records.parquet")
    feed.union(more).write.parquet(f"{scratch}/more/customer_records.parquet")
    before = layers.distribution_by_operator(spark, f"{scratch}/more").agg(F.sum("customer_count")).first()[0]
    more.withColumn("customer_id", F.col("customer_id") + 10**12).write.mode("append").parquet(f"{scratch}/more/customer_records.parquet")
    after = layers.distribution_by_operator(spark, f"{scratch}/more").agg(F.sum("customer_count")).first()[0]
    assert after > before > sum(counts)


def test_submitted_settings_survive(spark):
    held = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "500"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", held)
