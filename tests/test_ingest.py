import json
import os
import random
from datetime import datetime

import pytest

from pyspark.sql import functions as F

from cellflow.jobs import ingest
from cellflow.operators.dedup import keep_latest
from cellflow.plans import incremental
from cellflow.sources.json_documents import read_records
from cellflow.sources.store import read_published
from cellflow.sources.tables import FEED_COLUMNS, read_feed
from tests.helpers import counted


def _same_multiset(a, b):
    a = a.select(*FEED_COLUMNS)
    b = b.select(*FEED_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _with_load(feed):
    return feed.withColumn("load_ts", F.date_format("ingestion_timestamp", "yyyyMMdd'T'HHmmss"))


def test_documents_are_parsed_once(spark, tiny, scratch, monkeypatch):
    feed, reads = read_feed(spark, tiny), spark.sparkContext.accumulator(0)
    _with_load(feed).coalesce(1).write.partitionBy("load_ts").json(f"{scratch}/landing")
    read = ingest.read_json_feed
    monkeypatch.setattr(ingest, "read_json_feed", lambda *args: counted(read(*args), reads))
    assert ingest.ingest_json_from(spark, f"{scratch}/landing", f"{scratch}/bronze").count() == feed.count() == reads.value


def test_texts_are_searched_for_records_once(spark, scratch, capsys):
    with open(f"{scratch}/part.json", "w") as fh:
        fh.write('[{"a": 1}, {"a": 2}]')
    records = read_records(spark, scratch)
    records.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert sorted(r.text for r in records.collect()) == ['{"a": 1}', '{"a": 2}']


def test_json_lines_round_trip(spark, data_root, scratch):
    feed = read_feed(spark, os.path.join(data_root, "odd"))
    _with_load(feed).write.partitionBy("load_ts").option("ignoreNullFields", "false").json(f"{scratch}/landing")
    with open(f"{scratch}/landing/load_ts=20240105T020000/extra.json", "w") as fh:
        fh.write("{not json\n")  # made-up broken line for the test
    bronze = ingest.ingest_json_from(spark, f"{scratch}/landing", f"{scratch}/bronze")
    assert _same_multiset(bronze, feed)
    rejects = read_published(spark, f"{scratch}/bronze_rejects").collect()
    assert [r.raw_line for r in rejects] == ["{not json"]


def test_json_array_round_trip(spark, tiny, scratch):
    feed = read_feed(spark, tiny)
    docs = _with_load(feed).select("load_ts", F.to_json(F.struct(*FEED_COLUMNS)).alias("o")).groupBy("load_ts").agg(
        F.concat(F.lit("[\n  "), F.array_join(F.collect_list("o"), ",\n  "), F.lit("\n]")).alias("value")
    )
    docs.write.partitionBy("load_ts").text(f"{scratch}/landing")
    bronze = ingest.ingest_json_from(spark, f"{scratch}/landing", f"{scratch}/bronze")
    assert _same_multiset(bronze, feed)


@pytest.mark.parametrize("indent", [None, 2, 4])
def test_array_records_are_accepted_or_rejected_but_never_lost(spark, scratch, indent):
    """Made-up records, one with a wrongly typed field and one with nested values."""
    records = [{"customer_id": i, "record_uuid": f"r{i}", "payment_history": "[{}]"} for i in range(9)]
    records[3]["customer_id"] = "not a number"
    records[5]["city"] = "a } b ], {"
    os.makedirs(f"{scratch}/landing/load_ts=20240105T020000")
    text = json.dumps(records, indent=indent) if indent else "[\n" + ",\n".join(map(json.dumps, records)) + "\n]"
    with open(f"{scratch}/landing/load_ts=20240105T020000/part.json", "w") as fh:
        fh.write(text + "\n")
    bronze = ingest.ingest_json_from(spark, f"{scratch}/landing", f"{scratch}/bronze").collect()
    rejects = read_published(spark, f"{scratch}/bronze_rejects").collect()
    assert sorted(r.record_uuid for r in bronze) == [f"r{i}" for i in range(9) if i != 3]
    assert len(rejects) == 1 and "not a number" in rejects[0].raw_line


def _random_value(rng, deep=0):
    """Made-up JSON values full of braces, quotes and backslashes."""
    text = lambda: "".join(rng.choice('{}[],:"\\ ab\né') for _ in range(rng.randrange(12)))
    if deep > 2 or rng.random() < 0.6:
        return rng.choice([text(), rng.randrange(99), None, True])
    return {text(): _random_value(rng, deep + 1) for _ in range(rng.randrange(4))} if rng.random() < 0.5 else [_random_value(rng, deep + 1) for _ in range(rng.randrange(4))]


def _random_document(rng, records):
    """The records in a random layout: any indentation, an array or not, extra white space and line breaks."""
    texts = [json.dumps(r, indent=rng.choice([None, None, 0, 1, 4]), ensure_ascii=rng.random() < 0.5) for r in records]
    space = lambda: "".join(rng.choice(" \n\t") for _ in range(rng.randrange(4)))
    if rng.random() < 0.3:
        return rng.choice(["\n", "", " \n"]).join(texts) + space()
    return space() + "[" + space() + (space() + "," + space()).join(texts) + space() + "]" + space()


def test_records_of_random_layouts_in_many_splits(spark, scratch):
    rng = random.Random(11)
    expected = []
    for i in range(20):
        records = [{"id": f"{i}-{k}", "more": _random_value(rng)} for k in range(rng.choice([0, 1, 5, 40, 200]))]
        expected += map(json.dumps, records)
        with open(f"{scratch}/{i}.json", "w") as fh:
            fh.write(_random_document(rng, records))
    for size in (200, 3_000, 10_000_000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            texts = [r.text for r in read_records(spark, scratch).collect()]
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(json.dumps(json.loads(t)) for t in texts) == sorted(expected)


@pytest.mark.parametrize("size", [30, 10_000_000])
def test_unreadable_texts_leave_their_neighbours_alone(spark, scratch, size):
    """Made-up broken documents: a bare word, a missing brace, an open string, other values between records."""
    documents = {
        "bare": '[{"a": 1}, {"a": unknown}, {"a": 2}]',
        "brace": '{"a": 3}\n{"b": [1, 2\n{"a": 4}\n{"a": 5}\n{"a": 6}\n',
        "string": '[\n{"a": 7},\n{"b": "x},\n{"a": 8}\n]',
        "values": '[null, {"a": 9}, 5, {"a": 10} ,"x"]\n',
        "end": '{"a": 11}{"a": 12}\n{"b": "',
    }
    for name, text in documents.items():
        with open(f"{scratch}/{name}.json", "w") as fh:
            fh.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        texts = [r.text for r in read_records(spark, scratch).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {t for t in texts if t.startswith('{"a"')} >= {f'{{"a": {i}}}' for i in range(1, 13) if size > 30 or i not in (4, 5)}
    assert "".join(sorted("".join(texts).replace("\n", ""))).count("b") == 3 and '{"a": unknown}' in texts and "5" in texts


def test_nested_fields_stored_as_text(spark, scratch):
    os.makedirs(f"{scratch}/landing/load_ts=20240105T020000")
    # Made-up landed records for the test.
    lines = [
        '{"record_uuid":"a","contracted_services":["data","sms"],"payment_history":[{"date":"2024-01-05","status":"paid","amount":40.50}]}',
        '{"record_uuid":"b","contracted_services":"{sms, voice}","payment_history":"None"}',
        '{"record_uuid":"c","contracted_services":null,"payment_history":null}',
        '{"record_uuid":"d","contracted_services":[],"payment_history":[]}',
    ]
    with open(f"{scratch}/landing/load_ts=20240105T020000/part.json", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r.record_uuid: r for r in ingest.ingest_nested_json_from(spark, f"{scratch}/landing", f"{scratch}/bronze").collect()}
    assert rows["a"].contracted_services == "{data,sms}"
    assert rows["a"].payment_history == '[{"amount":40.5,"date":"2024-01-05","status":"paid"}]'
    assert (rows["b"].contracted_services, rows["b"].payment_history) == ("{sms, voice}", "None")
    assert (rows["c"].contracted_services, rows["c"].payment_history) == (None, None)
    assert (rows["d"].contracted_services, rows["d"].payment_history) == ("{}", "[]")
    assert str(rows["a"].ingestion_timestamp) == "2024-01-05 02:00:00"


def test_incremental_append_resumes(spark, tiny, scratch):
    feed = read_feed(spark, tiny)
    bronze, log = f"{scratch}/bronze", f"{scratch}/_commits"
    incremental.append_loads(feed, bronze, log, rows_per_commit=feed.count() // 4, max_commits=2)
    partial = incremental.read_bronze(spark, bronze, log)
    assert 0 < partial.count() < feed.count()
    # A stop after writing data but before logging it: the folder stays invisible and the load is redone once.
    done = {r.load_time for r in incremental.committed_loads(spark, log).collect()}
    pending = feed.where(~F.col("ingestion_timestamp").isin(list(done)))
    first = pending.select(F.min("ingestion_timestamp")).first()[0]
    pending.where(F.col("ingestion_timestamp") == first).select(*FEED_COLUMNS).write.parquet(f"{bronze}/commit=unlogged")
    assert incremental.read_bronze(spark, bronze, log).count() == partial.count()
    final_log = incremental.append_loads(feed, bronze, log, rows_per_commit=feed.count() // 4)
    assert _same_multiset(incremental.read_bronze(spark, bronze, log), feed)
    expected = {r[0]: r[1] for r in feed.groupBy("ingestion_timestamp").count().collect()}
    assert {r.load_time: r.row_count for r in final_log.collect()} == expected
    again = incremental.append_loads(feed, bronze, log)
    assert again.count() == final_log.count()


def test_small_loads_share_a_commit_and_large_ones_have_their_own(spark):
    """Made-up loads of 1, 2, 9, 1, 1 and 3 rows; the fourth is committed already."""
    sizes = {day: n for day, n in enumerate([1, 2, 9, 1, 1, 3], 1)}
    feed = spark.createDataFrame([(datetime(2024, 1, day),) for day, n in sizes.items() for _ in range(n)], "ingestion_timestamp timestamp_ntz")
    log = spark.createDataFrame([(datetime(2024, 1, 4), 1, 1, "commit")], incremental.LOG_SCHEMA)
    commits = incremental.pending_loads(feed, log, 4)
    assert [[t.day for t in loads] for loads in commits] == [[1, 2], [3], [5, 6]]
    assert incremental.pending_loads(feed.limit(0), log, 4) == []


def test_a_load_that_gains_rows_is_committed_again(spark, tiny, scratch):
    feed = read_feed(spark, tiny)
    bronze, log = f"{scratch}/bronze", f"{scratch}/_commits"
    part = feed.where("crc32(record_uuid) % 3 > 0")
    incremental.append_loads(part, bronze, log, rows_per_commit=part.count() // 3)
    incremental.upsert_loads(part, f"{scratch}/state", rows_per_commit=part.count() // 3)
    final = incremental.append_loads(feed, bronze, log, rows_per_commit=feed.count() // 8)
    assert _same_multiset(incremental.read_bronze(spark, bronze, log), feed)
    assert {r.load_time: r.row_count for r in final.collect()} == {r[0]: r[1] for r in feed.groupBy("ingestion_timestamp").count().collect()}
    state = incremental.upsert_loads(feed, f"{scratch}/state", rows_per_commit=feed.count() // 8)
    expected = keep_latest(feed.select("customer_id", "record_uuid", "ingestion_timestamp"), columns=["record_uuid", "ingestion_timestamp"])
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0


def test_upsert_equals_dedup(spark, data_root, scratch):
    feed = read_feed(spark, os.path.join(data_root, "odd")).select("customer_id", "record_uuid", "ingestion_timestamp")
    incremental.upsert_loads(feed, scratch, rows_per_commit=feed.count() // 4, max_commits=2)
    # A version written but never logged must not be picked up on restart.
    feed.limit(3).write.parquet(f"{scratch}/v=unlogged")
    state = incremental.upsert_loads(feed, scratch, rows_per_commit=feed.count() // 4)
    expected = keep_latest(feed, columns=["record_uuid", "ingestion_timestamp"])
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0


def test_named_job_resumes_and_starts_afresh_when_its_input_is_replaced(spark, tiny, scratch):
    from cellflow.jobs import ingest
    from cellflow.sources.job_state import state_folder

    feed = read_feed(spark, tiny)
    table = f"{scratch}/customer_records.parquet"
    early = F.col("ingestion_timestamp") < "2024-03-01"
    feed.where(early).write.parquet(table)
    first = state_folder(spark, "bronze-append", scratch, "customer_records")
    n_early = ingest.incremental_bronze_append(spark, scratch).count()
    feed.where(~early).write.mode("append").parquet(table)
    spark.catalog.refreshByPath(table)
    log = ingest.incremental_bronze_append(spark, scratch)
    assert 0 < n_early < log.count() == feed.select("ingestion_timestamp").distinct().count()
    assert state_folder(spark, "bronze-append", scratch, "customer_records") == first
    commits = incremental.committed_loads(spark, f"{first}/_commits")
    assert commits.count() == log.count()
    feed.where(early).write.mode("overwrite").parquet(table)
    spark.catalog.refreshByPath(table)
    assert state_folder(spark, "bronze-append", scratch, "customer_records") != first


def test_state_is_compacted_without_changing(spark, tiny, scratch):
    feed = read_feed(spark, tiny).select("customer_id", "record_uuid", "ingestion_timestamp")
    expected = keep_latest(feed, columns=["record_uuid", "ingestion_timestamp"])
    state = incremental.upsert_loads(feed, scratch, rows_per_commit=feed.count() // 20)
    assert state.exceptAll(expected).count() == 0 and expected.exceptAll(state).count() == 0
    assert incremental.committed_loads(spark, f"{scratch}/_commits").agg(F.max("commit_no")).first()[0] > incremental.COMPACT_EVERY
