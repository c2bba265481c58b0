import os
import re

from pyspark.sql import functions as F

from cellflow.operators.dedup import keep_latest
from cellflow.plans import engagement as batch_engagement
from cellflow.plans.lake import Lakehouse
from cellflow.sources.tables import read_feed, read_sessions
from cellflow.streaming import customer_state, engagement, payment_monitor
from cellflow.streaming.sinks import BATCH_BYTES_CONF


def _write_chunks(df, folder, chunks, key):
    """Write ``df`` as several files, one append per chunk, so a stream sees them in order."""
    for i in range(chunks):
        df.where(F.abs(F.hash(key)) % chunks == i).coalesce(1).write.mode("append").parquet(folder)


def _write_in_arrival_order(df, folder, chunks):
    """Write sessions as several files in received_at order, as the log delivers them."""
    lo, hi = df.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        part = df.where((F.unix_micros("received_at") - lo) / step >= i).where((F.unix_micros("received_at") - lo) / step < i + 1)
        part.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_state_any_batches_and_restart(spark, data_root, scratch):
    feed = read_feed(spark, os.path.join(data_root, "odd"))
    expected = keep_latest(feed.select("customer_id", "record_uuid", "ingestion_timestamp"), columns=["record_uuid", "ingestion_timestamp"])
    src = f"{scratch}/in"
    _write_chunks(feed.where(F.col("ingestion_timestamp") > "2024-07-01"), src, 2, "record_uuid")
    customer_state.run(spark, src, f"{scratch}/out", files_per_batch=1)
    _write_chunks(feed.where(F.col("ingestion_timestamp") <= "2024-07-01"), src, 3, "record_uuid")
    state = customer_state.run(spark, src, f"{scratch}/out", files_per_batch=2)
    assert _same(state, expected)


def test_engagement_daily_matches_batch(spark, tiny, scratch):
    sessions = read_sessions(spark, tiny)
    src = f"{scratch}/in"
    _write_in_arrival_order(sessions, src, 3)
    daily = engagement.run_daily(spark, src, f"{scratch}/out", files_per_batch=1)
    expected = batch_engagement.daily_engagement(sessions)
    cols = ["day", "content_type", "sessions", "viewers"]
    assert _same(daily.select(*cols), expected.select(*cols))
    got = {(r.day, r.content_type): r.total_watch_minutes for r in daily.collect()}
    for r in expected.collect():
        want = r.total_watch_minutes
        assert (got[(r.day, r.content_type)] is None) == (want is None)
        if want is not None:
            assert abs(got[(r.day, r.content_type)] - want) < 1e-6


def test_session_dedup_append_restart(spark, tiny, scratch):
    sessions = read_sessions(spark, tiny)
    src = f"{scratch}/in"
    _write_in_arrival_order(sessions, src, 2)
    engagement.run_dedup_append(spark, src, f"{scratch}/out", files_per_batch=1)
    # Resend every session in a later file.
    sessions.coalesce(1).write.mode("append").parquet(src)
    table = engagement.run_dedup_append(spark, src, f"{scratch}/out", files_per_batch=1)
    assert table.count() == sessions.select("session_id").distinct().count()
    want = sorted(tuple(r) for r in batch_engagement.dedup_sessions(sessions).collect())
    assert sorted(tuple(r) for r in table.collect()) == want


def test_payment_monitor_matches_batch_report(spark, tiny, scratch):
    feed = read_feed(spark, tiny)
    src = f"{scratch}/in"
    _write_chunks(feed, src, 3, "record_uuid")
    got = payment_monitor.run(spark, src, f"{scratch}/out", files_per_batch=1).first()
    want = Lakehouse.shared(spark, tiny).report("payment_issues_percentage").first()
    assert (got.total_customers, got.customers_with_issues) == (want.total_customers, want.customers_with_issues)
    assert abs(got.percentage_with_issues - want.percentage_with_issues) < 1e-9


def test_batch_lost_after_writing_is_replayed_once(spark, tiny, scratch):
    import pytest

    from cellflow.sources.tables import SESSION_COLUMNS, SESSION_SCHEMA
    from cellflow.streaming.sinks import file_stream, run_until_caught_up

    sessions = read_sessions(spark, tiny)
    src, out = f"{scratch}/in", f"{scratch}/out"
    _write_in_arrival_order(sessions, src, 3)
    table = f"{out}/sessions"
    normal = engagement._write_new(out, {table: lambda b: b.select(*SESSION_COLUMNS)})

    def lost_after_writing(batch, batch_id):
        if batch_id == 1:
            # Made-up failure for the test: the output is written, then the batch dies before its commit.
            batch.select(*SESSION_COLUMNS).write.parquet(f"{table}/batch_id=1/attempt=orphan")
            raise RuntimeError("executor lost")
        normal(batch, batch_id)

    stream = file_stream(spark, src, SESSION_SCHEMA, files_per_batch=1)
    with pytest.raises(Exception):
        run_until_caught_up(stream, f"{out}/checkpoint", lost_after_writing)
    restarted = engagement.run_dedup_append(spark, src, out, files_per_batch=1)
    want = sorted(tuple(r) for r in batch_engagement.dedup_sessions(sessions).collect())
    assert sorted(tuple(r) for r in restarted.collect()) == want


def test_streams_read_tables_stored_as_part_files_in_any_order(spark, tiny, scratch):
    """The sessions arrive newest first, in several part files, as does the feed."""
    import time

    from cellflow.jobs import streams

    sessions, feed = read_sessions(spark, tiny), spark.read.parquet(f"{tiny}/customer_records.parquet")
    feed.repartition(4).write.parquet(f"{scratch}/customer_records.parquet")
    for late in (True, False):
        part = sessions.where((F.col("received_at") > "2024-06-01") == late)
        part.repartition(2).write.mode("append").parquet(f"{scratch}/engagement_sessions.parquet")
        time.sleep(1.1)
    got = engagement.run_dedup_append(spark, streams.stream_path(scratch, "engagement_sessions"), f"{scratch}/out", files_per_batch=1)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch_engagement.dedup_sessions(sessions).collect())
    assert streams.streaming_customer_latest_state(spark, scratch).count() == feed.where("customer_id is not null").select("customer_id").distinct().count()


def test_backlog_is_read_in_batches_of_bounded_size(spark, tiny, scratch):
    sessions = read_sessions(spark, tiny)
    src, out = f"{scratch}/in", f"{scratch}/out"
    _write_in_arrival_order(sessions, src, 4)
    spark.conf.set(BATCH_BYTES_CONF, "1000")  # less than any file
    try:
        table = engagement.run_dedup_append(spark, src, out)
    finally:
        spark.conf.unset(BATCH_BYTES_CONF)
    assert spark.read.parquet(f"{out}/seen/_commits").count() == 4
    assert sorted(tuple(r) for r in table.collect()) == sorted(tuple(r) for r in batch_engagement.dedup_sessions(sessions).collect())


def test_only_stored_sessions_of_the_same_days_are_read(spark, tiny, scratch):
    sessions = read_sessions(spark, tiny)
    src, out = f"{scratch}/in", f"{scratch}/out"
    _write_in_arrival_order(sessions, src, 2)
    engagement.run_dedup_append(spark, src, out)
    day = sessions.select(F.min("started_at")).first()[0].date()
    again = sessions.where(F.to_date("started_at") == day)
    new = engagement.new_sessions(again, 99, f"{out}/seen")
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*day[^\]]*" + str(day), plan)
    assert again.count() > 0 and new.count() == 0
    undated = again.limit(1).withColumn("started_at", F.lit(None).cast(again.schema["started_at"].dataType))
    assert engagement.new_sessions(undated, 99, f"{out}/seen").count() == 1
