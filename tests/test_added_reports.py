"""Worked examples and laws of the churn, arrears, concurrency and reference reports."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from cellflow.jobs import insights as insight_jobs
from cellflow.jobs import quality
from cellflow.plans import engagement, insights
from cellflow.plans.lake import Lakehouse
from cellflow.sources.tables import SESSION_SCHEMA, read_sessions

EVENING = datetime(2024, 3, 1, 23, 50, tzinfo=timezone.utc)


def _sessions(spark, rows):
    """Made-up sessions from (id, minutes after 23:50, watch minutes, network)."""
    full = []
    for sid, after, minutes, network in rows:
        at = EVENING + timedelta(minutes=after)
        row = {"session_id": sid, "customer_id": 1, "content_type": "video", "watch_time_minutes": minutes, "network": network, "started_at": at, "received_at": at}
        full.append(tuple(row[f.name] for f in SESSION_SCHEMA.fields))
    return spark.createDataFrame(full, SESSION_SCHEMA)


def test_peak_over_midnight(spark):
    rows = [(1, 0, 20.0, "4g"), (1, 0, 20.0, "4g"), (2, 15, 15.0, " 4G "), (3, 0, 15.0, None), (4, 15, 5.0, None), (5, 0, -1.0, "5g"), (6, 0, None, "5g")]
    got = engagement.peak_concurrency(_sessions(spark, rows)).selectExpr("day", "network", "peak_sessions", "unix_seconds(peak_at)").collect()
    base = int(EVENING.timestamp())
    assert {(r[0], r[1]): (r[2], r[3] - base) for r in got} == {
        (date(2024, 3, 1), "4g"): (1, 0),
        (date(2024, 3, 2), "4g"): (2, 15 * 60),
        (date(2024, 3, 1), None): (1, 0),
        (date(2024, 3, 2), None): (1, 10 * 60),
    }


def test_peak_equals_counting_at_every_start(spark, tiny):
    sessions = read_sessions(spark, tiny)
    spans = {}
    for r in sessions.selectExpr("session_id", "lower(trim(network)) n", "unix_micros(started_at) s", "watch_time_minutes w").distinct().collect():
        if r.s is not None and r.w is not None and 0 < r.w <= 240:
            spans.setdefault(r.n, []).append((r.s, r.s + round(r.w * 60_000_000)))
    day, want = 86_400_000_000, {}
    for network, all_spans in spans.items():
        instants = {s for s, _ in all_spans} | {(e - 1) // day * day for s, e in all_spans if (e - 1) // day > s // day}
        for at in sorted(instants):
            n = sum(s <= at < e for s, e in all_spans)
            if n > want.get((at // day, network), (0, 0))[0]:
                want[(at // day, network)] = (n, at)
    got = engagement.peak_concurrency(sessions).selectExpr("unix_date(day)", "network", "peak_sessions", "unix_micros(peak_at)").collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want


def test_arrears_by_age(spark):
    as_of = date(2024, 6, 30)
    rows = [
        (1, date(2024, 6, 1), "failed", Decimal("10")),
        (1, date(2024, 5, 1), " Pending ", Decimal("20")),
        (1, date(2024, 4, 10), "late", None),
        (1, date(2024, 1, 1), "failed", Decimal("40")),
        (1, date(2024, 1, 1), " PAID ", Decimal("40")),
        (2, date(2024, 1, 1), "failed", Decimal("5")),
        (2, date(2024, 1, 2), "success", Decimal("5")),
        (3, None, "failed", Decimal("5")),
        (4, date(2023, 1, 1), "declined", Decimal("7.5")),
    ]
    payments = spark.createDataFrame(rows, "customer_id long, date date, status string, amount decimal(18,6)")
    got = {r[0]: tuple(r)[1:] for r in insights.payment_arrears(payments, as_of).collect()}
    assert got == {1: (3, date(2024, 4, 10), 10, 20, 0, 0, 30), 4: (1, date(2023, 1, 1), 0, 0, 0, Decimal("7.5"), Decimal("7.5"))}


def test_churn_drivers_add_up_to_the_credit_report(spark, tiny):
    per_band, churned = {}, 0
    for r in insight_jobs.churn_drivers_by_operator(spark, tiny).collect():
        per_band[r.credit_segment] = per_band.get(r.credit_segment, 0) + r.customer_count
        churned += r.churned_count
        assert abs(float(r.churn_rate) - 100 * r.churned_count / r.customer_count) <= 0.005001
    lake = Lakehouse.shared(spark, tiny)
    assert per_band == {r.credit_segment: r.customer_count for r in lake.report("credit_score_segmentation").collect()}
    assert churned == lake.silver().customers.where("status in ('inactive', 'suspended')").count() > 0


def test_only_sessions_refer_to_unknown_customers(spark, tiny):
    got = quality.foreign_key_checks(spark, tiny)
    assert {r[0] for r in got.select("table_name").distinct().collect()} <= {"engagement_sessions"}
    known = Lakehouse.shared(spark, tiny).silver().customers
    unknown = read_sessions(spark, tiny).where("customer_id is not null").join(known, "customer_id", "left_anti")
    assert (got.agg({"n_rows": "sum"}).first()[0] or 0) == unknown.count()
