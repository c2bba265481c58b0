from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellflow.operators.keys import dense_ids
from cellflow.plans import gold, insights, silver
from cellflow.plans.tables import Silver
from cellflow.sources.tables import read_table

TS = datetime(2024, 1, 1)
SERVICES = ["data", "international", "roaming", "sms", "voice"]


def _staging(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, contracted_services string")


def _service_tables(spark, rows):
    staging = _staging(spark, rows)
    services = silver.services(staging, TS)
    sets = silver.customer_service_sets(staging, services)
    groups_sets = silver.service_sets(sets)
    groups = silver.service_groups(groups_sets, services, TS)
    cmap = silver.customer_service_map(sets, groups_sets, TS)
    return services, groups_sets, groups, cmap


def test_service_golden_ids(spark):
    subsets = [c for k in range(1, 5) for c in combinations(SERVICES, k)]
    rows = [(i, "{" + ",".join(s) + "}") for i, s in enumerate(subsets)]
    services, sets, groups, cmap = _service_tables(spark, rows)
    assert [(r.service_id, r.service) for r in services.orderBy("service_id").collect()] == list(enumerate(SERVICES, 1))
    ids = {r.service_ids_str: r.service_group_id for r in sets.collect()}
    assert len(ids) == 30
    expected = {"1": 1, "1,2": 2, "1,2,3": 3, "1,2,3,4": 4, "1,2,5": 8, "1,5": 15, "3": 24}
    assert {k: ids[k] for k in expected} == expected
    assert sorted(ids.values()) == list(range(1, 31))


def test_service_lists(spark):
    # Made-up service lists, some deliberately malformed.
    rows = [(1, "{voice,sms,sms}"), (2, "{sms, voice}"), (3, "data"), (4, "{data,,sms}"), (5, "{}"), (6, ""), (7, None)]
    services, sets, groups, cmap = _service_tables(spark, rows)
    assert [r.service for r in services.orderBy("service_id").collect()] == ["", "data", "sms", "voice"]
    by_customer = {r.customer_id: r.service_ids_str for r in cmap.collect()}
    names = {r.service_id: r.service for r in services.collect()}
    decoded = {c: [names[int(i)] for i in s.split(",")] for c, s in by_customer.items()}
    assert decoded == {1: ["sms", "voice"], 2: ["sms"], 3: ["data"], 4: ["", "data", "sms"]}


def test_dense_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).cast("string").alias("k")).distinct()
    out = dense_ids(df, ["k"], "kid", partitions=7).collect()
    got = sorted((r.kid, r.k) for r in out)
    assert [i for i, _ in got] == list(range(1, len(got) + 1))
    assert [k for _, k in got] == sorted(k for _, k in got)


@pytest.fixture(scope="module")
def four_customers(spark, tiny):
    # Four made-up customers and their made-up payments.
    cust = spark.createDataFrame(
        [
            (1, 24, Decimal("10"), 399, "active"),
            (2, 25, Decimal("20"), 399, "active"),
            (3, 60, Decimal("60"), 850, "inactive"),
            (4, None, None, None, None),
        ],
        "customer_id bigint, age int, monthly_bill_usd decimal(18,6), credit_score int, status string",
    ).withColumns({"plan_type": F.lit("prepago"), "operator": F.lit("claro"), "registration_date": F.lit(None).cast("date"),
                   "location_id": F.lit(None).cast("bigint"), "device_id": F.lit(None).cast("bigint")})
    pay = spark.createDataFrame(
        [(1, "paid"), (1, "failed"), (1, "pending"), (2, " paid "), (3, None), (3, "success")], "customer_id bigint, status string"
    ).withColumns({"date": F.lit(None).cast("date"), "amount": F.lit(None).cast("decimal(18,6)")})
    empty = spark.createDataFrame([], "x int")
    s = Silver(empty, empty, empty, cust, empty, empty, empty, pay)
    return s, read_table(spark, tiny, "score_bands")


def _report(name, s, bands):
    return gold.BUILDERS[name](s, bands, TS).drop("report_generated_at").collect()


def test_report_fixtures(four_customers):
    s, bands = four_customers
    assert [(r.plan_type, r.arpu) for r in _report("arpu_by_plan_type", s, bands)] == [("prepago", 30.0)]
    seg = {r.age_segment: (r.customer_count, r.total_revenue) for r in _report("highest_revenue_segment", s, bands)}
    assert seg == {"60+": (1, Decimal("60")), "25-34": (1, Decimal("20")), "18-24": (1, Decimal("10"))}
    assert {r.credit_segment: r.customer_count for r in _report("credit_score_segmentation", s, bands)} == {"less than 400": 2, "Unknown": 2}
    (issues,) = _report("payment_issues_percentage", s, bands)
    assert (issues.total_customers, issues.customers_with_issues, issues.percentage_with_issues) == (4, 1, 25.0)
    assert [r.customer_id for r in _report("customers_with_pending_payments", s, bands)] == [1]
    corr = {r.credit_segment: (r.avg_failure_rate, r.customer_count) for r in _report("credit_score_payments_correlation", s, bands)}
    assert corr == {"Low": (pytest.approx(83.335), 2), "Unknown": (0.0, 1)}
    status = {r.status: (r["count"], r.percentage) for r in _report("customer_status_distribution", s, bands)}
    assert status == {"active": (2, Decimal("50.00")), "inactive": (1, Decimal("25.00")), None: (1, Decimal("25.00"))}
    (mm,) = _report("mean_median_revenue_comparison", s, bands)
    assert (mm.mean_revenue, mm.median_revenue, mm.user_count) == (30.0, 20.0, 4)


def test_payment_issues_on_empty_input(spark, four_customers):
    s, bands = four_customers
    empty_customers = s.customers.limit(0)
    s2 = Silver(s.staging, s.locations, s.devices, empty_customers, s.services, s.service_groups, s.customer_map, s.payments.limit(0))
    (row,) = _report("payment_issues_percentage", s2, bands)
    assert (row.total_customers, row.customers_with_issues, row.percentage_with_issues) == (0, 0, None)


def test_percent_rounding_from_exact_quotient(spark):
    from cellflow.functions.numbers import percent

    got = spark.range(1).select(percent(F.lit(23), F.lit(160)).alias("p")).first().p
    assert got == Decimal("14.38")


def test_frequent_sets_match_brute_force(spark):
    # Made-up holdings: 40 customers over a few service combinations.
    combos = ["{data}", "{data,sms}", "{data,sms,voice}", "{sms,voice}", "{roaming}"]
    rows = [(i, combos[i % len(combos)] if i % 7 else combos[2]) for i in range(40)]
    services, sets, groups, cmap = _service_tables(spark, rows)
    empty = spark.createDataFrame([], "x int")
    s = Silver(empty, empty, empty, empty, services, groups, cmap, empty)
    got = {r.service_ids_str: r.n_customers for r in insights.frequent_service_sets(s, 0.2).collect()}
    holdings = [set(map(int, r.service_ids_str.split(","))) for r in cmap.collect()]
    ids = sorted({i for h in holdings for i in h})
    expected = {}
    for k in range(1, len(ids) + 1):
        for sub in combinations(ids, k):
            n = sum(1 for h in holdings if set(sub) <= h)
            if n >= 0.2 * len(holdings):
                expected[",".join(map(str, sub))] = n
    assert got == expected


def test_exact_median_matches_numpy(spark):
    import random

    import numpy as np

    from cellflow.operators.quantiles import exact_median

    rng = random.Random(11)
    rows = []
    for g, n in [("a", 1), ("b", 2), ("c", 7), ("d", 5000), (None, 30)]:
        rows += [(g, float(rng.randint(0, 300)) if rng.random() > 0.1 else None) for _ in range(n)]
    rows += [("e", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "x", accuracy=100).collect()}
    for g in {r[0] for r in rows}:
        vals = [x for k, x in rows if k == g and x is not None]
        assert got[g] == (float(np.median(vals)) if vals else None), g


def test_payment_recovery(spark):
    # Made-up payment histories.
    from datetime import date as d

    from cellflow.plans.insights import payment_recovery

    rows = [
        (1, d(2024, 1, 1), "failed"), (1, d(2024, 1, 1), "paid"), (1, d(2024, 1, 5), " PAID "),
        (1, d(2024, 2, 1), "declined"), (2, d(2024, 1, 1), "failed"), (2, None, "paid"), (3, d(2024, 1, 1), "paid"),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, date date, status string")
    got = {r.customer_id: (r.n_failures, r.n_recovered, r.avg_days_to_recover, r.max_days_to_recover) for r in payment_recovery(df).collect()}
    assert got == {1: (2, 1, 4.0, 4), 2: (1, 0, None, None)}
