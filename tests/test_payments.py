from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from cellflow.functions.payments import history_problem
from cellflow.plans import silver

BASE = '[{"date":"2024-01-05","status":"paid","amount":40.5}]'
TS = datetime(2024, 1, 1)


def _payments(spark, histories):
    rows = [(i, h) for i, h in enumerate(histories)]
    staging = spark.createDataFrame(rows, "customer_id bigint, payment_history string")
    out = silver.payment_history(staging, TS)
    return sorted((r.customer_id, r.date, r.status, r.amount) for r in out.collect())


def test_payment_entries(spark):
    # Payment histories are made up for the test, one deliberately broken variant per case.
    one = (date(2024, 1, 5), "paid", Decimal("40.500000"))
    cases = [
        (BASE, [one]),
        (BASE.replace('"', "'"), [one]),
        (BASE.replace("40.5", '"40.5"'), [one]),
        ('[\n{"date":"2024-01-05",\n"status":"paid","amount":40.5}\n]', [one]),
        ('[{"date":"2024-01-05","status":"paid","amount":40.5},{"date":"2024-01-05","status":"paid","amount":40.5}]', [one, one]),
        ('[{"date":"2024-01-05","status":"paid","amount":40.5}, 5]', [one]),
        ('[{"date":"2024-01-05","status":null,"amount":40.5}]', [(date(2024, 1, 5), None, Decimal("40.500000"))]),
        ('[{"date":null,"status":"paid","amount":40.5}]', [(None, "paid", Decimal("40.500000"))]),
        ('[{"date":"2024-01-05","amount":40.5}]', []),
        ('[{"date":"2024-01-05","status":"paid","amount":-5}]', []),
        ('[{"date":"2024-01-05","status":"paid","amount":""}]', []),
        ('[{"date":"2024-01-05","status":"paid","amount":"unknown"}]', []),
        ('[{"date":"2024-01-05","status":"paid","amount":null}]', []),
        ('[{"date":"2024-01-05","status":"paid","amount":"1.2.3"}]', [(date(2024, 1, 5), "paid", None)]),
        ('[{"date":"20240105","status":"paid","amount":40.5}]', [one]),
        ("[]", []), ("None", []), (None, []), ('{"date":"2024-01-05","status":"paid","amount":40.5}', []),
        (" " + BASE, []), ("[oops]", []),
        ('[{"date":"2024-01-05","status":"x","amount":1,"status":"paid","amount":40.5}]', [one]),
    ]
    for history, expected in cases:
        got = [(d, s, a) for _, d, s, a in _payments(spark, [history])]
        assert got == expected, history


def test_history_problem(spark):
    df = spark.createDataFrame([(h,) for h in ["[]", "None", "nan", " [1]", "[oops]", "{\"a\":1}", None, "['x']"]], "h string")
    got = [r[0] for r in df.select(history_problem(F.col("h"))).collect()]
    assert got == [None, "not_a_list", "not_a_list", "not_a_list", "invalid_json", "not_a_list", None, None]
