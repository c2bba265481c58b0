from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellflow.functions.phonetic import python_sound_code, sound_code
from cellflow.operators import cleaning
from cellflow.operators.categories import compile_rules, fuzzy_field
from cellflow.sources.tables import RuleTables
from tests.helpers import column_values, feed_rows


def _one_column(spark, col, values):
    return feed_rows(spark, [{col: v} for v in values])


def test_names_title_case(spark):
    # Names are made up for the test.
    df = cleaning.clean_names(_one_column(spark, "first_name", [" aNA ", "o'neil", "JEAN-LUC", "ÁNGEL", "de la cruz", "", None]))
    assert column_values(df, "first_name") == ["Ana", "O'Neil", "Jean-Luc", "Ángel", "De La Cruz", "", None]


def test_names_laws(spark):
    raw = ["  mIxEd-case o'name ", "x.y z", "ñandú 2nd"]
    once = cleaning.clean_names(_one_column(spark, "first_name", raw))
    twice = cleaning.clean_names(once)
    assert column_values(once, "first_name") == column_values(twice, "first_name")
    assert [v.lower() for v in column_values(once, "first_name")] == [v.strip(" ").lower() for v in raw]


def test_contact_fields(spark):
    # Contact details are made up for the test.
    df = feed_rows(spark, [{"email": " A@Example.COM ", "phone_number": " 555 0100 ", "device_model": " Orbit X ", "contracted_services": " {SMS,Data} "}])
    row = cleaning.clean_contact_fields(df).first()
    assert (row.email, row.phone_number, row.device_model, row.contracted_services) == ("a@example.com", "555 0100", "orbit x", "{sms,data}")


def test_age(spark):
    values = ["18", "24.5", "110", "17.6", "110.4", "-3", "abc", "veinte", "", None, " 30 ", "2.5e1"]
    df = cleaning.clean_age(_one_column(spark, "age", values))
    assert column_values(df, "age") == [18, 25, 110, None, None, None, None, None, None, None, 30, 25]


def test_numeric_types(spark):
    bills = ["-5", "n/a", "", "unknown", "12,50", "1.2.3", "$45.00", "1e3", " 12.5 ", "0.0000005"]
    df = feed_rows(spark, [{"monthly_bill_usd": b, "credit_score": s} for b, s in zip(bills, [700.5, 701.5, None, 1e12, 650.0, 1.5, 2.5, 0.4, 899.5, 900.0])])
    out = cleaning.clean_numeric_types(df)
    assert column_values(out, "monthly_bill_usd") == [
        Decimal("-5"), None, None, None, None, None, None, Decimal("1000"), Decimal("12.5"), Decimal("0.000001")
    ]
    assert column_values(out, "credit_score") == [700, 702, None, None, 650, 2, 2, 0, 900, 900]


def test_registration_dates(spark):
    values = ["2024-03-05", "20240305", "2024-03-05T23:00:00-05:00", "05-03-2024", "25-03-2024", "03-25-2024",
              "05/03/2024", " 2024-03-05", "2024-02-30", "2024-3-5", "", None]
    df = cleaning.clean_registration_date(_one_column(spark, "registration_date", values))
    d = date(2024, 3, 5)
    assert column_values(df, "registration_date") == [d, d, d, d, date(2024, 3, 25), date(2024, 3, 25)] + [None] * 6


def test_last_payment_date(spark):
    values = ["2024-1-5", "2024-01-05T10:00:00", "never", "2024-02-30", " 2024-01-05", "", None]
    df = cleaning.clean_last_payment_date(_one_column(spark, "last_payment_date", values))
    assert column_values(df, "last_payment_date") == [date(2024, 1, 5), date(2024, 1, 5), None, None, None, None, None]


def test_status(spark, tiny):
    refs = RuleTables(spark, tiny)
    values = [" ACTIVO ", "válido", "invalid", "suspendido", "invalido", "valido", " ", None]
    df = cleaning.clean_status(_one_column(spark, "status", values), refs.status_synonyms)
    assert column_values(df, "status") == ["active", "active", "inactive", "suspended", "invalido", "valido", None, None]


@pytest.mark.parametrize(
    "field,cases",
    [
        ("country", {" PERU ": "peru", "ar": "peru", "mexcio": "mexico", "chilw": "chile", "col": "chile", "cuba": "chile", "Brasil": "brasil", "": ""}),
        ("city", {"CDMX": "ciudad de mexico", "bogta": "bogota", "cartagena": "cordoba", "leon": "lima", "Monterrey": "monterrey", "": ""}),
        ("operator", {"won": "wom", "clar": "claro", "tgo": "tigo", "mov": "movistar", "Entel": "entel"}),
        ("plan_type", {"pre": "prepago", "pospago": "prepago", "pos": "pospago", "postpago": "pospago", "ctrl": "control", "VIP": "vip"}),
        ("device_brand", {"aple": "apple", "samsun": "samsung", "xiami": "xiaomi", "hauwei": "huawei", "Nokia": "nokia"}),
    ],
)
def test_fuzzy_examples(spark, tiny, field, cases):
    refs = RuleTables(spark, tiny)
    raw = list(cases) + [None]
    df = fuzzy_field(_one_column(spark, field, raw), field, refs.category_rules)
    assert column_values(df, field) == list(cases.values()) + [None]


def test_sound_code_matches_plain_python(spark):
    # Made-up words for the test, covering leading digits, accents, H/W separators and short words.
    words = ["ashcraft", "1abc", "Ñandu", "tymczak", "pfister", "honeyman", "", "a", "éclair", "x-men", "WHW", "robert", "rupert"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(sound_code(F.col("w"))).collect()]
    assert got == [python_sound_code(w) for w in words]
    assert python_sound_code("ashcraft") == "A226"


def test_first_rule_wins_over_better_later_rule(spark, tiny):
    compiled = compile_rules(RuleTables(spark, tiny).category_rules)
    prepago, pospago = compiled["plan_type"][0], compiled["plan_type"][1]
    assert python_sound_code("pospago") == pospago[0]
    assert sum(a == b for a, b in zip(python_sound_code("pospago"), prepago[0])) >= prepago[2]


def test_country_from_city(spark, tiny):
    refs = RuleTables(spark, tiny)
    df = feed_rows(spark, [{"city": "lima", "country": "chile"}, {"city": "monterrey", "country": "mexico"},
                           {"city": None, "country": "peru"}, {"city": "", "country": "peru"}])
    out = cleaning.country_from_city(df, refs.city_countries)
    assert column_values(out, "country") == ["peru", "mexico", None, None]


def test_drop_null_keys(spark):
    df = feed_rows(spark, [{"customer_id": 1}, {"customer_id": None}, {"customer_id": 2}])
    assert cleaning.drop_null_keys(df).count() == 2


def test_latest_first_ignores_session_time_zone(spark):
    from datetime import datetime

    from cellflow.operators.dedup import keep_latest

    # Two loads an hour apart across a daylight-saving gap in the session zone.
    rows = [(1, "b", datetime(2024, 3, 10, 2, 30)), (1, "a", datetime(2024, 3, 10, 3, 10))]
    df = spark.createDataFrame(rows, "customer_id bigint, record_uuid string, ingestion_timestamp timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = keep_latest(df, columns=["record_uuid", "ingestion_timestamp"]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got.record_uuid == "a"


def test_best_match_option(spark, tiny):
    from cellflow.functions.text import norm
    from cellflow.operators.categories import canonical_expr

    compiled = compile_rules(RuleTables(spark, tiny).category_rules)
    df = spark.createDataFrame([("pospago",), ("pre",), ("VIP",)], "v string")
    v = norm(F.col("v"))
    first = canonical_expr(v, sound_code(v), compiled["plan_type"])
    best = canonical_expr(v, sound_code(v), compiled["plan_type"], match="best")
    rows = df.select(first.alias("first"), best.alias("best")).collect()
    assert [(r.first, r.best) for r in rows] == [("prepago", "pospago"), ("prepago", "prepago"), ("vip", "vip")]


def test_service_sets_can_strip_whitespace(spark):
    from datetime import datetime

    from cellflow.plans import silver

    staging = spark.createDataFrame([(1, "{sms, voice}")], "customer_id bigint, contracted_services string")
    services = silver.services(staging, datetime(2024, 1, 1))
    assert silver.customer_service_sets(staging, services).first().service_ids_str == "1"
    assert silver.customer_service_sets(staging, services, strip_whitespace=True).first().service_ids_str == "1,2"
