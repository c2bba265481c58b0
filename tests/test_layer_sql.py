"""Silver tables and gold reports compared with their SQL statement, run by DuckDB."""

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from cellflow.jobs.sql_statements import payment_entries_sql, sql_statements
from cellflow.plans import report_queries as rq
from cellflow.plans.lake import Lakehouse

TABLES = ["customer_records", "status_synonyms", "category_rules", "city_countries", "score_bands"]
RUN_COLUMNS = {"processed_at", "report_generated_at"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def setup(request, spark, data_root):
    src = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    con.execute(f"CREATE TABLE staging AS {rq.staging_sql(sql_statements()['category_mapping_audit'])}")
    con.execute(f"CREATE TABLE payments AS {payment_entries_sql()}")
    return Lakehouse(spark, src), con


def _spark_rows(df):
    cols = [c for c in df.columns if c not in RUN_COLUMNS]
    return [tuple(r) for r in df.select(*cols).collect()]


def test_staging(setup):
    lake, con = setup
    assert _bag(_spark_rows(lake.silver().staging)) == _bag(con.execute("SELECT * FROM staging").fetchall())


@pytest.mark.parametrize("name,sql", [("locations", rq.LOCATIONS), ("devices", rq.DEVICES), ("customers", rq.CUSTOMERS),
                                      ("services", rq.SERVICES), ("service_groups", rq.SERVICE_GROUPS),
                                      ("customer_map", rq.CUSTOMER_MAP)])
def test_silver_tables(setup, name, sql):
    lake, con = setup
    assert _bag(_spark_rows(getattr(lake.silver(), name))) == _bag(con.execute(sql).fetchall())


def test_payment_entries(setup):
    lake, con = setup
    assert _bag(_spark_rows(lake.silver().payments)) == _bag(con.execute(payment_entries_sql()).fetchall())


@pytest.mark.parametrize("name", sorted(rq.GOLD))
def test_gold_reports(setup, name):
    lake, con = setup
    assert _bag(_spark_rows(lake.report(name))) == _bag(con.execute(rq.GOLD[name]).fetchall())
