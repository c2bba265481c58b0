"""Cleaning steps for the raw customer feed.

Each step is a pure DataFrame -> DataFrame function over named columns; the
defaults are the feed's column names. Steps never drop rows except
``drop_null_keys``, and never validate beyond the rule they implement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.dates import leading_ymd_date, registration_date
from cellflow.functions.numbers import age_in_range, round_half_even_int, to_money
from cellflow.functions.text import norm, title_case, trim_spaces
from cellflow.operators.lookups import bounded_rows, lookup

MONEY_COLUMNS = ("monthly_data_gb", "monthly_bill_usd", "credit_limit", "data_usage_current_month")


def drop_null_keys(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keep only rows whose key is present: the staging layer's one row filter."""
    return df.where(F.col(key).isNotNull())


def clean_names(df: DataFrame, columns=("first_name", "last_name")) -> DataFrame:
    """Trim and title-case names, capitalizing after apostrophes, hyphens and spaces."""
    return df.withColumns({c: title_case(F.col(c)) for c in columns})


def clean_contact_fields(
    df: DataFrame,
    lower_columns=("email", "device_model", "contracted_services"),
    trim_columns=("phone_number",),
) -> DataFrame:
    """Lower-case and trim email, device model and service list; trim only the phone."""
    changes = {c: norm(F.col(c)) for c in lower_columns}
    changes.update({c: trim_spaces(F.col(c)) for c in trim_columns})
    return df.withColumns(changes)


def clean_age(df: DataFrame, column: str = "age", out_col: str | None = None, lo: int = 18, hi: int = 110) -> DataFrame:
    """Integer age within [lo, hi] (tested before rounding), else NULL; the row stays."""
    return df.withColumn(out_col or column, age_in_range(F.col(column), lo, hi))


def clean_numeric_types(df: DataFrame, money_columns=MONEY_COLUMNS, score_column: str = "credit_score") -> DataFrame:
    """Money and volume text to decimal(18,6); the credit score rounded half to even to an integer.

    Coordinates are already doubles and pass through; nothing is range-checked.
    """
    changes = {c: to_money(F.col(c)) for c in money_columns}
    changes[score_column] = round_half_even_int(F.col(score_column))
    return df.withColumns(changes)


def clean_registration_date(df: DataFrame, column: str = "registration_date", out_col: str | None = None) -> DataFrame:
    return df.withColumn(out_col or column, registration_date(F.col(column)))


def clean_last_payment_date(df: DataFrame, column: str = "last_payment_date", out_col: str | None = None) -> DataFrame:
    return df.withColumn(out_col or column, leading_ymd_date(F.col(column)))


def clean_status(df: DataFrame, synonyms: DataFrame, column: str = "status", out_col: str | None = None) -> DataFrame:
    """Map Spanish and English synonyms exactly after normalization; blank gives NULL.

    Unknown words pass through normalized.
    """
    pairs = [(r["raw_value"], r["status"]) for r in bounded_rows(synonyms.select("raw_value", "status"))]
    v = norm(F.col(column))
    mapped = F.coalesce(lookup(v, pairs), F.when(v != "", v))
    return df.withColumn(out_col or column, mapped)


def country_from_city(
    df: DataFrame, city_countries: DataFrame, city: str = "city", country: str = "country", out_col: str | None = None
) -> DataFrame:
    """A known (cleaned) city decides the country; a missing or blank city clears it."""
    pairs = [(r["city"], r["country"]) for r in bounded_rows(city_countries.select("city", "country"))]
    known = lookup(F.col(city), pairs)
    result = (
        F.when(known.isNotNull(), known)
        .when(F.col(city).isNull() | (F.col(city) == ""), F.lit(None).cast("string"))
        .otherwise(F.col(country))
    )
    return df.withColumn(out_col or country, result)
