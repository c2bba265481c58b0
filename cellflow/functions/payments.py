"""Reading payment-history text.

A history is usable only when the untrimmed text starts with '[' and ends with
']' and, after every single quote becomes a double quote, parses as JSON. Each
element that is an object holding the keys date, status and amount is one
payment, unless the amount is JSON null, a negative number, or a string not
made only of digits and dots. Parsing uses Spark's variant type, so mixed
element types and duplicate keys (the last wins) are handled without a schema.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellflow.functions.dates import iso_or_compact_date

# Payment statuses that count as a successful payment.
OK_STATUSES = ("paid", "completed", "success")

_BRACKETED = r"(?s)^\[.*\]\z"
_DIGITS_AND_DOTS = r"^[0-9.]+\z"


def is_bracketed(text: Column) -> Column:
    return text.rlike(_BRACKETED)


def parsed_history(text: Column) -> Column:
    """The history as a variant, or NULL when it is not a bracketed valid JSON text."""
    json = F.replace(text, F.lit("'"), F.lit('"'))
    # The parser stops after the first value; only a single whole value parses inside both an array and an object.
    whole = F.try_parse_json(F.concat(F.lit("["), json, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"v":'), json, F.lit("}"))
    ).isNotNull()
    return F.when(is_bracketed(text) & whole, F.try_parse_json(json))


def history_problem(text: Column) -> Column:
    """'not_a_list', 'invalid_json' or NULL (readable, including '[]'); NULL text gives NULL."""
    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(~is_bracketed(text), F.lit("not_a_list"))
        .when(parsed_history(text).isNull(), F.lit("invalid_json"))
    )


def history_elements(text: Column) -> Column:
    """Array of the history's elements as variants (NULL when unusable)."""
    return F.try_variant_get(parsed_history(text), "$", "array<variant>")


def entry_struct(e: Column) -> Column:
    """One element as a struct(keep, date, status, amount); ``keep`` says whether it is a payment."""
    has_keys = (
        F.try_variant_get(e, "$.date", "variant").isNotNull()
        & F.try_variant_get(e, "$.status", "variant").isNotNull()
        & F.try_variant_get(e, "$.amount", "variant").isNotNull()
    )
    amount_v = F.try_variant_get(e, "$.amount", "variant")
    kind = F.schema_of_variant(amount_v)
    amount_text = F.try_variant_get(e, "$.amount", "string")
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")
    number_value = F.try_variant_get(e, "$.amount", "decimal(18,6)")
    double_value = F.try_variant_get(e, "$.amount", "double")
    amount_ok = F.when(is_number, double_value >= 0).when(
        kind == "STRING", amount_text.rlike(_DIGITS_AND_DOTS)
    ).otherwise(F.lit(False))
    amount = F.when(is_number, number_value).otherwise(
        amount_text.try_cast("decimal(18,6)")
    )
    return F.struct(
        F.coalesce(has_keys & amount_ok, F.lit(False)).alias("keep"),
        iso_or_compact_date(F.try_variant_get(e, "$.date", "string")).alias("date"),
        F.try_variant_get(e, "$.status", "string").alias("status"),
        amount.alias("amount"),
    )


def is_ok_status(status: Column) -> Column:
    """Trimmed, lower-cased status is a success."""
    return F.lower(F.trim(status)).isin(*OK_STATUSES)


def is_issue_status(status: Column) -> Column:
    """Trimmed, lower-cased status is non-NULL and not a success (pending and unknown words count)."""
    return status.isNotNull() & ~is_ok_status(status)


def is_failed_untrimmed(status: Column) -> Column:
    """Lower-cased but untrimmed status is non-NULL and not a success (so ' paid ' fails)."""
    return status.isNotNull() & ~F.lower(status).isin(*OK_STATUSES)
