"""Numeric parsing of feed text."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, surrounding white space allowed.
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

MONEY_TYPE = "decimal(18,6)"
AGE_TYPE = "decimal(38,35)"  # keeps 35 places, so that the range test sees the value before rounding


def parse_number(c: Column, kind: str) -> Column:
    """Number text as a decimal, rounded once; NULL for anything else ('n/a', '12,50', '1.2.3', '$45')."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(kind))


def to_money(c: Column) -> Column:
    """Number text as decimal(18,6), rounded half away from zero; NULL when not a number or too large."""
    return parse_number(c, MONEY_TYPE)


def age_in_range(c: Column, lo: int = 18, hi: int = 110) -> Column:
    """Integer age: the number, tested inclusively against [lo, hi] before rounding half away from zero."""
    value = parse_number(c, AGE_TYPE)
    return F.when(value.between(lo, hi), F.round(value, 0).try_cast("int"))


def round_half_even_int(c: Column) -> Column:
    """Round a double half to even and make it an integer (NULL when it does not fit)."""
    return F.bround(c, 0).try_cast("int")


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole in exact decimal arithmetic, rounded half away from zero to ``scale`` places."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"), whole.cast("decimal(20,0)"))
    return F.round(ratio, scale).cast(f"decimal(38,{scale})")


def rounded_mean(c: Column, scale: int = 2) -> Column:
    """Aggregate: the mean of a decimal(18,6) column, rounded half away from zero once, from the exact sum and count."""
    total, n = F.sum(c), F.count(c).cast("decimal(19,0)")
    units = (F.abs(total) * 1_000_000).cast("decimal(38,0)")
    step = n * (2 * 10 ** (6 - scale))  # twice the units of one last place, over all values
    places = F.call_function("div", units * 2 + step / 2, step)
    return (F.signum(total).cast("decimal(1,0)") * places * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")
