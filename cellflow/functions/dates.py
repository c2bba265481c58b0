"""Date parsing of feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^\d{4}-\d{2}-\d{2}\z"
_COMPACT_DAY = r"^\d{8}\z"
_ISO_WITH_TIME = r"^\d{4}-\d{2}-\d{2}T"
_DAY_FIRST_OR_MONTH_FIRST = r"^\d{2}-\d{2}-\d{4}\z"
_YMD_PREFIX = r"^(\d{4})-(\d{1,2})-(\d{1,2})"


def registration_date(c: Column) -> Column:
    """Parse a date whose format is chosen by the text's shape; the text is not trimmed.

    ``dddd-dd-dd`` is year-month-day, ``dddddddd`` is yyyymmdd, ``dddd-dd-ddT...``
    uses its first ten characters, and ``dd-dd-dddd`` is month-day-year when the
    first part is at most 12 and the second above 12, else day-month-year.
    Anything else, or a date that does not exist, is NULL.
    """
    first = F.substring(c, 1, 2).try_cast("int")
    second = F.substring(c, 4, 2).try_cast("int")
    return (
        F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(_COMPACT_DAY), F.try_to_date(c, "yyyyMMdd"))
        .when(c.rlike(_ISO_WITH_TIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))
        .when(
            c.rlike(_DAY_FIRST_OR_MONTH_FIRST),
            F.when((first <= 12) & (second > 12), F.try_to_date(c, "MM-dd-yyyy")).otherwise(
                F.try_to_date(c, "dd-MM-yyyy")
            ),
        )
    )


def leading_ymd_date(c: Column) -> Column:
    """Year-month-day at the start of the text (unpadded parts allowed, the rest ignored)."""
    year = F.regexp_extract(c, _YMD_PREFIX, 1)
    month = F.regexp_extract(c, _YMD_PREFIX, 2)
    day = F.regexp_extract(c, _YMD_PREFIX, 3)
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(c.rlike(_YMD_PREFIX), F.try_to_date(text, "yyyy-MM-dd"))


def iso_or_compact_date(c: Column) -> Column:
    """``yyyy-mm-dd`` or ``yyyymmdd`` text as a date, else NULL."""
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd")).when(
        c.rlike(_COMPACT_DAY), F.try_to_date(c, "yyyyMMdd")
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz, computed without any time zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60 + F.second(ts).cast("long")
    micros = F.date_format(ts, "SSSSSS").cast("long")
    return days * F.lit(86_400_000_000) + seconds * F.lit(1_000_000) + micros


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")
