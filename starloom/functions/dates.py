"""Date expressions. All are independent of the session time zone for ``DATE`` and ``TIMESTAMP_NTZ`` inputs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import as_column

_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
_ISO_DAY = rf"\A *((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[ T]{_TIME})? *\z"


def parse_date(value: Column | str) -> Column:
    """Parse a date, timestamp, or ``yyyy-MM-dd`` string with an optional time as a date; otherwise return null.

    A plain cast would also accept ``2020``, ``2020-1-5`` and dates with arbitrary trailing text.
    """
    return F.regexp_extract(as_column(value).cast("string"), _ISO_DAY, 1).try_cast(
        "date"
    )


def to_day(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def midnight(day: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def in_date_range(timestamp: Column | str, start: date, end: date) -> Column:
    """Check whether the timestamp is in the inclusive date range. Avoids a cast to allow Parquet predicate pushdown."""
    return (as_column(timestamp) >= midnight(start)) & (
        as_column(timestamp) < midnight(end + timedelta(days=1))
    )


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer."""
    day = to_day(timestamp)
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(to_day(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.substring(to_day(timestamp).cast("string"), 1, 7)


def year_label(timestamp: Column | str) -> Column:
    """Return the year as the first four characters of the ``yyyy-MM-dd`` date string."""
    return F.substring(to_day(timestamp).cast("string"), 1, 4)


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Return the calendar attributes that reports group by, with full English weekday and month names."""
    return {
        "day_of_month": F.dayofmonth(day),
        "day_of_week": F.date_format(day, "EEEE"),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.quarter(day),
        "year": F.year(day),
    }


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return exact wall-clock seconds as a decimal. ``timestampdiff`` would apply the session time zone's DST rules."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
