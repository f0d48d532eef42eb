"""Calendar and time-of-day expressions.

All of them read wall-clock fields of TIMESTAMP_NTZ or DATE values, so the
session time zone never shifts a result. Names are English whatever the
locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

# Full English weekday names, Monday first (ISO day 1 to 7).
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def date_key(c: Column) -> Column:
    """Integer yyyymmdd of a date or wall-clock timestamp."""
    d = c.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c: Column) -> Column:
    """The date of a yyyymmdd integer key."""
    k = c.cast("int")
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def time_of_day(c: Column) -> Column:
    """'HH:MM:SS' of a wall-clock timestamp; the fraction is dropped."""
    return F.format_string("%02d:%02d:%02d", F.hour(c), F.minute(c), F.second(c))


def time_of_day_micros(c: Column) -> Column:
    """Microseconds from midnight to a wall-clock timestamp, fraction included."""
    whole = F.hour(c).cast("long") * 3600 + F.minute(c) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def iso_day(c: Column) -> Column:
    """ISO weekday, 1 for Monday to 7 for Sunday."""
    return (F.weekday(c) + 1).cast("int")


def month_name(c: Column) -> Column:
    """Full English month name of a date (null for null)."""
    return F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(c)))


def day_name(c: Column) -> Column:
    """Full English weekday name of a date (null for null)."""
    return F.when(c.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), iso_day(c)))


def quarter_label(c: Column) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(c).cast("string"))


def iso_week(c: Column) -> Column:
    """ISO-8601 week number (1-53); the year stays the calendar year."""
    return F.weekofyear(c).cast("int")


def year_start(year: Column) -> Column:
    """1 January of a year."""
    return F.make_date(year.cast("int"), F.lit(1), F.lit(1))


def year_end(year: Column) -> Column:
    """31 December of a year."""
    return F.make_date(year.cast("int"), F.lit(12), F.lit(31))
