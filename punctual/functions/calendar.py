"""Calendar and clock-time expressions over the flight columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(date: Column | str) -> Column:
    """Upper-case English day name, MONDAY to SUNDAY; null for a null date.

    `EEEE` formats the full name on the proleptic Gregorian calendar; it stays
    a JVM expression inside whole-stage code generation."""
    return F.upper(F.date_format(_col(date), "EEEE"))


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date; null for a null date."""
    return F.trunc(_col(date), "month")


def departure_hour(clock: Column | str) -> Column:
    """Hour of an `hhmm` clock time: 2400 is midnight, hour 0.  Values outside
    0..2400, or whose minutes exceed 59, give null."""
    c = _col(clock)
    valid = c.between(0, 2400) & ((c % 100) <= 59)
    return F.when(valid, ((c / 100).cast("int") % 24)).cast("int")


def minute_of_day(clock: Column | str) -> Column:
    """Minutes from midnight of an `hhmm` clock time; 2400 is the day's end."""
    c = _col(clock)
    return ((c / 100).cast("int") * 60 + c % 100).cast("int")
