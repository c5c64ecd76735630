"""Strict parsing of date and timestamp text, and week buckets.

A text parses only when the whole value matches one accepted layout and names
a real calendar instant.  Layouts are checked with anchored regular
expressions and the parts are assembled with ``try_make_timestamp_ntz``, so
impossible dates (``2025-02-30``), out-of-range fields and surrounding blanks
give NULL, independently of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a payment date (whole text, no trimming; unlike $, \z does not pass a final line break):
#   yyyy-MM-dd HH:mm:ss, yyyy-MM-dd, M/d/yyyy (month and day of one or two digits)
ISO_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _assemble(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    # make_timestamp rolls second 60 into the next minute; a strict parse rejects it.
    ts = F.try_make_timestamp_ntz(
        year.cast("int"), month.cast("int"), day.cast("int"), hour.cast("int"), minute.cast("int"), second.cast("decimal(8,6)")
    )
    return F.when(second.cast("int") <= 59, ts)


def parse_iso_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; NULL when it does not parse."""
    return F.when(
        text.rlike(ISO_DATETIME),
        _assemble(
            F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2),
            F.substring(text, 12, 2), F.substring(text, 15, 2), F.substring(text, 18, 2),
        ),
    )


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as a ``date``; NULL when it does not parse."""
    zero = F.lit("0")
    return F.when(
        text.rlike(ISO_DATE),
        _assemble(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2), zero, zero, zero),
    ).cast("date")


def parse_payment_timestamp(text: Column) -> Column:
    """Timestamp of a payment date in any accepted layout (midnight for date-only)."""
    zero = F.lit("0")
    date_only = _assemble(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2), zero, zero, zero)
    us = _assemble(
        F.split_part(text, F.lit("/"), F.lit(3)), F.split_part(text, F.lit("/"), F.lit(1)),
        F.split_part(text, F.lit("/"), F.lit(2)), zero, zero, zero,
    )
    return (
        F.when(text.rlike(ISO_DATETIME), parse_iso_datetime(text))
        .when(text.rlike(ISO_DATE), date_only)
        .when(text.rlike(US_DATE), us)
    )


def hour_start(value: Column) -> Column:
    """A wall-clock timestamp truncated to its hour, built from its own fields.

    Truncating through ``date_trunc`` would pass the value through the session
    time zone, which moves wall times that fall in a daylight-saving gap.
    """
    return F.make_timestamp_ntz(
        F.year(value), F.month(value), F.dayofmonth(value), F.hour(value), F.lit(0), F.lit(0)
    )


def week_start(value: Column) -> Column:
    """The Monday on or before a date or timestamp, as a ``date``."""
    return F.trunc(F.to_date(value), "week")


def elapsed_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds between two timestamps (the microsecond gap, truncated)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(-F.floor(-micros / 1000)).cast("bigint")
