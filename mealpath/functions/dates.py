"""Dates and times as the ordering app writes them.

Order dates are ISO text that can be NULL, empty or in another form; order
times are ``yyyy-MM-dd HH:mm:ss`` with an optional fraction and possibly a
``T`` separator. Parsing is strict and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """``yyyy-MM-dd`` text to a DATE; NULL for anything else (including 2023-02-30)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def strict_timestamp(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (space or ``T``) to TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_TIME), F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def monday_week_number(d) -> Column:
    """Week of the year with weeks starting on Monday; days before the first Monday are 0."""
    d = _col(d)
    weekday = (F.dayofweek(d) + 5) % 7  # Monday 0 ... Sunday 6
    return F.floor((F.dayofyear(d) + 6 - weekday) / 7).cast("int")


def week_label(d) -> Column:
    """``yyyy-WW`` with Monday-based weeks and week 00 before the year's first Monday."""
    d = _col(d)
    return F.format_string("%04d-%02d", F.year(d), monday_week_number(d))


def week_start(d) -> Column:
    """The Monday on or before a date (possibly in the previous year)."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def period_label(d, period: str) -> Column:
    """Label of a day, a Monday week or a month; unknown periods mean monthly."""
    d = _col(d)
    if period == "daily":
        return F.date_format(d, "yyyy-MM-dd")
    if period == "weekly":
        return week_label(d)
    return F.date_format(d, "yyyy-MM")


def period_start(label, period: str) -> Column:
    """Inverse of :func:`period_label`: the day, the week's Monday or the 1st."""
    label = _col(label)
    if period == "daily":
        return F.try_to_date(label, "yyyy-MM-dd")
    if period == "weekly":
        year = F.substring(label, 1, 4).cast("int")
        week = F.substring(label, 6, 2).cast("int")
        first_monday = F.next_day(F.make_date(year - 1, F.lit(12), F.lit(31)), "Mon")
        return F.date_add(first_monday, (week - 1) * 7)
    return F.try_to_date(F.concat(label, F.lit("-01")), "yyyy-MM-dd")


def shift_months(d, n: int) -> Column:
    """Month arithmetic that overflows instead of clamping: 31 March less one month is 3 March."""
    d = _col(d)
    return F.date_add(F.add_months(F.trunc(d, "MM"), n), F.dayofmonth(d) - 1)


def service_years(created, as_of) -> Column:
    """Completed years from ``created`` to ``as_of``; a 29 February start counts on 28 February."""
    created, as_of = _col(created), _col(as_of)
    years = F.year(as_of) - F.year(created)
    shifted = F.timestamp_add("YEAR", years, created)
    return F.when(created.isNull(), F.lit(None)).otherwise(
        F.when(shifted > as_of, years - 1).otherwise(years)
    ).cast("int")


def minutes_between(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end``; NULL if either is NULL; negatives kept."""
    start, end = _col(start), _col(end)
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)).cast("double")
