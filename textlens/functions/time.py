"""Time buckets and day bounds, always in UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
TIME_DIVISIONS = ("days", "weeks", "months", "years")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of spark.sql.session.timeZone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def bucket(ts: Column | str, division: str) -> Column:
    """String bucket: days yyyy-MM-dd, weeks the Sunday on or before, months yyyy-MM, years yyyy."""
    d = utc_date(ts)
    if division == "days":
        return d.cast("string")
    if division == "weeks":
        return F.date_sub(d, F.dayofweek(d) - 1).cast("string")
    if division == "months":
        return F.substring(d.cast("string"), 1, 7)
    if division == "years":
        return F.substring(d.cast("string"), 1, 4)
    raise ValueError(f"unknown time division {division!r}; expected one of {TIME_DIVISIONS}")


def as_date(value) -> dt.date | None:
    """A date from a date, a datetime, 'yyyy-MM-dd' or 'dd/mm/yyyy'; None stays None."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    text = str(value).strip()
    if "/" in text:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    return dt.date.fromisoformat(text)


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_range_condition(ts: Column | str, start=None, end=None) -> Column:
    """start 00:00 UTC <= ts < (end + 1 day) 00:00 UTC; a datetime bound is an inclusive instant.

    Bounds are literals, so the comparison reaches the Parquet reader as a pushed filter.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        lo = start if isinstance(start, dt.datetime) else utc_midnight(as_date(start))
        if lo.tzinfo is None:
            lo = lo.replace(tzinfo=dt.timezone.utc)
        cond = cond & (c >= F.lit(lo))
    if end is not None:
        if isinstance(end, dt.datetime):
            hi = end if end.tzinfo else end.replace(tzinfo=dt.timezone.utc)
            cond = cond & (c <= F.lit(hi))
        else:
            hi = utc_midnight(as_date(end) + dt.timedelta(days=1))
            cond = cond & (c < F.lit(hi))
    return cond
