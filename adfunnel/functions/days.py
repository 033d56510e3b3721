"""Day keys (``yyyyMMdd`` text) and event times (epoch milliseconds)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"
EPOCH = _dt.date(1970, 1, 1)


def parse_day(day: str) -> _dt.date:
    """Parse a ``yyyyMMdd`` parameter; a malformed or impossible date raises ValueError."""
    if not isinstance(day, str) or len(day) != 8 or not day.isascii() or not day.isdigit():
        raise ValueError(f"not a yyyyMMdd day: {day!r}")
    return _dt.datetime.strptime(day, "%Y%m%d").date()


def check_range(begin: str, end: str | None = None) -> tuple[str, str | None]:
    """Validate a day range: ``[begin, end)``, or the single day ``begin`` when end is None
    or equal to begin.  A reversed range raises ValueError."""
    b = parse_day(begin)
    if end is None or end == begin:
        return begin, None
    e = parse_day(end)
    if e < b:
        raise ValueError(f"reversed day range: {begin} > {end}")
    return begin, end


def days_in_range(begin: str, end: str | None = None) -> list[str]:
    """The calendar days a range selects, oldest first (a parameter expansion, not data)."""
    begin, end = check_range(begin, end)
    if end is None:
        return [begin]
    b, e = parse_day(begin), parse_day(end)
    return [(b + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((e - b).days)]


def day_in_range(day: Column, begin: str, end: str | None = None) -> Column:
    """Predicate on a day column for a validated range; prunes day partitions when pushed."""
    begin, end = check_range(begin, end)
    if end is None:
        return day == F.lit(begin)
    return (day >= F.lit(begin)) & (day < F.lit(end))


def to_date(day: Column) -> Column:
    """The date of a ``yyyyMMdd`` text; NULL when it is not a real calendar date."""
    return F.when(day.rlike(r"^[0-9]{8}\z"), F.try_to_date(day, DAY_FORMAT))


def is_valid_day(day: Column) -> Column:
    """True when the text is eight ASCII digits forming a real calendar date."""
    d = to_date(day)
    return F.coalesce(d.isNotNull() & (F.date_format(d, DAY_FORMAT) == day), F.lit(False))


def from_date(date: Column) -> Column:
    return F.date_format(date, DAY_FORMAT)


def shift_day(day: Column, days: int) -> Column:
    """The day ``days`` calendar days after ``day`` (before, when negative)."""
    return from_date(F.date_add(to_date(day), days))


def event_day(ct: Column) -> Column:
    """UTC calendar day of an epoch-millisecond time, as ``yyyyMMdd``.

    NULL outside the years 1 to 9999, as for a time written in micro- or nanoseconds.
    """
    number = F.floor(ct / 86400000).try_cast("int")
    first, last = ((_dt.date(y, m, d) - EPOCH).days for y, m, d in ((1, 1, 1), (9999, 12, 31)))
    return from_date(F.date_add(F.lit(EPOCH), F.when(number.between(first, last), number)))


def event_hour(ct: Column) -> Column:
    """UTC hour of day (0-23) of an epoch-millisecond time."""
    return F.pmod(F.floor(ct / 3600000), F.lit(24)).cast("int")


def day_number(day: Column) -> Column:
    """Days since 1970-01-01 of a ``yyyyMMdd`` text, for calendar-day arithmetic."""
    return F.datediff(to_date(day), F.lit(EPOCH))
