"""Day keys that do not depend on the session time zone.

Timestamps are instants.  Their UTC day and hour are computed from the
epoch microseconds, so the same data gives the same days whatever
``spark.sql.session.timeZone`` is.  Day filters compare the raw timestamp to
two instant literals, which Parquet can use as pushed range filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def as_date(day) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO ``YYYY-MM-DD`` text."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_start(day) -> dt.datetime:
    """The first instant of a UTC day, as an aware datetime."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant; null stays null."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0 to 23) of an instant."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return (F.pmod(micros, F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def day_key(day_col: Column | str) -> Column:
    """A date as eight digits ``YYYYMMDD``."""
    d = F.col(day_col) if isinstance(day_col, str) else day_col
    return F.date_format(d, "yyyyMMdd")


def day_key_text(day) -> str:
    """A Python day as ``YYYYMMDD``."""
    return as_date(day).strftime("%Y%m%d")


def on_day(ts: Column | str, day) -> Column:
    """True when the instant falls on the UTC day ``day`` (null never)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    start = day_start(day)
    return (c >= F.lit(start)) & (c < F.lit(start + dt.timedelta(days=1)))


def in_days(ts: Column | str, first, last) -> Column:
    """True when the instant falls on a UTC day from ``first`` to ``last``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(day_start(first))) & (c < F.lit(day_start(last) + dt.timedelta(days=1)))


def day_range(first, last) -> list[dt.date]:
    """Every day from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
