"""Times and days independent of the session time zone.

Timestamps in the circulation tables are UTC. A job's `now` given as a
naive `datetime` is taken as UTC, and "the day of" a timestamp is its UTC
calendar day, so results do not change with `spark.sql.session.timeZone`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def today() -> dt.date:
    """The current UTC day."""
    return dt.datetime.now(dt.timezone.utc).date()


def as_timestamp(now) -> Column:
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    if isinstance(now, Column):
        return now.cast("timestamp")
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if isinstance(now, dt.datetime):
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        return F.lit(now).cast("timestamp")
    if isinstance(now, dt.date):
        return as_timestamp(dt.datetime(now.year, now.month, now.day))
    raise TypeError(f"not a time: {now!r}")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_of(now) -> Column:
    """UTC day of `now` (a Python time, or a timestamp column)."""
    if isinstance(now, dt.datetime):
        d = (now if now.tzinfo is None else now.astimezone(dt.timezone.utc)).date()
        return F.lit(d).cast("date")
    if isinstance(now, dt.date):
        return F.lit(now).cast("date")
    return utc_day(as_timestamp(now))
