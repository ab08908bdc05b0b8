"""Calendar days and instants that do not depend on the session time zone.

Instants are stored as ``TimestampType``. Turning one into a calendar day normally uses the
session zone; these helpers do the arithmetic on microseconds instead, so a job gives the
same days whatever zone the session was started with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
SAO_PAULO_OFFSET_MINUTES = -180  # marketplace local time, fixed UTC-3


def day_at_offset(ts: Column | str, offset_minutes: int = 0) -> Column:
    """Calendar date of an instant seen at a fixed UTC offset (in minutes)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_micros(col) + F.lit(offset_minutes * 60_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day(ts: Column | str) -> Column:
    return day_at_offset(ts, 0)


def sao_paulo_day(ts: Column | str) -> Column:
    return day_at_offset(ts, SAO_PAULO_OFFSET_MINUTES)


def to_date_value(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def to_micros(value) -> int:
    """Microseconds since the epoch for a date, datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(value) -> Column:
    """A timestamp literal for an instant, free of session-zone conversion."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def date_lit(value) -> Column:
    return F.lit(to_date_value(value))


def local_midnight_instant(day, offset_minutes: int) -> Column:
    """The instant at which ``day`` starts at a fixed UTC offset."""
    return F.timestamp_micros(F.lit(to_micros(to_date_value(day)) - offset_minutes * 60_000_000))
