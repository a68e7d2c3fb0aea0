"""Time conversions. The session time zone is UTC in every job."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """ISO-8601 text with an offset, with or without a fraction, as a timestamp.

    Unparsable text gives NULL instead of failing the whole job.
    """
    return _col(text).try_cast("timestamp")


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour."""
    return F.date_trunc("hour", _col(ts))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def epoch_to_date(seconds: Column | str) -> Column:
    """Unix seconds as a UTC date, computed from whole days so no zone applies."""
    days = F.floor(_col(seconds) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def timestamp_literal(value: datetime) -> Column:
    """A fixed instant as a timestamp literal; naive values are read as UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
