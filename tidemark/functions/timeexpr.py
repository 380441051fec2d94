"""Time parameters and expressions.

Retention counts calendar months back from ``as_of`` the way the log's
original store did: the month number moves back and a day that does not exist
in the target month rolls forward into the next one, keeping the time of day.
So 2024-03-31 03:30 minus one month is 2024-03-02 03:30 (not 02-29), and
2023-03-31 03:30 minus one month is 2023-03-03 03:30.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_utc(value: str | datetime) -> datetime:
    """A naive UTC datetime from a string or datetime (aware or UTC-naive)."""
    if isinstance(value, str):
        text = value.strip().replace("T", " ").rstrip("Z")
        value = datetime.fromisoformat(text)
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def months_before(as_of: str | datetime, months: int) -> datetime:
    """``as_of`` minus ``months`` calendar months, a missing day rolling forward."""
    t = to_utc(as_of)
    year, month = t.year, t.month - months
    while month <= 0:
        month += 12
        year -= 1
    while month > 12:
        month -= 12
        year += 1
    first_of_target = t.replace(year=year, month=month, day=1)
    return first_of_target + (t - t.replace(day=1))


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC instant (session time zone is UTC)."""
    t = to_utc(value)
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def iso_millis(col: Column) -> Column:
    """Write time as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text in UTC."""
    return F.date_format(col, ISO_MILLIS)
