"""Date and time arithmetic on ``timestamp_ntz`` values in UTC.

Spark's ``date_trunc``, ``unix_seconds`` and ``timestamp_millis`` all convert through the session
time zone, which shifts or drops the hours around a daylight-saving transition. These helpers are
independent of the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    month,
    unix_date,
    unix_micros,
    weekofyear,
    year,
)

EPOCH = datetime(1970, 1, 1)


def naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def utc(moment: datetime) -> Column:
    """Return a UTC timestamp literal that is independent of the host and session time zones."""
    return lit(naive_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return time.cast("date")


def to_epoch_hours(time: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch.

    Hourly series use this as their time index, so applying an offset is integer addition.
    """
    return unix_date(to_utc_date(time)) * 24 + hour(time)


def hour_start(epoch_hours: Column) -> Column:
    """Return the start timestamp of an hour index from :func:`to_epoch_hours`."""
    return utc(EPOCH) + lit(timedelta(hours=1)) * epoch_hours


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return utc(EPOCH) + lit(timedelta(microseconds=1)) * micros


def from_epoch_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a timestamp."""
    return from_epoch_micros(millis * 1000)


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp_ltz`` to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(unix_micros(instant))


def to_epoch_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", time - utc(EPOCH), lit(timedelta(microseconds=1)))


def to_epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (time - utc(EPOCH)).cast("long")


def calendar_parts(time: Column) -> dict[str, Column]:
    """Return the calendar columns of the time dimension.

    ``week`` is the ISO week while ``year`` is the calendar year, so the two don't form a key:
    2022-01-01 falls in week 52 of year 2022. ``weekday`` runs from 1 (Sunday) to 7 (Saturday).
    """
    utc_date = to_utc_date(time)
    return {
        "hour": hour(time),
        "day": dayofmonth(utc_date),
        "week": weekofyear(utc_date),
        "month": month(utc_date),
        "year": year(utc_date),
        "weekday": dayofweek(utc_date),
    }
