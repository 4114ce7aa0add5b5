"""Event-time helpers.

Log times are epoch milliseconds.  They are turned into ``timestamp_ntz``
values that hold the UTC wall clock, so calendar parts never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def from_epoch_millis(col: Column) -> Column:
    """Epoch milliseconds to the UTC wall-clock timestamp, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", col.cast("bigint"), F.expr(_EPOCH))


def to_epoch_millis(col: Column) -> Column:
    """A UTC wall-clock timestamp back to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), col)


def as_timestamp(col: Column) -> Column:
    """A value as a UTC wall-clock timestamp; a no-op on staged ``ts`` columns."""
    return col.cast("timestamp_ntz")


def utc_date(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.to_date(from_epoch_millis(ms))


def calendar_parts(ts: Column, true_weekday: bool = False) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday of a timestamp.

    By default ``weekday`` repeats the week number, as the time dimension's
    existing rows hold it; ``true_weekday`` gives the day of the week with
    Sunday 0 to Saturday 6.
    """
    week = F.weekofyear(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": week,
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": (F.dayofweek(ts) - 1) if true_weekday else week,
    }


def weekday_sunday0(ts: Column) -> Column:
    """Day of the week, Sunday 0 to Saturday 6."""
    return F.dayofweek(ts) - 1


def format_millis(ts: Column) -> Column:
    """A timestamp as text with milliseconds: yyyy-MM-dd HH:mm:ss.SSS."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS")
