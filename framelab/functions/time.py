"""Time-of-capture features, computed from wall-clock timestamps without zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of(ts: Column | str) -> Column:
    return F.hour(_c(ts)).cast("int")


def minute_of(ts: Column | str) -> Column:
    return F.minute(_c(ts)).cast("int")


def second_of(ts: Column | str) -> Column:
    return F.second(_c(ts)).cast("int")


def seconds_since_epoch(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to the wall-clock time read as UTC.

    Built from the calendar day and the time of day, so it never depends on the
    session time zone; sub-second parts are dropped toward minus infinity.
    """
    c = _c(ts)
    return (F.unix_date(F.to_date(c)).cast("bigint") * F.lit(86400)
            + F.hour(c).cast("bigint") * 3600 + F.minute(c).cast("bigint") * 60
            + F.second(c).cast("bigint"))


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight: 3600 * hour + 60 * minute + second."""
    c = _c(ts)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def daylight_bucket(hour: Column | str) -> Column:
    """Ordinal daylight class of an hour: night -1 (0-5, 19-23), dusk/dawn 0 (6-9, 17-18), day 1 (10-16)."""
    h = _c(hour)
    return (F.when(h.isNull(), F.lit(None))
            .when(h <= 5, F.lit(-1))
            .when(h <= 9, F.lit(0))
            .when(h <= 16, F.lit(1))
            .when(h <= 18, F.lit(0))
            .otherwise(F.lit(-1))).cast("int")
