"""Date and time helpers. The jobs run with the session time zone set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from `start` to `end` (fractional), NULL if either is NULL."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Exact minutes from `start` to `end` as a double."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(60_000_000.0)


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole minutes, truncated toward zero (10:00:59 to 10:01:00 is 0)."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return (micros / F.lit(60_000_000)).cast("long")


def add_minutes(ts: Column | str, minutes) -> Column:
    """Shift an instant by a literal or per-row number of minutes."""
    amount = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_add("MINUTE", amount, _c(ts))


def to_local(ts: Column | str, zone: Column | str) -> Column:
    """UTC instant to wall-clock time (timestamp without zone) in an IANA zone per row."""
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, _c(ts).cast("timestamp_ntz"))


def week_start(day: Column | str) -> Column:
    """Sunday that starts the Sunday-to-Saturday week of a date."""
    d = _c(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (the session zone of the jobs)."""
    return F.to_date(_c(ts))


def time_bucket(ts: Column | str, minutes: Column | int) -> Column:
    """Time of day rounded down to a step of up to an hour, as hour * 100 + minute: 09:47 is 945, 930 or 900."""
    t = _c(ts)
    return (F.hour(t) * 100 + F.minute(t) - F.minute(t) % minutes).cast("int")
