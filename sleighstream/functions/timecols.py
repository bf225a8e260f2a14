"""Event-time parsing, clock bounds and timestamp literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted event-time text: yyyy-MM-ddTHH:mm:ss with an optional fraction of
# one to six digits, nothing before or after.
ISO_EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 event-time text as a UTC timestamp.

    Returns NULL for NULL, for text of any other shape and for impossible
    calendar values (hour 25, month 13, 30 February), never an error.  The
    shape check admits only ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]``; on that shape
    a plain cast reads the same instant as a pattern parse, at about half
    the cost.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_EVENT_TIME_REGEX), c.try_cast("timestamp"))


def to_micros(value: dt.datetime | str | int) -> int:
    """Microseconds since the epoch; naive datetimes and text are read as UTC."""
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def micros_literal(micros: int) -> Column:
    """A timestamp literal from epoch microseconds, independent of the Python time zone."""
    return F.timestamp_micros(F.lit(int(micros)))


def latest_micros(df: DataFrame, col: str = "delivery_timestamp") -> int | None:
    """Greatest value of a timestamp column as epoch microseconds (one scalar)."""
    row = df.agg(F.unix_micros(F.max(col)).alias("m")).first()
    return None if row is None else row["m"]


def as_timedelta(span: dt.timedelta | str | int | float) -> dt.timedelta:
    """A duration from a timedelta, a number of minutes, or text like '15 minutes'."""
    if isinstance(span, dt.timedelta):
        return span
    if isinstance(span, (int, float)):
        return dt.timedelta(minutes=span)
    amount, unit = span.strip().split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return dt.timedelta(seconds=float(amount) * factor)


def trailing(
    df: DataFrame,
    span: dt.timedelta | str | int,
    now: dt.datetime | str | int | None = None,
    col: str = "delivery_timestamp",
    date_col: str = "delivery_date",
) -> DataFrame:
    """Keep rows with ``col >= now - span``; no upper bound.

    ``now`` defaults to the processing clock.  A fixed ``now`` becomes a
    literal bound, which reaches the Parquet scan as a pushed filter.  When
    the frame also has ``date_col`` (the UTC date of ``col``, as in silver), a
    matching date bound is added, which prunes date partitions of a stored
    table without changing the result.
    """
    delta = as_timedelta(span)
    if now is None:
        bound = F.current_timestamp() - F.make_dt_interval(
            secs=F.lit(delta.total_seconds())
        )
    else:
        bound = micros_literal(to_micros(now) - int(delta.total_seconds() * 1_000_000))
    kept = df.filter(F.col(col) >= bound)
    if date_col in df.columns:
        kept = kept.filter(F.col(date_col) >= F.to_date(bound))
    return kept
