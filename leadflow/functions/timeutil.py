"""Time literals.  Jobs take ``as_of`` instead of reading a clock."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-12-31 00:00:00"


def ts_ntz(value) -> Column:
    """A ``timestamp_ntz`` literal from text, a datetime or a Column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one ``timestamp_ntz`` to another, whatever the session's time zone."""
    seconds = (end - start).cast("interval second").cast("decimal(24,6)")
    return (seconds * 1_000_000).cast("long")


def hour_of(at: Column) -> Column:
    """The start of the hour a ``timestamp_ntz`` lies in, whatever the session's time zone."""
    return F.to_date(at).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(at))
