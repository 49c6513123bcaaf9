"""Epoch-millisecond arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def date_of_ms(c: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))


def millis(c: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(c)


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned window that holds a 64-bit time; null where it is below the 64-bit range."""
    ts = ts_ms.cast("bigint")
    return F.try_subtract(ts, F.pmod(ts, F.lit(size_ms).cast("bigint")))
