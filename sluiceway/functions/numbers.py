"""Strict number parsing: invalid text gives null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_long(c: Column) -> Column:
    """Optionally signed base-10 integer that fits 64 bits, else null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_finite_double(c: Column) -> Column:
    """Finite decimal number such as ``12``, ``12.5`` or ``1.2e3``, else null."""
    d = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
