"""Column expressions shared by the jobs.  All run inside the JVM (no Python UDF)."""

from sluiceway.functions.numbers import parse_finite_double, parse_long
from sluiceway.functions.strings import (
    append_suffix,
    normalized,
    register_sql_functions,
    split_drop_trailing,
    strip_ws,
    utf16_length,
    whitespace_tokens,
)
from sluiceway.functions.time import date_of_ms, window_start

__all__ = [
    "append_suffix", "date_of_ms", "normalized", "parse_finite_double", "parse_long",
    "register_sql_functions", "split_drop_trailing", "strip_ws", "utf16_length",
    "whitespace_tokens", "window_start",
]
