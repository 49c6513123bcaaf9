"""String helpers with the exact semantics the jobs promise.

Spark's ``trim`` removes only spaces, its ``split`` keeps trailing empty pieces and
its ``length`` counts code points.  The helpers below state which rule applies.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space as in Java regular expressions: space, tab, line feed, vertical tab,
# form feed and carriage return.
WS_CLASS = r"[ \t\n\x0B\f\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(_col(c), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def normalized(c: Column | str) -> Column:
    """Trimmed and lower-cased, so ``' VIEW '`` and ``view`` compare equal."""
    return F.lower(strip_ws(c))


def whitespace_tokens(c: Column | str) -> Column:
    """Tokens split on runs of white space; empty tokens dropped."""
    return F.filter(F.split(_col(c), f"{WS_CLASS}+", -1), lambda t: t != "")


def split_drop_trailing(c: Column | str, sep_regex: str) -> Column:
    """Split like Java's ``String.split``: trailing empty pieces are dropped.

    A value without any separator gives itself (so ``''`` gives ``['']``); a value
    made only of separators gives an empty array.
    """
    v = _col(c)
    stripped = F.regexp_replace(v, f"(?:{sep_regex})+$", "")
    return (F.when(v.isNull(), F.lit(None))
            .when(~v.rlike(sep_regex), F.array(v))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_regex, -1)))


def append_suffix(c: Column | str, suffix: str = "666") -> Column:
    """``name + suffix``; an empty value stays empty and a null fails the job."""
    v = _col(c)
    return (F.when(v.isNull(), F.raise_error(F.lit("append_suffix: null input")).cast("string"))
            .when(v == "", F.lit(""))
            .otherwise(F.concat(v, F.lit(suffix))))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units (an emoji counts 2); null or empty gives 0."""
    v = _col(c)
    return F.coalesce((F.octet_length(F.encode(v, "UTF-16BE")) / 2).cast("int"), F.lit(0))


def register_sql_functions(spark: SparkSession) -> None:
    """Make the scalar helpers callable from SQL as temporary functions.

    The bodies are SQL expressions, so calls stay inside whole-stage code
    generation instead of crossing into Python.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION append_suffix(s STRING) RETURNS STRING RETURN "
        "CASE WHEN s IS NULL THEN CAST(raise_error('append_suffix: null input') AS STRING) "
        "WHEN s = '' THEN '' ELSE concat(s, '666') END")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION utf16_length(s STRING) RETURNS INT RETURN "
        "coalesce(CAST(octet_length(encode(s, 'UTF-16BE')) / 2 AS INT), 0)")
    # A mergeable mean for SQL: combine sum and count after the shuffle; 0.0 when empty.
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION mean_or_zero(total DOUBLE, n BIGINT) RETURNS DOUBLE RETURN "
        "coalesce(try_divide(total, n), 0.0)")
