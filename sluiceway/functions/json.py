"""JSON helpers for text columns that may hold malformed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.numbers import INTEGER_TEXT


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(c: Column) -> Column:
    """True when the text is exactly one well-formed JSON object.

    Spark's JSON reader stops after the first value and would accept trailing
    data.  So the text must parse both as the only element of an array and as the
    only value of an object: text that closes one wrapping early breaks the other.
    """
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<map<string,string>>", STRICT)
    held = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "map<string,map<string,string>>", STRICT)
    return F.coalesce((F.size(listed) == 1) & F.try_element_at(listed, F.lit(1)).isNotNull()
                      & (F.size(held) == 1) & F.try_element_at(held, F.lit("v")).isNotNull(), F.lit(False))


def json_field_text(c: Column, field: str) -> Column:
    """Text of a top-level field: strings unquoted, other values as JSON text, null if absent."""
    return F.get_json_object(c, f"$.{field}")


def json_integer(text: Column) -> Column:
    """The 64-bit integer held by a field's text (a JSON integer or a string of one), else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def json_string_array(c: Column, field: str) -> Column:
    """The array under a top-level key as strings (non-string elements as JSON text).

    Null when the text is not one JSON object, or the key is absent or not an array.
    """
    arr = F.from_json(c, f"`{field}` array<string>", STRICT)[field]
    return F.when(is_json_object(c), F.transform(arr, lambda e: F.coalesce(e, F.lit("null"))))
