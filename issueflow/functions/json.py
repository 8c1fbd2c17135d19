"""Expressions over JSON text.

Issue members arrive as the JSON text of their values. These helpers read,
test and re-serialise such text with built-in functions only, so they stay
inside Spark's generated code and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal, possessive so long texts do not recurse deeply.
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'


def member(fields: Column | str, name: str) -> Column:
    """JSON text of one member of a fields map; null when the member is absent."""
    fields = F.col(fields) if isinstance(fields, str) else fields
    return F.try_element_at(fields, F.lit(name))


def is_json_null(text: Column) -> Column:
    """True when the text is the JSON literal null (not when the text is SQL NULL)."""
    return F.trim(text) == F.lit("null")


def is_present(text: Column) -> Column:
    """Member present and not JSON null."""
    return text.isNotNull() & ~is_json_null(text)


def json_type(text: Column) -> Column:
    """Shape of a JSON value: object, array, string, number, boolean or null."""
    first = F.substring(F.ltrim(text), 1, 1)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(is_json_null(text), F.lit("null"))
        .when(F.trim(text).isin("true", "false"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def string_value(text: Column) -> Column:
    """Decoded text of a JSON string; other scalars give their literal text."""
    return F.get_json_object(F.concat(F.lit("["), text, F.lit("]")), "$[0]")


def quote(s: Column) -> Column:
    """JSON string literal for a SQL string (null gives the text null)."""
    j = F.to_json(F.array(s))
    return F.when(s.isNull(), F.lit("null")).otherwise(F.substr(j, F.lit(2), F.length(j) - 2))


def compact(text: Column) -> Column:
    """Compact canonical JSON text of any JSON value.

    Objects and arrays are re-serialised without spaces, numbers keep their
    float or integer form (13.0 stays 13.0), strings are re-escaped.
    """
    inner = F.get_json_object(F.concat(F.lit("["), text, F.lit("]")), "$[0]")
    kind = json_type(text)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(kind == "string", quote(inner))
        .when(kind == "null", F.lit("null"))
        .otherwise(inner)
    )


def is_truthy(text: Column) -> Column:
    """False for JSON null, false, any zero number, "", [] and {}; true otherwise."""
    t = F.trim(text)
    kind = json_type(text)
    return (
        F.when(text.isNull(), F.lit(False))
        .when(kind == "null", F.lit(False))
        .when(kind == "boolean", t == "true")
        .when(kind == "number", F.coalesce(t.try_cast("double") != 0, F.lit(True)))
        .when(kind == "string", t != '""')
        .when(kind == "array", F.regexp_replace(t, r"\s", "") != "[]")
        .when(kind == "object", F.regexp_replace(t, r"\s", "") != "{}")
        .otherwise(F.lit(True))
    )


def python_json_size(compact_json: Column) -> Column:
    """Bytes of the text that a default Python JSON dump writes for this value.

    The input must be compact JSON as Spark writes it. The default dump puts a
    space after every comma and colon between tokens and escapes every
    non-ASCII character as a \\u sequence (two for characters beyond the
    basic plane) and DEL as \\u007f.
    """
    outside = F.regexp_replace(compact_json, _STRING_TOKEN, "")
    separators = F.length(F.regexp_replace(outside, r"[^,:]++", ""))
    bmp = F.length(F.regexp_replace(compact_json, r"[\x{0000}-\x{007F}\x{10000}-\x{10FFFF}]++", ""))
    astral = F.length(F.regexp_replace(compact_json, r"[^\x{10000}-\x{10FFFF}]++", ""))
    dels = F.length(F.regexp_replace(compact_json, r"[^\x{007F}]++", ""))
    return (
        F.length(compact_json).cast("long")
        + separators
        + F.lit(5) * bmp
        + F.lit(11) * astral
        + F.lit(5) * dels
    )
