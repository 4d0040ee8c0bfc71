"""Typed access to parsed JSON held as Spark VARIANT values.

Response bodies are parsed once with ``try_parse_json``. The helpers here read
fields strictly by JSON type: a copay given as the text "30.0" is *not* a
number, and an id given as a number is *not* a string. Absent keys give SQL
NULL, JSON ``null`` gives a VARIANT null; both read as NULL through the typed
accessors, while :func:`has_key` and :func:`json_type` tell them apart.

Spark copies a value key by key whenever it is read as VARIANT, alone or in an
array or map. Large values are therefore read in one step and not through others.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names of the scalar types a JSON number can parse into.
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOATING = ("FLOAT", "DOUBLE")


def _as_col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _has_path(key: str) -> bool:
    return bool(key) and "'" not in key and "?" not in key


def get(v: Column | str, key: str) -> Column:
    """Sub-value ``v[key]`` as VARIANT; SQL NULL when absent or ``v`` is no object.

    Paths can't name every key; the others are looked up in the object's map.
    """
    if _has_path(key):
        return F.try_variant_get(_as_col(v), f"$['{key}']", "variant")
    return F.try_variant_get(_as_col(v), "$", "map<string,variant>")[key]


def _scalar_type(x: Column) -> Column:
    return F.schema_of_variant(x)


def is_number(x: Column) -> Column:
    t = _scalar_type(x)
    return t.isin(*_INTEGRAL, *_FLOATING) | t.startswith("DECIMAL")


def is_string(x: Column) -> Column:
    return _scalar_type(x) == F.lit("STRING")


def is_boolean(x: Column) -> Column:
    return _scalar_type(x) == F.lit("BOOLEAN")


def array_of(x: Column) -> Column:
    """``x`` as ``array<variant>`` if it is a JSON array, else NULL."""
    return F.try_variant_get(x, "$", "array<variant>")


def is_array(x: Column) -> Column:
    return array_of(x).isNotNull()


def is_object(x: Column | str, path: str = "$") -> Column:
    """True for any JSON object; a single key is looked up, whether it is there or not."""
    return F.try_variant_get(_as_col(x), path, "struct<id:boolean>").isNotNull()


def as_number(x: Column) -> Column:
    """JSON number as double; NULL for any other type, JSON null or absence.

    Objects, arrays and null never cast to double, so only text and
    booleans need to be excluded by type.
    """
    return F.when(~_scalar_type(x).isin("STRING", "BOOLEAN"), F.try_variant_get(x, "$", "double"))


def as_long(x: Column) -> Column:
    """JSON number as a whole number (bigint)."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "bigint"))


def as_string(x: Column) -> Column:
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def as_boolean(x: Column) -> Column:
    return F.when(is_boolean(x), F.try_variant_get(x, "$", "boolean"))


def num(v: Column, key: str) -> Column:
    return as_number(get(v, key))


def text(v: Column, key: str) -> Column:
    return as_string(get(v, key))


def flag(v: Column, key: str) -> Column:
    return as_boolean(get(v, key))


def items(v: Column, key: str) -> Column:
    """``v[key]`` as ``array<variant>``; NULL when absent, null or not an array."""
    return F.try_variant_get(v, f"$['{key}']", "array<variant>") if _has_path(key) else array_of(get(v, key))


def text_is(v: Column, key: str, value: str) -> Column:
    """``v[key]`` is the string ``value``.

    Reads the value with a plain cast, which skips the type check: a number,
    boolean, object or array never casts to a code value made of letters, so
    the result equals the strict comparison for such codes. Cheap inside
    higher-order functions, which Spark evaluates without code generation.
    """
    return F.try_variant_get(v, f"$['{key}']", "string") == F.lit(value)


def text_in(v: Column, key: str, values) -> Column:
    """``v[key]`` is one of the string code ``values`` (see :func:`text_is`)."""
    return F.try_variant_get(v, f"$['{key}']", "string").isin(*values)


def has_key(v: Column, key: str) -> Column:
    """True when ``v`` is an object holding ``key``, even with a null value."""
    return get(v, key).isNotNull()


def keys(v: Column) -> Column:
    """Top-level keys of a JSON object (array<string>), NULL if ``v`` is no object."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))


def json_type(x: Column) -> Column:
    """One of string, number, boolean, object, array, null; NULL when absent."""
    t = _scalar_type(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(x), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )
